"""Reference SQL for validating query results against another engine.

Each file is named after its query and stored in the adjacent ``sql`` directory. Other files there
are shared subqueries or the parts of a model's output that SQL can express. The SQL targets DuckDB
with the time zone set to UTC, reads views named after the tables in a data directory, and favours
clarity over speed. A ``{{name}}`` placeholder expands to the statement with that name.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_expected_sql(name: str) -> bool:
    return name in _find_sql_files()


def load_expected_sql(name: str) -> str:
    sql = _find_sql_files()[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_expected_sql(match[1])})", sql
    )
