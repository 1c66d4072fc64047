"""Command-line interface: one subcommand per job, each printing a one-line JSON summary."""

from __future__ import annotations

import json
from collections.abc import Sequence

from linkgauge.cli.parser import build_parser
from linkgauge.session import build_session, session_settings
from linkgauge.sources.scratch import scratch_scope


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 1 if a freshness check fails, otherwise 0."""
    options = build_parser().parse_args(argv)
    spark_conf = session_settings(options.format, options.s3_endpoint)
    spark = build_session(f"linkgauge {options.command}", spark_conf)
    with scratch_scope():
        result = options.run(spark, options)
    print(json.dumps(result, default=str, ensure_ascii=False))
    return 0 if result.get("status", "fresh") == "fresh" else 1
