"""Small synthetic corpora for tests. Each row is a (doc_id, text) tuple."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from functools import cache
from hashlib import sha256
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, length, lit
from tokenizers import Tokenizer

from linkgauge.llm.tokens import tokenizer_file
from tests.compare import to_records

Row = tuple[int | None, str | None]

# Names that the operators use for output or intermediate columns.
CLASHING_NAMES = (
    "row",
    "ref",
    "tag",
    "key",
    "kept",
    "ids",
    "root",
    "line",
    "measures",
    "count",
)
UNICODE_TEXT = (
    "Ça va? İstanbul ΟΔΟΣ é 日本語のテキスト 🙂  a  b\u0085\x1c\x00 it's 12,345."
)


def random_text(seed: int, num_words: int) -> str:
    """Generate a text of random pseudo-words, nearly all of them distinct."""
    rng = Random(seed)
    syllables = [consonant + vowel for consonant in "bdgklmnprstv" for vowel in "aeiou"]
    word_syllables = (
        rng.choices(syllables, k=rng.randint(2, 4)) for _ in range(num_words)
    )
    return " ".join(map("".join, word_syllables))


def replace_words(text: str, seed: int, num_replacements: int) -> str:
    """Return the text with `num_replacements` words replaced by random ones."""
    words, rng = text.split(" "), Random(seed)
    for pos in rng.sample(range(len(words)), num_replacements):
        words[pos] = random_text(rng.getrandbits(40), 1)
    return " ".join(words)


def edge_case_rows(long_text_words: int = 200_000) -> list[Row]:
    """Return null and empty texts, null and duplicate IDs, duplicate rows and a very long text."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\x0b\x0c "),
        (9004, UNICODE_TEXT),
        (9005, random_text(9005, 70)),
        (9005, random_text(9005, 70)),
        (9006, random_text(9006, 60)),
        (9006, random_text(9007, 60)),
        (9008, random_text(9008, long_text_words)),
        (-(2**63), "least"),
        (2**63 - 1, "greatest"),
        (None, None),
        (None, random_text(9005, 70)),
        (None, random_text(9009, 80)),
    ]


def documents(spark: SparkSession, rows: Iterable[Row]) -> DataFrame:
    """Build a three-partition DataFrame with extra columns of clashing names and complex types."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    extra_columns = {name: lit(None).cast("string") for name in CLASHING_NAMES}
    extra_columns |= {
        "n_chars": length("text").cast("long"),
        "a.b": create_map(lit(1), lit(2)),
    }
    return spark.createDataFrame(table).repartition(3).withColumns(extra_columns)


def to_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the given columns (all by default) into a multiset of row tuples."""
    rows = to_records(df.select(*columns) if columns else df)
    return Counter(tuple(row.values()) for row in rows)


def reference_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def component_roots(edges: Iterable[tuple]) -> dict:
    """Map each node in the edge list to the smallest node in its connected component."""
    parent: dict = {}

    def find(node):
        while parent.setdefault(node, node) != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find, edge))
        parent[high] = low
    return {node: find(node) for node in parent}


@cache
def library(name: str) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_file(name))


def reference_token_ids(name: str, text: str | None) -> list[int]:
    return library(name).encode(text or "", add_special_tokens=False).ids
