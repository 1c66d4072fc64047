"""Corpus table helpers: row references, text lookups and schema-preserving row updates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

from linkgauge.operators.joins import fits_broadcast

REF_TYPE = "struct<doc_id: long, tag: long>"


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def doc_id() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def text() -> Column:
    """Return ``text`` as valid UTF-8: null becomes empty and invalid bytes become U+FFFD."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit(""))).alias("text")


def row_ref() -> Column:
    """Build a row reference from the id and a content hash, since ids can be null or duplicated.

    Only duplicate rows share a reference, and it does not depend on where the row is stored.
    """
    return struct(doc_id(), xxhash64(doc_id(), text())).cast(REF_TYPE).alias("ref")


def ref_sort_key(ref_col: str = "ref") -> Column:
    """Return a sort key that puts null ids last. Its ``ref`` field holds the row reference."""
    return struct(
        col(ref_col)["doc_id"].isNull().alias("missing"), col(ref_col).alias("ref")
    )


def fetch_texts(docs: DataFrame, refs_df: DataFrame) -> DataFrame:
    """Join ``text`` onto a materialised table of row references (``ref``).

    Duplicate documents do not fan out the join. If the references are small enough to broadcast,
    only the matching texts are shuffled.
    """
    texts_df = docs.select(row_ref(), text())
    if fits_broadcast(keys_df := refs_df.select("ref")):
        texts_df = texts_df.join(broadcast(keys_df), "ref", "left_semi")
    return texts_df.dropDuplicates(["ref"]).hint("merge").join(refs_df, "ref")


def wrap_rows(docs: DataFrame, *temp_cols: Column) -> DataFrame:
    """Nest each row in a ``row`` struct so temporary columns cannot collide with the caller's."""
    return docs.select(struct("*").alias("row"), *temp_cols)


def unwrap_rows(df: DataFrame, new_text_col: str | None = None) -> DataFrame:
    """Restore the original columns from the ``row`` struct.

    Where ``new_text_col`` is non-null, it replaces the text, and ``n_chars`` (if present) is
    updated to the new length.
    """
    row = col("row")
    if new_text_col:
        row = row.withField("text", coalesce(new_text_col, "row.text"))
        row_schema = df.schema["row"].dataType
        if "n_chars" in row_schema.names:
            length = F.length(new_text_col).cast(row_schema["n_chars"].dataType)
            row = row.withField("n_chars", coalesce(length, "row.n_chars"))
    return df.select(row.alias("row")).select("row.*")
