"""A quality classifier trained on graded ratings: ordinal regression on hashed text features.

The model is fitted on a bounded sample of the rated documents. It has a fixed size, so it can be
broadcast to grade the corpus in a single scan without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, isnan, xxhash64

from linkgauge.llm.arrays import to_list_array, lengths_to_offsets, rebatch_by_size
from linkgauge.llm.documents import doc_id, text
from linkgauge.llm.ordinal import OrdinalModel, SparseRows, fit
from linkgauge.llm.words import WordSpans, load_span_prefixes, splitmix64
from linkgauge.sources.scratch import materialize, scratch_scope

# Words, stems and suffixes each use a quarter of the feature space.
HASH_BITS = 20
_FAMILY_BITS = HASH_BITS - 2
_WORD, _STEM, _ENDING = range(3)
_STEM_BYTES = 4
_ENDING_BYTES = 2


def fit_quality_model(
    docs: DataFrame,
    ratings: DataFrame,
    max_rows: int = 20_000,
    max_features: int = 8_000_000,
) -> OrdinalModel:
    """Fit the model on the documents labelled in ``ratings`` (``doc_id``, numeric ``grade``).

    The sample is the first ``max_rows`` rated documents ordered by id hash, truncated to at most
    ``max_features`` features in total. The full text of each sampled document is used. Ratings with
    a null id or a null or NaN grade are ignored. Duplicate ids resolve to the lowest grade and the
    text that sorts first.
    """
    sample_key = xxhash64("doc_id").alias("draw")
    grade = col("grade").cast("double")
    sampled_ratings = (
        ratings.filter(col("doc_id").isNotNull() & grade.isNotNull() & ~isnan(grade))
        .groupBy(doc_id())
        .agg(F.min(grade).alias("grade"))
        .orderBy(sample_key)
        .limit(max_rows)
    )

    def featurise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches):
            columns, values, offsets = extract_hashed_features(batch["text"])
            columns = to_list_array(columns, offsets)
            values = to_list_array(values, offsets)
            features = {"columns": columns, "values": values}
            metadata = {
                "draw": batch["draw"],
                "grade": batch["grade"],
                "size": np.diff(offsets),
            }
            yield pa.record_batch(metadata | features)

    schema = (
        "draw long, grade double, size long, columns array<int>, values array<float>"
    )
    with scratch_scope():
        examples = materialize(
            docs.select(doc_id(), text())
            .join(broadcast(sampled_ratings), "doc_id")
            .groupBy(sample_key, "grade")
            .agg(F.min("text").alias("text"))
            .mapInArrow(featurise, schema)
        )
        return fit(
            *_collect_examples(examples, max_features), dimensions=1 << HASH_BITS
        )


def grade_documents(
    docs: DataFrame, model: OrdinalModel, min_grade: float, min_probability: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, ``expected_grade``, ``tail_probability`` and ``kept`` for every row.

    ``tail_probability`` is P(grade >= ``min_grade``), and a row is kept if it is at least
    ``min_probability``. Ids do not affect scoring, so rows with null or duplicate ids are graded
    too. A text without words gets null scores and is not kept. A model trained on no ratings
    returns null scores and keeps every text that has words.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_model = OrdinalModel(*broadcast_model.value)
        for batch in rebatch_by_size(batches):
            features = extract_hashed_features(batch["text"])
            has_words = np.diff(features.offsets) > 0
            null_mask = ~has_words | (len(local_model.grades) == 0)
            probs = local_model.probabilities(features)[:, : len(local_model.grades)]
            tail_probs = probs @ (local_model.grades >= min_grade)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "expected_grade": pa.array(
                        probs @ local_model.grades, mask=null_mask
                    ),
                    "tail_probability": pa.array(tail_probs, mask=null_mask),
                    "kept": has_words & (null_mask | (tail_probs >= min_probability)),
                }
            )

    return docs.select(doc_id(), text()).mapInArrow(
        score_batches,
        "doc_id long, expected_grade double, tail_probability double, kept boolean",
    )


def extract_hashed_features(texts: pa.Array) -> SparseRows:
    """Extract hashed word, stem and suffix features from each text.

    Words and suffixes are weighted by the square root of their relative frequency. Stems are
    presence features whose weight decays more slowly with text length, so that a few informative
    words still affect the score of a long text.
    """
    words = WordSpans(texts, fold_ascii_case=True)
    lengths = words.ends - words.starts
    row_bits = words.texts() << HASH_BITS
    stem_len = np.minimum(lengths, _STEM_BYTES)
    suffix_len = np.minimum(lengths, _ENDING_BYTES)
    hashes_by_family = {
        _WORD: words.hashes(),
        _STEM: splitmix64(load_span_prefixes(words.data, words.starts, stem_len)),
        _ENDING: splitmix64(
            load_span_prefixes(words.data, words.ends - suffix_len, suffix_len)
        ),
    }
    keys = [
        row_bits
        | family << _FAMILY_BITS
        | (hashes >> np.uint64(64 - _FAMILY_BITS)).view(np.int64)
        for family, hashes in hashes_by_family.items()
    ]
    keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    rows = keys >> HASH_BITS
    columns = (keys & (1 << HASH_BITS) - 1).astype(np.int32)
    is_stem = columns >> _FAMILY_BITS == _STEM
    n_words = words.counts[rows]
    values = np.sqrt(np.where(is_stem, np.sqrt(n_words), counts) / n_words).astype(
        np.float32
    )
    return SparseRows(columns, values, np.searchsorted(rows, np.arange(len(texts) + 1)))


def _collect_examples(
    examples: DataFrame, max_features: int
) -> tuple[SparseRows, np.ndarray]:
    """Collect examples to the driver in ``draw`` order, up to ``max_features`` total features."""
    sizes = examples.select("draw", "size").toArrow().sort_by("draw")
    cutoff = np.searchsorted(np.cumsum(sizes["size"].to_numpy()), max_features, "right")
    if cutoff < sizes.num_rows:
        examples = examples.filter(col("draw") < sizes["draw"][cutoff].as_py())
    table = examples.orderBy("draw").toArrow()
    columns, values = (
        pc.list_flatten(table[name]).to_numpy() for name in ("columns", "values")
    )
    offsets = lengths_to_offsets(table["size"].to_numpy())
    return SparseRows(columns, values, offsets), table["grade"].to_numpy()
