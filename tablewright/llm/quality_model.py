"""A document quality classifier using a factorisation machine over hashed words, structural features and metadata."""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.types import NumericType

from tablewright.llm.corpus import sample_labelled_docs, whole_text
from tablewright.llm.factorisation import FactorisationMachine, SparseFeatures
from tablewright.llm.tasks import Columns, to_list_array, map_batches, score_column
from tablewright.llm.words import (
    TokenizedTexts,
    byte_counts,
    run_start_mask,
    segment_sums,
)

# Number of feature indices reserved for words, for each numeric feature and for each categorical column.
WORD_BUCKETS = 1 << 16
KNOTS = 32
CATEGORY_BUCKETS = 1 << 10

# Character classes whose percentages of a text are used as structural features.
CHARACTER_KINDS = (
    string.ascii_uppercase,
    string.digits,
    ".,;:",
    "!?",
    "#$%&*+/<=>@[\\]^_`{|}~",
    "\n",
)

BATCH_EXAMPLES = 32
EPOCHS = 4
MIN_STEPS = 200


@dataclass(frozen=True)
class QualityModel:
    machine: FactorisationMachine
    metadata: Sequence[str]


def fit_quality_model(
    docs_df: DataFrame,
    labels_df: DataFrame,
    metadata: Sequence[str] = (),
    rank: int = 8,
    max_examples: int = 10_000,
) -> QualityModel:
    """Train on up to `max_examples` documents that have a label in `labels_df` (doc_id, quality).

    `metadata` lists additional numeric or categorical feature columns of `docs_df`. Features are extracted on
    the executors, so no text is collected to the driver. With no training examples, the model always scores 0.5.
    """

    def featurise_batch(batch: pa.RecordBatch) -> Columns:
        features = _extract_features(batch.drop_columns(["doc_id", "label", "turn"]))
        order = np.argsort(features.rows, kind="stable")
        counts = np.bincount(features.rows)
        return {
            "turn": batch["turn"],
            "label": batch["label"],
            "columns": to_list_array(features.columns[order].astype(np.int32), counts),
            "values": to_list_array(features.values[order].astype(np.float32), counts),
        }

    sample_df = sample_labelled_docs(
        docs_df, labels_df, "quality", max_examples, *_input_columns(docs_df, metadata)
    )
    schema = "turn long, label int, columns array<int>, values array<float>"
    examples = map_batches(
        sample_df.withColumn("turn", xxhash64("doc_id")), featurise_batch, schema
    ).toArrow()
    batches = [
        _training_batch(batch)
        for batch in examples.sort_by("turn").to_batches(BATCH_EXAMPLES)
        if len(batch)
    ]
    n_features = (
        WORD_BUCKETS
        + KNOTS * len(_structural_features(*_parsed(pa.array([""]))))
        + CATEGORY_BUCKETS * len(metadata)
    )
    machine = FactorisationMachine.fit(
        batches, n_features, rank, max(EPOCHS * len(batches), MIN_STEPS)
    )
    return QualityModel(machine, tuple(metadata))


def score_quality(docs_df: DataFrame, model: QualityModel) -> DataFrame:
    """Add a `score` column with the probability of label 1, computed from the full text without a shuffle.

    Null text is scored as an empty string, with structural features but no word features. Null metadata is
    treated as a distinct value. Rows are scored independently, including duplicates and rows without an ID.
    Empty input gives empty output, and an existing `score` column is overwritten.
    """

    def predict_proba(batch: pa.RecordBatch) -> np.ndarray:
        return model.machine.probabilities(_extract_features(batch))

    return docs_df.withColumn(
        "score",
        score_column(
            docs_df.sparkSession,
            predict_proba,
            *_input_columns(docs_df, model.metadata),
        ),
    )


def _input_columns(docs_df: DataFrame, metadata: Sequence[str]) -> list[Column]:
    """Return the text and metadata columns, casting numeric metadata to double and hashing the rest into buckets."""

    def encode_column(name: str) -> Column:
        if isinstance(docs_df.schema[name].dataType, NumericType):
            return col(name).cast("double")
        return pmod(xxhash64(name), lit(CATEGORY_BUCKETS))

    return [
        whole_text(),
        *(
            encode_column(name).alias(f"metadata_{i}")
            for i, name in enumerate(metadata)
        ),
    ]


def _training_batch(batch: pa.RecordBatch) -> tuple[SparseFeatures, np.ndarray]:
    rows = np.repeat(np.arange(len(batch)), batch["columns"].value_lengths().to_numpy())
    columns, values = (
        batch[name].flatten().to_numpy() for name in ("columns", "values")
    )
    return SparseFeatures(len(batch), rows, columns, values), batch["label"].to_numpy()


def _extract_features(batch: pa.RecordBatch) -> SparseFeatures:
    texts, *metadata = batch.columns
    words, bag_of_words, byte_histograms = _parsed(texts)
    rows = np.arange(len(texts))
    blocks, offset = [bag_of_words[1:]], WORD_BUCKETS
    for feature in _structural_features(words, bag_of_words, byte_histograms):
        blocks += _interpolate_knots(feature, offset)
        offset += KNOTS
    for column in metadata:
        values = column.to_numpy(zero_copy_only=False)
        is_numeric = pa.types.is_floating(column.type)
        blocks += (
            _interpolate_knots(values, offset)
            if is_numeric
            else [(rows, offset + values, np.ones(len(texts)))]
        )
        offset += CATEGORY_BUCKETS
    return SparseFeatures(len(texts), *map(np.concatenate, zip(*blocks)))


def _parsed(texts: pa.Array) -> tuple[TokenizedTexts, SparseFeatures, np.ndarray]:
    """Return the tokens, L2-normalised hashed bag of words and byte histogram of each text."""
    words = TokenizedTexts.of(pc.ascii_lower(texts))
    flat_indices = np.sort(
        words.owners * WORD_BUCKETS
        + (words.hashes % np.uint64(WORD_BUCKETS)).astype(np.int64)
    )
    starts = np.flatnonzero(run_start_mask(flat_indices))
    rows, buckets = np.divmod(flat_indices[starts], WORD_BUCKETS)
    term_freqs = np.diff(starts, append=len(flat_indices)) / words.counts[rows]
    return (
        words,
        SparseFeatures(len(texts), rows, buckets, np.sqrt(term_freqs)),
        byte_counts(texts),
    )


def _structural_features(
    words: TokenizedTexts, bag_of_words: SparseFeatures, byte_histograms: np.ndarray
) -> list[np.ndarray]:
    """Compute length statistics and percentages that describe the structure of each text."""
    n_bytes = np.maximum(byte_histograms.sum(axis=1), 1)
    n_words = np.maximum(words.counts, 1)
    word_lengths = pc.utf8_length(words.vocabulary).to_numpy()[words.ids]
    term_counts = np.rint(bag_of_words.values**2 * n_words[bag_of_words.rows])
    return [
        words.counts,
        (segment_sums(word_lengths, words.counts) / n_words) ** 2,
        100 * segment_sums(word_lengths <= 3, words.counts) / n_words,
        100 * bag_of_words.row_sums(term_counts == 1) / n_words,
        100 * bag_of_words.row_sums(term_counts * (term_counts - 1)) / n_words**2,
        *(
            100 * byte_histograms[:, list(chars.encode())].sum(axis=1) / n_bytes
            for chars in CHARACTER_KINDS
        ),
    ]


def _interpolate_knots(
    values: np.ndarray, offset: int
) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Interpolate each value between its two nearest log2-spaced knots, allowing a non-linear fit without scaling.

    Knot 0 is reserved for missing values, and negative values are clipped to zero.
    """
    positions = np.nan_to_num(
        np.minimum(1 + np.log2(1 + np.maximum(values, 0)), KNOTS - 2)
    )
    lower = positions.astype(np.int64)
    rows = np.arange(len(values))
    return [
        (rows, offset + lower, 1 - (positions - lower)),
        (rows, offset + lower + 1, positions - lower),
    ]
