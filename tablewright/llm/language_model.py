"""Score documents with a GRU language model trained on the whole corpus.

Text is split on ASCII whitespace, with A-Z lowercased and one end token per document. The network's vocabulary
has the most frequent words and a single id for all rare words. That id's probability is split among them in
proportion to their smoothed corpus counts, so the model covers the same tokens as the unigram baseline.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import log, log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    when,
    xxhash64,
)

from tablewright.llm.corpus import KEY, row_key, whole_text, join_on_row_key
from tablewright.llm.gru import END, Network
from tablewright.llm.sharded_training import ID, STREAM_TOKENS, train
from tablewright.llm.tasks import (
    Columns,
    to_list_array,
    batch_by_size,
    map_batches,
    map_partitions,
    split_batches,
)
from tablewright.llm.words import (
    TokenizedTexts,
    top_k_tokens,
    segment_sums,
    split_words,
)
from tablewright.operators.joins import lookup_join
from tablewright.sources.scratch import ScratchSpace, materialize

# Token ids after END: one for all rare (out-of-vocabulary) words, then the vocabulary by descending frequency.
RARE, FIRST_WORD = 1, 2

# Represents the end token in the counts. It cannot collide with a word, since words are never empty.
END_TOKEN = ""

SMOOTHING = 0.1

# Bytes of text that a task holds per batch when counting and when scoring.
COUNT_BATCH_BYTES = 1 << 24
ENCODE_BATCH_BYTES = 1 << 22


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and the `counts` (token, count) of its `n_tokens` training tokens, `n_distinct` of them unique.

    `frequent` holds the top rows of the counts, excluding the end token. Only these are sent to the tasks.
    """

    network: Network
    counts: DataFrame
    frequent: pa.Table
    n_documents: int
    n_tokens: int
    n_distinct: int
    rare_mass: float


def train_language_model(
    docs: DataFrame,
    vocabulary: int = 4096,
    units: int = 16,
    window: int = 16,
    shares: int | None = None,
    learning_rate: float = 0.02,
    max_shipped_words: int = 1 << 18,
) -> LanguageModel:
    """Count all tokens in the corpus and train a network with `units` hidden units for one epoch.

    Training backpropagates through `window` tokens and is distributed as described in `sharded_training`.
    By default, the number of shards (`shares`) grows with the corpus. The model does not depend on partitioning.
    Counts for the top `max_shipped_words` words are looked up inside tasks and the rest by a join, which
    does not affect results. Null texts are treated as empty, and duplicate rows are counted each time.
    """
    counts = materialize(_count_tokens(docs.select(whole_text())))
    end_count = when(col("token") == END_TOKEN, col("count"))
    totals = counts.agg(F.sum(end_count), F.sum("count"), count("*")).first()
    n_documents, n_tokens, n_distinct = (total or 0 for total in totals)
    top_tokens = top_k_tokens(
        counts.filter(col("token") != END_TOKEN), max(vocabulary, max_shipped_words)
    )

    vocab_words = pa.array(top_tokens["token"][:vocabulary].to_pylist(), pa.string())
    vocab_mass = top_tokens["count"][:vocabulary].to_numpy() + SMOOTHING
    total_mass = n_tokens + SMOOTHING * (max(n_distinct, 1) + 1)
    rare_mass = max(
        float(total_mass - vocab_mass.sum() - (n_documents + SMOOTHING)), SMOOTHING
    )
    network = Network.from_counts(
        [n_documents + SMOOTHING, rare_mass, *vocab_mass], units
    )
    network = train(
        _encode(docs, vocab_words), n_tokens, network, window, learning_rate, shares
    )
    return LanguageModel(
        network, counts, top_tokens, n_documents, n_tokens, n_distinct, rare_mass
    )


def score_likelihood(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `n_tokens`, `n_known` (seen in training), and the log10 probabilities `score` and `base_score`.

    `score` comes from the network and covers the whole text and its end token. `base_score` is the unigram
    baseline, which gives each token the probability (count + 0.1) / (training tokens + 0.1 * (distinct tokens + 1)).
    A null or empty text has only the end token. A model trained on an empty corpus has no known tokens and
    gives a `base_score` of 0. Rows with null or duplicate ids are scored normally, empty input gives empty
    output, and existing columns with the same names are replaced.
    """
    with ScratchSpace(docs.sparkSession) as scratch:
        # Materialize the row ids to make them stable. They are cheaper than the row keys to shuffle with each word.
        scored = scratch.keep(
            _run_network(docs, model).withColumn("row", monotonically_increasing_id())
        )
        other_counts = lookup_join(
            scored.select("row", explode("other_words").alias("token")),
            model.counts,
            "token",
        )
        other_totals = other_counts.groupBy("row").agg(
            count("count").alias("others_known"),
            F.sum(F.log10(coalesce("count", lit(0)) + SMOOTHING)).alias("others_mass"),
        )
        others_mass = coalesce("others_mass", lit(0.0))
        base_log_norm = col("n_tokens") * log10(
            model.n_tokens + SMOOTHING * (model.n_distinct + 1)
        )
        rare_log_prob = (
            col("rare_mass") + others_mass - col("n_rare") * log10(model.rare_mass)
        )
        metrics = scored.join(other_totals, "row", "left").select(
            KEY,
            "n_tokens",
            (col("n_known") + coalesce("others_known", lit(0))).alias("n_known"),
            (col("mass") + others_mass - base_log_norm).alias("base_score"),
            (col("network_score") + rare_log_prob).alias("score"),
        )
        return join_on_row_key(docs, materialize(metrics.dropDuplicates([KEY])))


def _count_tokens(texts: DataFrame) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in split_batches(batches, COUNT_BATCH_BYTES):
            words = [
                split_words(pc.ascii_lower(chunk["text"]))[0]
                for chunk in split_batches([batch])
            ]
            word_counts = pc.value_counts(pa.chunked_array(words))
            yield {
                "token": word_counts.field("values"),
                "count": word_counts.field("counts"),
            }
            yield {"token": [END_TOKEN], "count": [len(batch)]}

    return (
        map_partitions(texts, count_partition, "token string, count long")
        .groupBy("token")
        .agg(F.sum("count").alias("count"))
    )


def _lookup_ranks(words: TokenizedTexts, ranked_words: pa.Array) -> np.ndarray:
    """Return each word's index in `ranked_words`, or `len(ranked_words)` if it is missing."""
    indices = pc.index_in(
        words.vocabulary, value_set=ranked_words.cast(words.vocabulary.type)
    )
    return indices.fill_null(len(ranked_words)).to_numpy()[words.ids]


def _to_network_ids(
    words: TokenizedTexts, ranks: np.ndarray, vocab_size: int
) -> list[np.ndarray]:
    """Return the network's token ids for each text, terminated by `END`."""
    flat_ids = np.insert(
        np.where(ranks < vocab_size, ranks + FIRST_WORD, RARE),
        np.cumsum(words.counts),
        END,
    )
    return np.split(flat_ids, np.cumsum(words.counts + 1)[:-1])


def _encode(docs: DataFrame, vocab_words: pa.Array) -> DataFrame:
    """Encode each document as token `ids`, with a shuffle key (`draw`) that also spreads out duplicate texts."""

    def encode_batch(batch: pa.RecordBatch) -> Columns:
        words = TokenizedTexts.of(pc.ascii_lower(batch["text"]))
        ids = _to_network_ids(
            words, _lookup_ranks(words, vocab_words), len(vocab_words)
        )
        return {
            "draw": batch["draw"],
            "ids": [document.astype(ID).tobytes() for document in ids],
        }

    keyed_docs = docs.select(xxhash64("doc_id", "text").alias("draw"), whole_text())
    return map_batches(keyed_docs, encode_batch, "draw long, ids binary")


def _run_network(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's network score, its totals over the frequent words, and the remaining `other_words`.

    `mass` sums the log10 smoothed counts of the frequent words and the end token. `rare_mass` sums only those
    outside the network's vocabulary.
    """
    network = model.network
    n_documents = model.n_documents
    ranked_words = model.frequent["token"].combine_chunks()
    log_counts = np.append(np.log10(model.frequent["count"].to_numpy() + SMOOTHING), 0)
    vocab_size = int(network.class_bounds[-1]) - FIRST_WORD

    def encode_batch(batch: pa.RecordBatch) -> tuple[Columns, list[np.ndarray]]:
        words = TokenizedTexts.of(pc.ascii_lower(batch["text"]))
        ranks = _lookup_ranks(words, ranked_words)
        is_other = ranks == len(ranked_words)
        is_rare = ranks >= vocab_size
        mass = log_counts[ranks]
        n_others = segment_sums(is_other, words.counts)
        columns = {
            KEY: batch[KEY].to_pylist(),
            "n_tokens": words.counts + 1,
            "n_known": words.counts - n_others + (n_documents > 0),
            "n_rare": segment_sums(is_rare, words.counts),
            "mass": segment_sums(mass, words.counts) + log10(n_documents + SMOOTHING),
            "rare_mass": segment_sums(mass * is_rare, words.counts),
            "other_words": to_list_array(
                words.vocabulary.take(words.ids[is_other]), n_others
            ),
        }
        return columns, _to_network_ids(words, ranks, vocab_size)

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        encoded = map(encode_batch, split_batches(batches, ENCODE_BATCH_BYTES))
        for group in batch_by_size(
            encoded, lambda item: item[0]["n_tokens"].sum(), STREAM_TOKENS
        ):
            scores = network.log_likelihoods(
                [ids for _, documents in group for ids in documents]
            ) / log(10)
            for columns, documents in group:
                yield {**columns, "network_score": scores[: len(documents)]}
                scores = scores[len(documents) :]

    schema = (
        f"{KEY} binary, n_tokens long, n_known long, n_rare long, mass double, rare_mass double, "
        "other_words array<string>, network_score double"
    )
    return map_partitions(docs.select(row_key(), whole_text()), score_partition, schema)
