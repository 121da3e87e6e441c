"""Mine collocations: phrases whose words occur together far more often than apart."""

from __future__ import annotations

from math import isqrt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    call_function,
    col,
    count,
    desc,
    explode,
    floor,
    lit,
    log2,
    min_by,
    pmod,
    row_number,
    sequence,
    size,
    split,
    xxhash64,
)

from tablewright.llm.phrase_counts import MAX_NUMBERED_WORDS, MAX_WORDS, count_phrases
from tablewright.operators.joins import lookup_join
from tablewright.session import get_shuffle_partitions
from tablewright.sources.scratch import ScratchSpace, materialize

# The score of a phrase whose parts only ever occur together.
MAX_SCORE = 1_000_000

BANDS_PER_DOUBLING = 32


def mine_collocations(
    docs: DataFrame,
    min_count: int = 10,
    nested_percent: int = 50,
    max_numbered_words: int = MAX_NUMBERED_WORDS,
) -> DataFrame:
    """Return each `lang` and two- or three-word `phrase` with a `count` of at least `min_count`, and its `score`.

    Each two-way split of a phrase has a `left_count`, a `right_count` and the score
    floor(1,000,000 * count ** 2 / (left_count * right_count)), in exact arithmetic. The lowest-scoring split is used,
    with ties broken by earliest position. A phrase is dropped if a longer frequent phrase contains it and has at least
    `nested_percent` percent of its count. `n_words` is the total word count for the language.

    See `count_phrases` for tokenisation. Null text is treated as empty and a null language as 'und'. Long texts are not
    truncated and duplicate rows are all counted. Only `text` and `lang` are read. Empty input gives an empty result.
    """
    with ScratchSpace(docs.sparkSession) as scratch:
        phrases, totals = count_phrases(docs, min_count, scratch, max_numbered_words)
        splits = _cuts(phrases)
        scored = lookup_join(
            _select_min_score_splits(splits, phrases),
            _max_enclosing_counts(splits),
            ["lang", "phrase"],
        )
        is_nested = col("enclosing_count") * 100 >= col("count") * nested_percent
        non_nested = scored.filter(~is_nested.eqNullSafe(True)).drop("enclosing_count")
        return materialize(lookup_join(non_nested, totals, "lang"))


def select_top_collocations(collocations: DataFrame, top_k: int) -> DataFrame:
    """Return the `top_k` phrases per language by descending score, descending count, then phrase, with a 1-based `rank`.

    A score histogram prunes nearly all phrases. Many can remain if their scores are similar, so they are ranked
    in stages over progressively fewer hash buckets, to avoid sending all of them to a single task.
    """
    num_partitions = get_shuffle_partitions(collocations.sparkSession)
    collocations = _prune_by_score_histogram(collocations, top_k)
    for num_buckets in (num_partitions, isqrt(num_partitions), 1):
        bucket_window = Window.partitionBy(
            "lang", pmod(xxhash64("phrase"), lit(num_buckets))
        )
        rank = row_number().over(
            bucket_window.orderBy(desc("score"), desc("count"), "phrase")
        )
        collocations = collocations.withColumn("rank", rank.cast("long")).filter(
            col("rank") <= top_k
        )
    return collocations


def _prune_by_score_histogram(collocations: DataFrame, top_k: int) -> DataFrame:
    """Keep the phrases in log-scale score bands that have fewer than `top_k` phrases of the same language above them."""
    band = floor(BANDS_PER_DOUBLING * log2(col("score") + 1)).alias("band")
    histogram = collocations.groupBy("lang", band).agg(
        count("*").alias("size"), F.min("score").alias("least")
    )
    count_above = F.sum("size").over(
        Window.partitionBy("lang").orderBy(desc("band"))
    ) - col("size")
    thresholds = (
        histogram.withColumn("above", count_above)
        .filter(col("above") < top_k)
        .groupBy("lang")
        .agg(F.min("least"))
    )
    return (
        lookup_join(collocations, thresholds.toDF("lang", "least"), "lang")
        .filter("score >= least")
        .drop("least")
    )


def _cuts(phrases: DataFrame) -> DataFrame:
    """Explode each phrase into one row per split position (`cut`), with its `left` and `right` parts."""
    words = split("phrase", " ")
    position = col("cut")
    parts = {
        "left": F.slice(words, 1, position),
        "right": F.slice(words, position + 1, MAX_WORDS),
    }
    positions = sequence(lit(1), size(words) - 1)
    splits = phrases.filter(col("phrase").contains(" ")).withColumn(
        "cut", explode(positions)
    )
    return splits.withColumns(
        {side: array_join(part, " ") for side, part in parts.items()}
    )


def _select_min_score_splits(splits: DataFrame, phrases: DataFrame) -> DataFrame:
    for side in ("left", "right"):
        splits = lookup_join(
            splits, phrases.toDF("lang", side, f"{side}_count"), ["lang", side]
        )
    phrase_count, left_count, right_count = (
        col(name).cast("decimal(19, 0)")
        for name in ("count", "left_count", "right_count")
    )
    score = call_function(
        "div", phrase_count * phrase_count * MAX_SCORE, left_count * right_count
    )
    sort_key = col("score") * MAX_WORDS + col("cut")
    aggregates = [
        min_by(name, sort_key).alias(name)
        for name in ("count", "left_count", "right_count", "score")
    ]
    return splits.withColumn("score", score).groupBy("lang", "phrase").agg(*aggregates)


def _max_enclosing_counts(splits: DataFrame) -> DataFrame:
    """Return, for each nested phrase, the highest count among the longer phrases that contain it."""
    parts = splits.select(
        "lang", "count", explode(array("left", "right")).alias("phrase")
    )
    nested_phrases = parts.filter(col("phrase").contains(" "))
    return nested_phrases.groupBy("lang", "phrase").agg(
        F.max("count").alias("enclosing_count")
    )
