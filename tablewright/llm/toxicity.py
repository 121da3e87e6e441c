"""Score toxicity by weighted lexicon matches per word. The lexicon is either supplied or learned from labels."""

from __future__ import annotations

from dataclasses import replace

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    concat,
    count_if,
    explode,
    greatest,
    lit,
    log,
    median,
    substring,
    when,
)

from tablewright.llm.corpus import sample_labelled_docs, whole_text
from tablewright.llm.lexicon import Lexicon, Matcher, spell_words
from tablewright.llm.tasks import Columns, map_batches, score_column
from tablewright.llm.words import TokenizedTexts
from tablewright.session import collect_bounded
from tablewright.sources.scratch import ScratchSpace

THRESHOLD = 0.3

# Smoothing term added to each word count, so that one weak match cannot flag a very short text.
LENGTH_PRIOR = 100

# Minimum toxic-to-clean frequency ratio and minimum log-likelihood ratio for a term to be learned.
MIN_LIFT = 10
MIN_EVIDENCE = 7

STEM_LENGTHS = range(3, 9)

# Minimum distinct clean contexts and maximum toxic lift for a phrase to become an exception to its term.
MIN_HARMLESS_USES = 3
MAX_HARMLESS_LIFT = 2


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add a `score` column that is 0 with no matches and approaches 1 as match density grows. Does not shuffle.

    Null and empty texts score 0, as does every text if the lexicon is empty. Long texts are not truncated.
    Rows are scored independently, including duplicates and rows without an id. Empty input returns no rows,
    and an existing `score` column is replaced.
    """
    return docs.withColumn("score", toxicity(docs.sparkSession, lexicon))


def drop_toxic(
    docs: DataFrame, lexicon: Lexicon, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below `threshold`, unchanged."""
    return docs.filter(toxicity(docs.sparkSession, lexicon) < threshold)


def toxicity(spark: SparkSession, lexicon: Lexicon) -> Column:
    return 1 - F.pow(0.5, _match_density(spark, lexicon) / lexicon.half_density)


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 30_000,
    max_terms: int = 500_000,
) -> Lexicon:
    """Learn toxic words and stems from up to `max_examples` documents labelled in `labels` (doc_id, toxic).

    Every qualifying term is included, so no tie-breaking is needed. The exceptions are all harmless words that a
    stem would match, and all phrases in which an adjacent word makes a term harmless. The lexicon is sent to every
    task, so more than `max_terms` terms, harmless words or harmless phrases raises an error; nothing is truncated.
    The lexicon is empty unless there are both toxic and clean examples.
    """
    spark = docs.sparkSession
    with ScratchSpace(spark) as scratch:
        examples_df = scratch.keep(
            sample_labelled_docs(docs, labels, "toxic", max_examples, whole_text())
        )
        word_counts_df = scratch.keep(_count_term_occurrences(examples_df))
        stemmed_df = word_counts_df.withColumn("stem", explode(_stems(col("term"))))
        # A stem must generalize to unseen words, so score it by the number of distinct words that support it.
        stem_counts_df = stemmed_df.groupBy(col("stem").alias("term")).agg(
            *_distinct_term_counts()
        )
        total_counts = word_counts_df.agg(F.sum("toxic"), F.sum("clean")).first()
        terms_df = _filter_significant_terms(word_counts_df, *total_counts).unionByName(
            _filter_significant_terms(
                stem_counts_df, *word_counts_df.agg(*_distinct_term_counts()).first()
            )
        )
        terms_df = scratch.keep(terms_df)
        weights = dict(_collect_terms(terms_df, "terms", max_terms))
        harmless_words_df = (
            stemmed_df.filter("clean > toxic")
            .join(
                broadcast(terms_df.select(col("term").alias("stem"))),
                "stem",
                "left_semi",
            )
            .join(broadcast(terms_df), "term", "left_anti")
            .select("term")
            .distinct()
        )
        lexicon = Lexicon(
            weights,
            [
                row.term
                for row in _collect_terms(
                    harmless_words_df, "harmless words", max_terms
                )
            ],
        )
        phrases = _collect_terms(
            _find_harmless_phrases(examples_df, lexicon, _prior_odds(*total_counts)),
            "harmless phrases",
            max_terms,
        )
        lexicon = replace(
            lexicon, exceptions=[*lexicon.exceptions, *(row.term for row in phrases)]
        )
        median_density = (
            examples_df.filter("label = 1")
            .agg(median(_match_density(spark, lexicon)))
            .first()[0]
        )
    # Calibrate so that the median toxic example scores 0.75.
    return (
        replace(lexicon, half_density=median_density / 2) if median_density else lexicon
    )


def _match_density(spark: SparkSession, lexicon: Lexicon) -> Column:
    matcher = Matcher(lexicon)

    def compute_densities(batch: pa.RecordBatch) -> list[float]:
        return [
            weight / (n_words + LENGTH_PRIOR)
            for weight, n_words in map(matcher.weigh, batch["text"].to_pylist())
        ]

    return score_column(spark, compute_densities, whole_text())


def _count_term_occurrences(examples_df: DataFrame) -> DataFrame:
    """Count the occurrences of each word (`term`) in `toxic` and `clean` examples.

    Toxic occurrences are deduplicated by their two adjacent words. Otherwise every word in a toxic text with
    many near-duplicates would appear toxic.
    """

    def count_occurrences(batch: pa.RecordBatch) -> Columns:
        words = TokenizedTexts.of(
            pa.array(map(spell_words, batch["text"].to_pylist()), pa.large_string())
        )
        is_clean = batch["label"].to_numpy()[words.owners] == 0
        contexts = pa.array(words.windows(3, before=1).view("int64"), mask=is_clean)
        grouped = pa.table({"id": words.ids, "context": contexts}).group_by(
            ["id", "context"], use_threads=False
        )
        aggregated = grouped.aggregate([([], "count_all")])
        ids, context, count = (
            aggregated[name].combine_chunks() for name in ("id", "context", "count_all")
        )
        return {"term": words.vocabulary.take(ids), "context": context, "uses": count}

    is_toxic = col("context").isNotNull()
    return (
        map_batches(
            examples_df.select("text", "label"),
            count_occurrences,
            "term string, context long, uses long",
        )
        .groupBy("term", "context")
        .agg(F.sum("uses").alias("uses"))
        .groupBy("term")
        .agg(
            count_if(is_toxic).alias("toxic"),
            F.sum(when(is_toxic, 0).otherwise(col("uses"))).alias("clean"),
        )
    )


def _find_harmless_phrases(
    examples_df: DataFrame, lexicon: Lexicon, prior_odds: float
) -> DataFrame:
    """Return phrases (`term`) around lexicon matches that are not associated with toxic text, with their `clean` counts."""
    matcher = Matcher(lexicon)

    def extract_phrases(batch: pa.RecordBatch) -> Columns:
        occurrences = [
            (*occurrence, row["label"])
            for row in batch.to_pylist()
            for occurrence in matcher.phrases(row["text"])
        ]
        return {
            name: [occurrence[index] for occurrence in occurrences]
            for index, name in enumerate(("term", "context", "label"))
        }

    label = col("label")
    clean_count = col("clean")
    return (
        map_batches(
            examples_df.select("text", "label"),
            extract_phrases,
            "term string, context string, label int",
        )
        .distinct()
        .groupBy("term")
        .agg(count_if(label == 1).alias("toxic"), count_if(label == 0).alias("clean"))
        .filter(
            (clean_count >= MIN_HARMLESS_USES)
            & (col("toxic") <= MAX_HARMLESS_LIFT * prior_odds * clean_count)
        )
    )


def _collect_terms(terms_df: DataFrame, description: str, max_terms: int) -> list[Row]:
    return sorted(
        collect_bounded(
            terms_df, f"{description}; raise max_terms to allow them", max_terms
        )
    )


def _stems(word: Column) -> Column:
    stems = array(
        *(concat(substring(word, 1, length), lit("*")) for length in STEM_LENGTHS)
    )
    return F.slice(stems, 1, greatest(F.length(word) - STEM_LENGTHS.start + 1, lit(0)))


def _distinct_term_counts() -> list[Column]:
    return [count_if(col(label) > 0).alias(label) for label in ("toxic", "clean")]


def _prior_odds(total_toxic: int | None, total_clean: int | None) -> float:
    return (total_toxic or 1) / (total_clean or 1)


def _filter_significant_terms(
    counts_df: DataFrame, total_toxic: int | None, total_clean: int | None
) -> DataFrame:
    """Return the terms that meet the lift and log-likelihood ratio thresholds given these totals, with their weights."""
    toxic_count = col("toxic")
    clean_count = col("clean")
    prior_odds = _prior_odds(total_toxic, total_clean)
    lift = toxic_count / (clean_count + 0.5) / prior_odds

    def compute_llr_term(count: Column, expected_prob: float) -> Column:
        return when(
            count > 0, count * log(count / (toxic_count + clean_count) / expected_prob)
        ).otherwise(0.0)

    llr = compute_llr_term(
        toxic_count, prior_odds / (1 + prior_odds)
    ) + compute_llr_term(clean_count, 1 / (1 + prior_odds))
    significant_df = counts_df.filter(
        lit(bool(total_toxic and total_clean))
        & (lift >= MIN_LIFT)
        & (llr >= MIN_EVIDENCE)
    )
    return significant_df.select("term", (lift / (lift + 2 * MIN_LIFT)).alias("weight"))
