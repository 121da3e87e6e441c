"""Token totals by source, language and tokenizer version, maintained incrementally from signed deltas.

Only changed documents are re-tokenized. Each batch is aggregated to one delta per group. The deltas, the
new totals and the batch id are committed atomically, so each batch is applied exactly once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, grouping, lit, octet_length

from tablewright.llm.corpus import whole_text
from tablewright.llm.tasks import score_column
from tablewright.llm.tokenizing import ENCODED_BYTES, ID_BYTES, TokenizerFile
from tablewright.session import create_empty_df
from tablewright.sources.database import Database

GROUP = ("source", "lang", "tokenizer")
MEASURES = ("n_docs", "n_tokens", "n_bytes")

TOTALS = "token_totals"
DELTAS = "token_deltas"
BATCHES = "token_batches"


def count_tokens(docs: DataFrame, tokenizer: TokenizerFile) -> DataFrame:
    """Add the `tokenizer` version and the `n_tokens` and `n_bytes` of each full text, without a shuffle.

    Null or empty text has zero tokens and bytes. Every row is counted, including duplicates and rows without
    an id. Empty input returns no rows, and existing columns with these names are replaced.
    """

    def count_batch(batch: pa.RecordBatch) -> np.ndarray:
        return pc.binary_length(tokenizer.encode(batch["text"])).to_numpy() // ID_BYTES

    return docs.withColumns(
        {
            "tokenizer": lit(tokenizer.version),
            "n_tokens": score_column(
                docs.sparkSession, count_batch, whole_text(), max_bytes=ENCODED_BYTES
            ).cast("long"),
            "n_bytes": octet_length(whole_text()).cast("long"),
        }
    )


def inserted(counts_df: DataFrame) -> DataFrame:
    """Return positive deltas that add these documents' counts. Rows are not deduplicated."""
    return _signed_measures(counts_df, 1)


def deleted(counts_df: DataFrame) -> DataFrame:
    """Return negative deltas that retract these documents' original counts."""
    return _signed_measures(counts_df, -1)


def compute_deltas(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Return deltas for documents that were recounted or whose source, language or tokenizer changed."""
    return deleted(before_df).unionByName(inserted(after_df))


class TokenRollup:
    """Token totals stored under `root`. A null source or language forms its own group."""

    def __init__(self, spark: SparkSession, root: str):
        self._database = Database(spark, root)

    def totals(self) -> DataFrame:
        """Return the `MEASURES` for every `GROUP` that has documents."""
        if TOTALS in self._database:
            return self._database.read(TOTALS)
        columns = [
            *(f"{name} string" for name in GROUP),
            *(f"{name} long" for name in MEASURES),
        ]
        return create_empty_df(self._database.spark, ", ".join(columns))

    def subtotals(self) -> DataFrame:
        """Return the totals plus per-tokenizer subtotals across sources (`all_sources`), languages (`all_langs`) and both."""
        grouping_sets = [
            [*dimensions, "tokenizer"]
            for dimensions in (["source", "lang"], ["source"], ["lang"], [])
        ]
        flags = [
            (grouping(name) == 1).alias(f"all_{name}s") for name in ("source", "lang")
        ]
        return (
            self.totals()
            .groupingSets(grouping_sets, *GROUP)
            .agg(*flags, *(F.sum(name).alias(name) for name in MEASURES))
        )

    def commit(self, batch_id: str, changes_df: DataFrame) -> bool:
        """Apply a batch of changes idempotently. Return True if applied, or False if `batch_id` was already committed.

        Raise `ValueError` and commit nothing if the batch retracts more than a group contains.
        """
        return self._database.run_on_latest(lambda: self._commit(batch_id, changes_df))

    def _commit(self, batch_id: str, changes_df: DataFrame) -> bool:
        database = self._database
        batch_id_col = lit(batch_id).alias("batch_id")
        if (
            BATCHES in database
            and not database.read(BATCHES).filter(col("batch_id") == batch_id).isEmpty()
        ):
            return False
        deltas = database.write(
            DELTAS, _aggregate_deltas(changes_df).select(batch_id_col, "*")
        )
        totals = database.write(
            TOTALS,
            _aggregate_deltas(
                self.totals().unionByName(deltas.read(database.spark).drop("batch_id"))
            ),
        )
        invalid_row = (
            totals.read(database.spark)
            .filter("n_docs <= 0 OR n_tokens < 0 OR n_bytes < 0")
            .first()
        )
        if invalid_row:
            raise ValueError(
                f"batch {batch_id!r} takes back what was never counted, leaving {invalid_row.asDict()}"
            )
        batch_record_df = database.spark.range(1, numPartitions=1).select(batch_id_col)
        database.publish(
            replace={TOTALS: totals}, append={DELTAS: deltas, BATCHES: batch_record_df}
        )
        return True


def _signed_measures(counts_df: DataFrame, sign: int) -> DataFrame:
    measure_cols = [lit(1), *(coalesce(name, lit(0)) for name in MEASURES[1:])]
    group_cols = [col(name).cast("string") for name in GROUP]
    return counts_df.select(
        *group_cols, *(sign * measure.cast("long") for measure in measure_cols)
    ).toDF(*GROUP, *MEASURES)


def _aggregate_deltas(changes_df: DataFrame) -> DataFrame:
    aggregated_df = changes_df.groupBy(*GROUP).agg(
        *(F.sum(name).alias(name) for name in MEASURES)
    )
    return aggregated_df.filter(" OR ".join(f"{name} != 0" for name in MEASURES))
