"""Best-fit packing of tokenized documents into training sequences.

The packing plan is computed from the histogram of chunk lengths, which has at most `capacity` entries
regardless of corpus size. Chunks are then assigned to the planned slots by their rank within each length.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    broadcast,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

from tablewright.llm.corpus import doc_id, whole_text
from tablewright.llm.tasks import Columns, as_columns, map_batches
from tablewright.llm.tokenizing import ENCODED_BYTES, ID_BYTES, TokenizerFile, id_bytes
from tablewright.session import collect_bounded
from tablewright.sources.scratch import materialize

CAPACITY = 2048

# Minimum number of salt buckets per chunk length, and the target bucket size above which more are added.
MIN_LANES = 64
LANE_PIECES = 50_000


class SlotRange(NamedTuple):
    """Slots for `count` chunks of the same `length`, starting at `first_rank`.

    Consecutive sequences starting at `first_sequence` hold `each` chunks apiece, contiguously from `first_offset`.
    """

    length: int
    first_rank: int
    count: int
    first_sequence: int
    each: int
    first_offset: int


def chunk_documents(
    docs: DataFrame, tokenizer: TokenizerFile, capacity: int = CAPACITY, eos_id: int = 0
) -> DataFrame:
    """Tokenize each text, append `eos_id`, and split texts longer than `capacity` into full chunks and a remainder.

    Returns `doc_id`, `piece` (zero-based chunk index), `start` (token offset in the document), `length` and `ids`
    (little-endian unsigned 32-bit integers). A null or empty text produces one chunk of length 1. Rows are chunked
    independently, even with null or duplicate ids. Other columns are ignored, and empty input gives empty output.
    """

    def chunk_batch(batch: pa.RecordBatch) -> Columns:
        chunks, eos_bytes = [], id_bytes([eos_id])
        for document_id, encoded in zip(
            batch["doc_id"].to_pylist(), tokenizer.encode(batch["text"]).to_pylist()
        ):
            ids = encoded + eos_bytes
            for chunk_index, start in enumerate(
                range(0, len(ids) // ID_BYTES, capacity)
            ):
                chunk = ids[start * ID_BYTES : (start + capacity) * ID_BYTES]
                metadata = {"doc_id": document_id, "piece": chunk_index, "start": start}
                chunks.append(
                    {**metadata, "length": len(chunk) // ID_BYTES, "ids": chunk}
                )
        return as_columns(chunks)

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_batches(
        docs.select(doc_id(), whole_text()), chunk_batch, schema, ENCODED_BYTES
    )


def pack(chunks: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Assign each chunk a `sequence_id` and `offset` using exact best-fit decreasing on `length`.

    Sequences are numbered from 0 and filled without gaps. Chunks of equal length are assigned in order of
    their row hash, so the result does not depend on partitioning; duplicate rows each get a slot. Raises
    `ValueError` if a length is null or not between 1 and `capacity`. Existing output columns are
    overwritten, and empty input gives empty output.
    """
    spark = chunks.sparkSession
    chunks = chunks.drop("sequence_id", "offset")
    length = when(col("length").between(1, capacity), col("length").cast("long")).alias(
        "length"
    )
    hashed = materialize(
        chunks.select(struct("*").alias("piece"), length, xxhash64("*").alias("draw"))
    )
    histogram = dict(
        collect_bounded(hashed.groupBy("length").count(), "lengths", capacity + 1)
    )
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces do not have a length from 1 to {capacity}"
        )

    plan = [slots._asdict() for slots in plan_slots(histogram, capacity)]
    schema = pa.schema([(name, pa.int64()) for name in SlotRange._fields])
    slots = spark.createDataFrame(pa.Table.from_pylist(plan, schema))
    ranked = _rank_within_length(
        hashed, max(MIN_LANES, max(histogram.values(), default=0) // LANE_PIECES)
    )
    return (
        ranked.join(broadcast(slots), "length")
        .withColumn("slot", col("rank") - col("first_rank"))
        .filter("slot >= 0 AND slot < count")
        .selectExpr(
            "piece.*",
            "first_sequence + slot DIV each AS sequence_id",
            "first_offset + slot % each * length AS offset",
        )
    )


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with the concatenated `ids` and its chunks' `doc_ids` and `lengths` in order.

    The output of `pack` is used as is: null ids stay null in `doc_ids`, and a duplicate document appears once
    for each time it was packed. Other columns are dropped, and empty input gives empty output.
    """
    sorted_chunks = array_sort(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    ).alias("pieces")
    return (
        packed_chunks.groupBy("sequence_id")
        .agg(sorted_chunks)
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
        )
    )


def plan_slots(histogram: Mapping[int, int], capacity: int) -> list[SlotRange]:
    """Build a best-fit decreasing packing plan from a histogram of chunk lengths.

    Consecutive sequences with equal free space are handled as one run. Each length adds at most two runs,
    and filling a run uses over half of its free space, so the plan has O(capacity log capacity) entries.
    """
    plan, runs, next_id = [], [], 0
    for length, n_chunks in sorted(histogram.items(), reverse=True):
        rank = 0
        while rank < n_chunks:
            best_fit = bisect_left(runs, (length,))
            if best_fit < len(runs):
                free_space, first_id, n_sequences = runs.pop(best_fit)
            else:
                free_space = capacity
                first_id = next_id
                n_sequences = -((rank - n_chunks) // (capacity // length))
                next_id += n_sequences
            per_sequence = free_space // length
            count = min(n_chunks - rank, per_sequence * n_sequences)
            plan.append(
                SlotRange(
                    length, rank, count, first_id, per_sequence, capacity - free_space
                )
            )
            rank += count
            n_full, rem = divmod(count, per_sequence)
            for n_added, size in (
                (per_sequence, n_full),
                (rem, int(rem > 0)),
                (0, n_sequences - n_full - (rem > 0)),
            ):
                if size and free_space > n_added * length:
                    insort(runs, (free_space - n_added * length, first_id, size))
                first_id += size
    return plan


def _rank_within_length(chunks: DataFrame, n_buckets: int) -> DataFrame:
    """Add a zero-based `rank` per length. Salting avoids skew, since full chunks may make up most of the corpus."""
    salted = chunks.withColumn("lane", pmod("draw", lit(n_buckets)))
    running_total = F.sum("count").over(Window.partitionBy("length").orderBy("lane"))
    bucket_sizes = salted.groupBy("length", "lane").count()
    offsets = bucket_sizes.select(
        "length", "lane", (running_total - col("count")).alias("before")
    )
    rank_in_bucket = row_number().over(
        Window.partitionBy("length", "lane").orderBy("draw")
    )
    return salted.join(offsets, ["length", "lane"], "left").withColumn(
        "rank", col("before") + rank_in_bucket - 1
    )
