"""Train a network on a corpus of any size using local updates per shard and periodic model averaging.

Documents are partitioned once by content hash into shares, one per training round, and each share into shards of
about `SHARD_TOKENS` tokens. In each round, every shard trains its own replica of the network, and the replicas
are averaged. The share and shard counts depend only on the token count, so the result is independent of input
partitioning and ordering, and a larger corpus gets both more steps and more replicas.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import replace
from itertools import groupby
from math import ceil, isqrt
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod

from tablewright.llm.gru import TrainingState, Network
from tablewright.llm.tasks import Columns, iter_rows, batch_by_size, map_partitions
from tablewright.sources.scratch import ScratchSpace

ID = np.dtype("<i4")

SHARD_TOKENS = 1 << 19
MIN_SHARES = 4

# Number of token ids a task buffers at a time.
STREAM_TOKENS = 1 << 21

# Momentum across rounds compensates for the smaller effective step caused by averaging many replicas.
OUTER_MOMENTUM = 0.5

# Replicas are averaged in slices of this length so that no task receives entire networks.
SLICE_VALUES = 2048


def train(
    encoded_df: DataFrame,
    n_tokens: int,
    network: Network,
    window: int,
    learning_rate: float,
    shares: int | None = None,
) -> Network:
    """Return the network trained for one epoch on `ids` (bytes of dtype `ID`), shuffled by the hash column `draw`."""
    total_shards = max(ceil(n_tokens / SHARD_TOKENS), 1)
    shares = shares or max(MIN_SHARES, isqrt(total_shards) // 2)
    shards = ceil(total_shards / shares)
    momentum = OUTER_MOMENTUM * (1 - 1 / shards)
    velocity = np.zeros_like(network.weights)
    squares = None
    with ScratchSpace(encoded_df.sparkSession) as scratch:
        partitioned_df = scratch.keep(
            encoded_df.withColumn("share", pmod("draw", shares)).hint(
                "rebalance", "share"
            ),
            "share",
        )
        for share_index in range(shares):
            share_df = partitioned_df.filter(
                col("share") == share_index
            ).repartitionById(shards, F.hash("draw"))
            rate = learning_rate * (1 - share_index / shares)
            if state := _train_and_average(
                share_df.sortWithinPartitions("draw", "ids"),
                network,
                window,
                rate,
                squares,
            ):
                velocity = momentum * velocity + (state.weights - network.weights)
                lookahead = momentum * velocity if share_index + 1 < shares else 0
                network, squares = (
                    replace(network, weights=state.weights + lookahead),
                    state.squares,
                )
    return network


def _train_and_average(
    shards: DataFrame,
    network: Network,
    window: int,
    rate: float,
    squares: np.ndarray | None,
) -> TrainingState | None:
    """Train a replica of the network on each partition and average the replicas, weighted by token count."""

    def train_replica(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        documents = (np.frombuffer(row["ids"], ID) for row in iter_rows(batches))
        state = network.trained(
            map(np.concatenate, batch_by_size(documents, len, STREAM_TOKENS)),
            window,
            rate,
            squares,
        )
        if state.tokens:
            values = np.concatenate([state.weights, state.squares], dtype=np.float32)
            starts = range(0, len(values), SLICE_VALUES)
            slices = [
                values[start : start + SLICE_VALUES].tobytes() for start in starts
            ]
            yield {
                "start": list(starts),
                "tokens": [state.tokens] * len(starts),
                "slice": slices,
            }

    def average_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for start, rows in groupby(iter_rows(batches), itemgetter("start")):
            total_tokens, weighted_sum = 0, 0
            for row in rows:
                total_tokens += row["tokens"]
                weighted_sum += row["tokens"] * np.frombuffer(
                    row["slice"], np.float32
                ).astype(np.float64)
            yield {
                "start": [start],
                "tokens": [total_tokens],
                "slice": [(weighted_sum / total_tokens).astype(np.float32).tobytes()],
            }

    schema = "start int, tokens long, slice binary"
    replicas_df = map_partitions(shards.select("ids"), train_replica, schema)
    # Sum in a fixed order so that floating-point rounding is deterministic.
    sorted_df = replicas_df.repartition("start").sortWithinPartitions(
        replicas_df.columns
    )
    slices = sorted(map_partitions(sorted_df, average_slices, schema).collect())
    if not slices:
        return None
    return TrainingState(
        *np.split(np.frombuffer(b"".join(row.slice for row in slices), np.float32), 2),
        slices[0].tokens,
    )
