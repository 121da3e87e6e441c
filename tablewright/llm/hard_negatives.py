"""Mine hard negatives for contrastive training: rows with a different label that score just below a positive.

Rows are hash-partitioned into shards by id, so frequent labels or vectors cause no skew. Each pair of a shard
and an anchor block (a tile) is processed in a task of bounded size, which searches the shard's inverted
multi-index. Spark then ranks the few candidates from each shard. This runs once for the positives and once for
the score windows they define. A search terminates early only on proven bounds, so the result is exact.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    struct,
    xxhash64,
)

from tablewright.llm.multi_index import (
    HIGHEST,
    LOWEST,
    MultiIndex,
    Points,
    fit_codebooks,
)
from tablewright.llm.tasks import MAX_TASKS
from tablewright.sources.scratch import ScratchSpace, materialize
from tablewright.sources.shipping import distribute_library

# Vector components per shard and per anchor block, and the number of anchors per search batch.
SHARD_VALUES = 1 << 22
BLOCK_VALUES = 1 << 21
PROBES_AT_ONCE = 1024

_HIT_COLUMNS = ["id", "window_id", "ceiling", "found_id", "score"]


@dataclass(frozen=True)
class MiningConfig:
    """Mine `positives` per anchor, and `negatives` per positive that reach at least `min_percent` of its score.

    Components are quantised as floor(`scale` * x). The two codebooks, with `codewords` entries each, are fitted on
    at most `max_sample` rows. They affect only the cost of the search, never its results.
    """

    positives: int = 5
    negatives: int = 5
    min_percent: int = 80
    scale: int = 256
    codewords: int = 16
    max_sample: int = 4096

    def __post_init__(self) -> None:
        if (
            min(self.positives, self.negatives, self.codewords, self.max_sample) < 1
            or not 0 <= self.min_percent <= 100
        ):
            raise ValueError(
                "all counts must be positive, and min_percent from 0 to 100"
            )


def mine_hard_negatives(
    embeddings: DataFrame, is_anchor: Column, config: MiningConfig = MiningConfig()
) -> DataFrame:
    """Return rows of `anchor_id`, `positive_id`, `rank`, `negative_id`, `positive_score` and `negative_score`.

    `embeddings` needs `vec_id`, `embedding` and `label`. A score is the exact inner product of the quantised
    vectors. Rows rank by descending score, then ascending id. An anchor's positives are the top other rows with
    the same label. A positive's negatives are the top rows with other labels that score from `min_percent` to
    100 per cent of its score, so a positive with a score below zero has none.

    Rows with a null id, label or vector, or with a null or non-finite component, are dropped. Shorter vectors,
    including empty ones, are zero-padded. Rows are deduplicated by id, keeping the minimum by label and vector.
    Other columns are ignored, empty input gives empty output, and a score that overflows 64 bits raises an error.
    """
    with ScratchSpace(embeddings.sparkSession) as scratch:
        points = scratch.keep(_prepare_points(embeddings, is_anchor, config.scale))
        index = _ShardedIndex(points, config)
        anchors = points.filter("is_anchor").drop("is_anchor")
        full_range = _score_window(col("id"), lit(LOWEST), lit(HIGHEST))
        positives = index.search(
            anchors.withColumn("windows", array(full_range)),
            config.positives,
            same_label=True,
        )

        floor = call_function(
            "div",
            col("score").cast("decimal(19, 0)") * config.min_percent + 99,
            lit(100),
        )
        window_list = collect_list(
            _score_window(col("found_id"), floor, col("score"))
        ).alias("windows")
        windows = positives.filter("score >= 0").groupBy("id").agg(window_list)
        negatives = index.search(
            scratch.keep(anchors.join(windows, "id")),
            config.negatives,
            same_label=False,
        )
        columns = (
            "anchor_id",
            "positive_id",
            "rank",
            "negative_id",
            "positive_score",
            "negative_score",
        )
        return materialize(
            negatives.select(
                "id", "window_id", "rank", "found_id", "ceiling", "score"
            ).toDF(*columns)
        )


def _prepare_points(embeddings: DataFrame, is_anchor: Column, scale: int) -> DataFrame:
    """Drop invalid rows and deduplicate, returning `id`, `label`, the unscaled `vector` and `is_anchor`."""
    is_float32 = (
        dict(embeddings.select("embedding").dtypes)["embedding"] == "array<float>"
    )
    vector = col("embedding").cast("array<float>" if is_float32 else "array<double>")
    # Spark orders NaN above infinity, and a null component makes the whole condition null.
    is_finite = forall(
        vector, lambda component: F.abs(component.cast("double") * scale) < float("inf")
    )
    row = struct(
        col("label").cast("string").alias("label"),
        vector.alias("vector"),
        is_anchor.alias("is_anchor"),
    )
    valid_df = embeddings.filter(is_finite).dropna(subset=["vec_id", "label"])
    return (
        valid_df.groupBy(col("vec_id").cast("long").alias("id"))
        .agg(F.min(row).alias("row"))
        .select("id", "row.*")
    )


def _score_window(window_id: Column, floor: Column, ceiling: Column) -> Column:
    return struct(
        window_id.alias("window_id"), floor.alias("floor"), ceiling.alias("ceiling")
    )


class _ShardedIndex:
    def __init__(self, points: DataFrame, config: MiningConfig):
        distribute_library(points.sparkSession)
        n_rows, n_anchors, max_dim = points.agg(
            F.count("*"), count_if("is_anchor"), F.max(size("vector"))
        ).first()
        self.points = points.drop("is_anchor")
        self.scale = config.scale
        self.width = max(max_dim or 0, 2)
        self.shards = max(
            ceil(n_rows * self.width / SHARD_VALUES),
            points.sparkSession.sparkContext.defaultParallelism,
        )
        self.blocks = max(ceil(n_anchors * self.width / BLOCK_VALUES), 1)
        # Downsample first so that tasks do not each send a full-size sample.
        downsampled = points.filter(
            pmod(F.hash("id"), lit(max(n_rows // config.max_sample, 1))) == 0
        )
        sample = (
            downsampled.orderBy(xxhash64("id"))
            .limit(config.max_sample)
            .select("vector")
            .toArrow()["vector"]
        )
        vectors = (
            _quantise_vectors(sample, self.width, self.scale)
            if len(sample)
            else np.zeros((1, self.width))
        )
        self.codebooks = fit_codebooks(vectors, config.codewords)

    def search(self, probes: DataFrame, count: int, same_label: bool) -> DataFrame:
        """Return the top `count` rows in each of a probe's score `windows`, as `found_id`, `score` and `rank`."""
        n_shards = self.shards
        n_tiles = self.shards * self.blocks
        codebooks = self.codebooks
        width = self.width
        scale = self.scale

        def replicate_to_tiles(
            df: DataFrame, first: Column, last: Column, step: int
        ) -> DataFrame:
            tiled = df.withColumn(
                "tile",
                explode(sequence(first.cast("int"), last.cast("int"), lit(step))),
            )
            # Both sides derive from the same table, so re-alias the columns to avoid ambiguous references.
            return tiled.toDF(*tiled.columns).repartitionById(
                min(n_tiles, MAX_TASKS), "tile"
            )

        def search_tile(shard: pa.Table, block: pa.Table) -> pa.Table:
            return _search_tile(
                shard, block, codebooks, width, scale, count, same_label
            )

        shard, block = (
            pmod(xxhash64("id"), lit(n_buckets))
            for n_buckets in (n_shards, self.blocks)
        )
        by_shard = replicate_to_tiles(
            self.points, shard, lit(n_tiles - 1), n_shards
        ).groupBy("tile")
        by_block = replicate_to_tiles(
            probes, block * n_shards, (block + 1) * n_shards - 1, 1
        ).groupBy("tile")
        hits = by_shard.cogroup(by_block).applyInArrow(
            search_tile, ", ".join(f"{name} long" for name in _HIT_COLUMNS)
        )
        rank_window = Window.partitionBy("id", "window_id").orderBy(
            desc("score"), "found_id"
        )
        return hits.withColumn("rank", row_number().over(rank_window)).filter(
            col("rank") <= count
        )


def _search_tile(
    shard: pa.Table,
    block: pa.Table,
    codebooks: Sequence[np.ndarray],
    width: int,
    scale: int,
    count: int,
    same_label: bool,
) -> pa.Table:
    results = [np.zeros((len(_HIT_COLUMNS), 0), np.int64)]
    if len(shard) and len(block):
        labels = (
            pa.concat_arrays([*shard["label"].chunks, *block["label"].chunks])
            .dictionary_encode()
            .indices
        )
        points, probes = (
            Points(
                table["id"].to_numpy(),
                codes,
                _quantise_vectors(table["vector"], width, scale),
            )
            for table, codes in zip(
                (shard, block), np.split(labels.to_numpy(), [len(shard)])
            )
        )
        windows = block["windows"].combine_chunks()
        sizes = windows.value_lengths().to_numpy()
        window_ids, floors, ceilings = (
            _pad_to_matrix(field.to_numpy(), sizes, sizes.max(), padding)
            for field, padding in zip(windows.flatten().flatten(), (0, HIGHEST, LOWEST))
        )
        index = MultiIndex(points, codebooks)
        for start in range(0, len(block), PROBES_AT_ONCE):
            batch = slice(start, start + PROBES_AT_ONCE)
            hits = index.search(
                probes.take(batch), floors[batch], ceilings[batch], count, same_label
            )
            coords = np.divmod(start * floors.shape[1] + hits.windows, floors.shape[1])
            results.append(
                np.array(
                    [
                        probes.ids[coords[0]],
                        window_ids[coords],
                        ceilings[coords],
                        hits.ids,
                        hits.scores,
                    ]
                )
            )
    return pa.table(list(np.concatenate(results, axis=1)), _HIT_COLUMNS)


def _quantise_vectors(vectors: pa.ChunkedArray, width: int, scale: int) -> np.ndarray:
    list_array = vectors.combine_chunks()
    components = np.floor(list_array.flatten().to_numpy().astype(np.float64) * scale)
    return _pad_to_matrix(components, list_array.value_lengths().to_numpy(), width, 0)


def _pad_to_matrix(
    values: np.ndarray, sizes: np.ndarray, width: int, padding: int
) -> np.ndarray:
    """Split `values` into consecutive rows of the given `sizes`, each padded to `width`."""
    matrix = np.full((len(sizes), width), padding, values.dtype)
    matrix[np.arange(width) < sizes[:, None]] = values
    return matrix
