"""Link components in near-duplicate buckets left unresolved by pivot comparisons, such as templated pages.

Every node outside a bucket's largest component must be compared with the rest of the bucket. The comparisons are
split into tiles of bounded size, shuffling only ids and sketches. One sketch is a parity bitmap of the shingles
(Sandes et al., 2020): the Hamming distance between two bitmaps is a lower bound on the size of the sets' symmetric
difference, which prunes nearly all pairs with no false negatives. Texts are joined only for the remaining candidates.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    ceil,
    coalesce,
    col,
    count,
    explode,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from tablewright.llm import hyperminhash
from tablewright.llm.hyperminhash import Similarity
from tablewright.llm.tasks import Columns, map_batches
from tablewright.operators.duplicates import connected_components
from tablewright.operators.joins import lookup_join, lookup_join_exploded
from tablewright.session import get_shuffle_partitions
from tablewright.sources.scratch import ScratchSpace

# Bounds on the number of shingles per tile side. Each node adds a fixed overhead to its shingle count.
MIN_TILE_SHINGLES = 10_000
MAX_TILE_SHINGLES = 1_000_000
NODE_OVERHEAD = 100

# If the tiles need more texts per node than this, verify a subset first: its links prune most of the remaining work.
TEXTS_PER_NODE = 8

BITS_PER_SHINGLE = 4
COMPARED_WORDS = 1 << 18

_PLACE = ["bucket", "tile", "node", "part", "is_outsider", "is_probe", "is_target"]
_SKETCHES = ["node", "size", "registers", "bitmap"]


def merge_components(
    nodes: DataFrame, links: DataFrame, similarity: Similarity, scratch: ScratchSpace
) -> DataFrame:
    """Map each component (`part`) to its `root`, using the known `links` and all links within the nodes' `buckets`.

    `nodes` must also have the columns `node`, `part`, `size`, `largest_partner`, `registers` and `text`.
    """
    node_count, total_weight = nodes.agg(
        count("*"), F.sum((col("size") + NODE_OVERHEAD) * size("buckets"))
    ).first()
    if not node_count:
        return connected_components(links).toDF("part", "root")
    target_tile_size = total_weight // (2 * get_shuffle_partitions(nodes.sparkSession))
    tile_size = min(max(target_tile_size, MIN_TILE_SHINGLES), MAX_TILE_SHINGLES)
    text_budget = TEXTS_PER_NODE * node_count
    nodes = current_nodes = scratch.keep(_with_bitmaps(nodes, similarity))
    while True:
        candidates = scratch.keep(
            _screen(
                lookup_join(
                    _assign_tiles(current_nodes, tile_size),
                    nodes.select(_SKETCHES),
                    "node",
                ),
                similarity,
            )
        )
        num_batches = int(candidates.count() // text_budget) + 1
        batch = candidates.filter(pmod(xxhash64("bucket", "tile"), num_batches) == 0)
        new_links = scratch.keep(
            _verify(
                lookup_join(batch, nodes.select(*_SKETCHES, "text"), "node"), similarity
            )
        )
        links = connected_components(new_links.union(links))
        if num_batches == 1:
            return links.toDF("part", "root")
        current_nodes = lookup_join(
            nodes, links.toDF("part", "root"), "part"
        ).withColumn("part", coalesce("root", "part"))
        text_budget *= 2


def parity_bitmap(shingles: np.ndarray) -> np.ndarray:
    """Build a bitmap in which each shingle toggles one bit. Its length in 64-bit words is a power of two."""
    num_bits = max(1 << (BITS_PER_SHINGLE * len(shingles) - 1).bit_length(), 64)
    flip_counts = np.bincount(
        (shingles % np.uint64(num_bits)).astype(np.intp), minlength=num_bits
    )
    return np.packbits(flip_counts % 2).view(np.uint64)


def fold_bitmaps(bitmaps: list[np.ndarray], width: int) -> np.ndarray:
    """XOR-fold each bitmap to `width` words and return a matrix with one column per bitmap."""
    return np.stack(
        [np.bitwise_xor.reduce(bitmap.reshape(-1, width)) for bitmap in bitmaps], axis=1
    )


def _with_bitmaps(nodes: DataFrame, similarity: Similarity) -> DataFrame:
    def add_bitmaps(batch: pa.RecordBatch) -> Columns:
        bitmaps = [
            parity_bitmap(shingles).tobytes()
            for shingles in similarity.sets(batch["text"])
        ]
        return dict(zip(batch.schema.names, batch.columns), bitmap=bitmaps)

    return map_batches(nodes, add_bitmaps, f"{nodes.schema.toDDL()}, bitmap binary")


def _assign_tiles(nodes: DataFrame, tile_size: int) -> DataFrame:
    """Split each bucket into a grid that pairs each node outside its largest component with every member once.

    Each such node is replicated across one row of tiles as a probe, and each member down one column as a target.
    Members whose size is incompatible with the bucket's size range are dropped.
    """
    members = nodes.select(
        "node", "part", "size", "largest_partner", explode("buckets").alias("bucket")
    )
    component_stats = members.groupBy("bucket", "part").agg(
        F.sum(col("size") + NODE_OVERHEAD).alias("weight"),
        F.min("size").alias("smallest"),
        F.max("largest_partner").alias("largest"),
    )
    grids = component_stats.groupBy("bucket").agg(
        F.max(struct("weight", "part"))["part"].alias("largest_part"),
        ceil((F.sum("weight") - F.max("weight")) / tile_size).alias("rows"),
        ceil(F.sum("weight") / tile_size).alias("columns"),
        F.min("smallest").alias("smallest"),
        F.max("largest").alias("largest"),
    )
    rows = col("rows")
    columns = col("columns")
    tile = col("tile")
    is_outsider = col("part") != col("largest_part")
    row_start = pmod(xxhash64("node"), rows) * columns
    column = pmod(xxhash64("node"), columns)
    column_tiles = sequence(column, rows * columns - 1, columns)
    tiles = when(
        is_outsider,
        array_union(column_tiles, sequence(row_start, row_start + columns - 1)),
    )
    is_probe = is_outsider & tile.between(row_start, row_start + columns - 1)
    return (
        lookup_join_exploded(members, grids.filter(rows > 0), "bucket")
        .filter("largest_partner >= smallest AND size <= largest")
        .withColumn("tile", explode(tiles.otherwise(column_tiles)))
        .withColumns(
            {
                "is_outsider": is_outsider,
                "is_probe": is_probe,
                "is_target": tile % columns == column,
            }
        )
        .select(_PLACE)
    )


def _screen(tiles: DataFrame, similarity: Similarity) -> DataFrame:
    """Return the tile assignments of nodes that belong to at least one candidate pair in that tile."""

    def filter_candidates(tile: pa.Table) -> pa.Table:
        is_candidate = np.zeros(len(tile), bool)
        for probe, targets in _find_candidate_pairs(
            tile, tile["part"].to_numpy(), similarity
        ):
            is_candidate[probe] = is_candidate[targets] = True
        return tile.select(_PLACE).filter(is_candidate)

    return tiles.groupBy("bucket", "tile").applyInArrow(
        filter_candidates, tiles.select(_PLACE).schema
    )


def _verify(tiles: DataFrame, similarity: Similarity) -> DataFrame:
    """Verify candidate pairs on their full shingle sets and return a spanning forest of component links per tile."""

    def link_components(tile: pa.Table) -> pa.Table:
        components = tile["part"].to_numpy().copy()
        shingle_sets = similarity.sets(tile["text"].combine_chunks())
        high_ids, low_ids = [], []
        for probe, targets in _find_candidate_pairs(tile, components, similarity):
            matches = targets[
                similarity.links(
                    shingle_sets[probe], [shingle_sets[target] for target in targets]
                )
            ]
            root, *merged = sorted({components[probe], *components[matches]})
            components[np.isin(components, merged)] = root
            high_ids += merged
            low_ids += [root] * len(merged)
        return pa.table(
            {
                "high": pa.array(high_ids, pa.int64()),
                "low": pa.array(low_ids, pa.int64()),
            }
        )

    return tiles.groupBy("bucket", "tile").applyInArrow(
        link_components, "high long, low long"
    )


def _find_candidate_pairs(
    tile: pa.Table, components: np.ndarray, similarity: Similarity
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each probe with the targets that pass all sketch filters and are still in different `components`."""
    nodes, sizes, is_outsider = (
        tile[name].to_numpy() for name in ("node", "size", "is_outsider")
    )
    registers = hyperminhash.from_bytes(tile["registers"])
    bands = hyperminhash.bands(registers)
    # Compare a pair only in its first shared bucket, and in one direction if both are outside the largest component.
    earlier_bands = bands[:, : np.argmax(bands[0] == tile["bucket"][0].as_py())]
    for probe, targets in _filter_by_hamming_distance(tile, similarity.percent):
        targets = targets[
            (components[targets] != components[probe])
            & (~is_outsider[targets] | (nodes[targets] < nodes[probe]))
        ]
        targets = targets[(earlier_bands[targets] != earlier_bands[probe]).all(axis=1)]
        if len(targets):
            sketches = (
                registers[probe],
                registers[targets],
                sizes[probe],
                sizes[targets],
            )
            targets = targets[
                hyperminhash.may_reach_threshold(similarity.percent / 100, *sketches)
            ]
        if len(targets):
            yield probe, targets


def _filter_by_hamming_distance(
    tile: pa.Table, percent: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each probe with the targets, excluding itself, within the Hamming distance that the threshold allows.

    A match requires (100 + percent) * difference <= (100 - percent) * (sum of both sizes). Matching sets have similar
    sizes, so their bitmaps either have the same width, or one is twice as wide and is folded.
    """
    bitmaps = [
        np.frombuffer(bitmap, np.uint64) for bitmap in tile["bitmap"].to_pylist()
    ]
    widths = np.array([len(bitmap) for bitmap in bitmaps])
    tolerances = (100 - percent) * tile["size"].to_numpy()
    is_probe, is_target = (tile[name].to_numpy() for name in ("is_probe", "is_target"))
    for probe_width in np.unique(widths[is_probe]):
        for target_width in np.intersect1d(
            [probe_width // 2, probe_width, probe_width * 2], widths[is_target]
        ):
            probes = np.flatnonzero(is_probe & (widths == probe_width))
            targets = np.flatnonzero(is_target & (widths == target_width))
            common_width = min(probe_width, target_width)
            probe_bits, target_bits = (
                fold_bitmaps([bitmaps[row] for row in rows], common_width)
                for rows in (probes, targets)
            )
            batch_size = max(COMPARED_WORDS // target_bits.size, 1)
            for start in range(0, len(probes), batch_size):
                batch = probes[start : start + batch_size, None]
                distances = np.bitwise_count(
                    probe_bits[:, start : start + batch_size, None]
                    ^ target_bits[:, None]
                ).sum(0, np.int64)
                is_close = (
                    (100 + percent) * distances
                    <= tolerances[batch] + tolerances[targets]
                ) & (batch != targets)
                for row in np.flatnonzero(is_close.any(axis=1)):
                    yield batch[row, 0], targets[is_close[row]]
