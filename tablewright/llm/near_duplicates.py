"""Groups of near duplicates, found through banded HyperMinHash sketches and confirmed on full shingle sets.

No step lists the pairs of a bucket, however many documents fall into it:

1. Documents with equal sets become one node.
2. Each node is compared with one pivot per bucket. That gathers almost every group of near copies in one part.
3. In buckets that still span several parts, nodes are ruled out if too few of their shingles occur in
   any other part. That settles documents which merely share a passage.
4. `bucket_tiles` compares what is left across parts, by sketches first and by texts only where these leave a
   link possible. So the groups are those that comparing all pairs of every bucket would give.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_list,
    explode,
    first,
    flatten,
    floor,
    monotonically_increasing_id,
    struct,
    when,
)

from tablewright.llm import hyperminhash
from tablewright.llm.bucket_tiles import merge_components
from tablewright.llm.corpus import (
    KEY,
    doc_id,
    row_key,
    temp_column_name,
    whole_text,
    join_on_row_key,
)
from tablewright.llm.hyperminhash import Similarity
from tablewright.llm.tasks import Columns, to_list_array, map_batches
from tablewright.operators.joins import lookup_join, lookup_join_exploded, prefilter
from tablewright.sources.scratch import ScratchSpace, materialize


def near_duplicate_groups(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Group near duplicates into connected components, adding `n_shingles`, `component_id` and `kept`.

    `component_id` is the minimum `doc_id` in the component, and `kept` is true if that is the row's own id.

    A text shorter than the shingle size forms a single shingle. Null texts and texts without words have no
    shingles and never match. Rows with a null id match normally, but are kept only if their component has no
    non-null id. Long texts are not truncated, and duplicate rows get identical results. Empty input gives
    empty output, and existing output columns are overwritten.
    """
    return join_on_row_key(docs, _find_duplicate_groups(docs, similarity).drop("count"))


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return the original rows that `near_duplicate_groups` marks as `kept`, deduplicated by id and text."""
    key = temp_column_name()
    keyed = docs.withColumn(key, row_key())
    groups = _find_duplicate_groups(docs, similarity).withColumnRenamed(KEY, key)
    unique_docs = lookup_join(
        keyed, groups.filter("NOT kept OR count > 1").select(key), key, "left_anti"
    ).drop(key)
    duplicate_keys = groups.filter("kept AND count > 1").select(key)
    if duplicate_keys.isEmpty():
        return unique_docs
    deduplicated = prefilter(keyed, duplicate_keys, key, distinct=False).dropDuplicates(
        [key]
    )
    return unique_docs.union(
        deduplicated.join(duplicate_keys, key, "left_semi").drop(key)
    )


def _find_duplicate_groups(docs: DataFrame, similarity: Similarity) -> DataFrame:
    with ScratchSpace(docs.sparkSession) as scratch:
        # Materializing makes the generated node ids stable. Results do not depend on their values.
        rows = scratch.keep(
            _compute_sketches(docs, similarity).withColumn(
                "node", monotonically_increasing_id()
            )
        )
        first_aggs = [
            first(name).alias(name)
            for name in ("node", KEY, "size", "registers", "bands")
        ]
        nodes = scratch.keep(
            rows.filter("size > 0")
            .groupBy("digest")
            .agg(F.min("doc_id").alias("least"), *first_aggs)
        )
        components = _find_components(docs, nodes, similarity, scratch)
        min_ids = components.groupBy("component").agg(F.min("least").alias("least"))
        labels = lookup_join(components.drop("least"), min_ids, "component").select(
            "digest", "least"
        )
        ids_by_digest = (
            nodes.select(labels.columns)
            .union(labels)
            .groupBy("digest")
            .agg(F.min("least").alias("least"))
        )
        component_id = coalesce("least", "doc_id")
        assignments = lookup_join(rows, ids_by_digest, "digest").select(
            KEY,
            col("size").alias("n_shingles"),
            component_id.alias("component_id"),
            component_id.eqNullSafe(col("doc_id")).alias("kept"),
        )
        return materialize(assignments.groupBy(assignments.columns).count())


def _compute_sketches(docs: DataFrame, similarity: Similarity) -> DataFrame:
    def sketch_batch(batch: pa.RecordBatch) -> Columns:
        shingle_sets = similarity.sets(batch["text"])
        registers = hyperminhash.sketch(shingle_sets)
        return {
            KEY: batch[KEY],
            "doc_id": batch["doc_id"],
            "size": [len(shingles) for shingles in shingle_sets],
            "digest": [
                xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in shingle_sets
            ],
            "registers": [row.tobytes() for row in registers],
            "bands": to_list_array(
                hyperminhash.bands(registers).ravel(),
                np.full(len(shingle_sets), hyperminhash.BANDS),
            ),
        }

    schema = f"{KEY} binary, doc_id long, size long, digest binary, registers binary, bands array<long>"
    return map_batches(
        docs.select(row_key(), doc_id(), whole_text()), sketch_batch, schema
    )


def _find_components(
    docs: DataFrame, nodes: DataFrame, similarity: Similarity, scratch: ScratchSpace
) -> DataFrame:
    """Return the `digest`, minimum id (`least`) and `component` of every node with a bucket collision."""
    candidates = scratch.keep(
        _with_texts(scratch.keep(_find_bucket_collisions(nodes)), docs)
    )
    pairs = scratch.keep(_compare_with_pivots(candidates, similarity))
    assigned = scratch.keep(
        _assign_initial_components(
            candidates.select("node", "digest", "least"), pairs, scratch
        )
    )

    pending = _filter_cross_component_groups(
        assigned.select("node", "part", explode("buckets").alias("bucket")), "bucket"
    )
    pending = pending.groupBy("node").agg(
        first("part").alias("part"), collect_list("bucket").alias("buckets")
    )
    pending = scratch.keep(
        pending.join(candidates.select("node", "size", "registers", "text"), "node")
    )

    # A node connects the components of all its matching pivots, plus its own if it is itself a matched pivot.
    matches = pairs.filter("linked")
    edges = matches.select("node", "pivot").union(
        matches.select("pivot", "pivot").distinct()
    )
    edges = edges.join(assigned, "node").filter("pivot != part")
    edges = edges.selectExpr(
        "greatest(pivot, part) AS high", "least(pivot, part) AS low"
    )
    roots = merge_components(
        scratch.keep(_prune_by_overlap_bound(pending, similarity, scratch)),
        edges,
        similarity,
        scratch,
    )
    return lookup_join(assigned, roots, "part").select(
        "digest", "least", coalesce("root", "part").alias("component")
    )


def _find_bucket_collisions(nodes: DataFrame) -> DataFrame:
    """Return the nodes that share `buckets` with other nodes, with the total size of those buckets as `company`."""
    banded = nodes.select("node", explode("bands").alias("bucket"))
    members = lookup_join_exploded(
        banded, banded.groupBy("bucket").count().filter("count > 1"), "bucket"
    )
    collisions = members.groupBy("node").agg(
        F.sum("count").alias("company"), collect_list("bucket").alias("buckets")
    )
    return nodes.join(collisions, "node")


def _with_texts(nodes: DataFrame, docs: DataFrame) -> DataFrame:
    texts = prefilter(docs.select(row_key(), whole_text()), nodes, KEY, distinct=False)
    return nodes.join(texts.dropDuplicates([KEY]), KEY).drop(KEY)


def _compare_with_pivots(candidates: DataFrame, similarity: Similarity) -> DataFrame:
    """Compare each `node` with the `pivot` of each of its `buckets`, flagging matches as `linked`.

    A bucket's pivot is the member with the most collisions (`company`), which among near duplicates is the
    one closest to the original.
    """

    def compare(batch: pa.RecordBatch) -> Columns:
        registers = (
            hyperminhash.from_bytes(batch[name])
            for name in ("registers", "pivot_registers")
        )
        sizes = batch["size"].to_numpy(), batch["pivot_size"].to_numpy()
        is_match = hyperminhash.may_reach_threshold(
            similarity.percent / 100, *registers, *sizes
        )
        shingle_sets = (
            similarity.sets(batch[name].filter(is_match))
            for name in ("text", "pivot_text")
        )
        is_match[np.flatnonzero(is_match)] = [
            similarity.links(node, [pivot])[0] for node, pivot in zip(*shingle_sets)
        ]
        return {
            name: batch[name] for name in ("node", "pivot", "pivot_company", "buckets")
        } | {"linked": is_match}

    members = candidates.select("node", "company", explode("buckets").alias("bucket"))
    pivots = members.groupBy("bucket").agg(
        F.max(struct("company", "node"))["node"].alias("pivot")
    )
    non_pivots = lookup_join_exploded(members, pivots, "bucket").filter("node != pivot")
    content_cols = ["size", "registers", "text"]
    pairs = (
        non_pivots.groupBy("node")
        .agg(collect_list(struct("pivot", "bucket")).alias("led"))
        .join(candidates.select("node", *content_cols), "node")
        .withColumn("pivot", explode(array_distinct("led.pivot")))
        .selectExpr(
            "node",
            "pivot",
            "filter(led, one -> one.pivot = pivot).bucket AS buckets",
            *content_cols,
        )
    )
    pivot_cols = [
        col(name).alias(f"pivot_{name}") for name in ["company", *content_cols]
    ]
    pairs = lookup_join(
        pairs, candidates.select(col("node").alias("pivot"), *pivot_cols), "pivot"
    )
    return map_batches(
        pairs,
        compare,
        "node long, pivot long, pivot_company long, buckets array<long>, linked boolean",
    )


def _assign_initial_components(
    nodes: DataFrame, pairs: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Add each node's initial component (`part`) and the `buckets` in which it is not the pivot.

    The component id is found by following the best matching pivot for up to two hops, so its nodes are connected.
    A pivot has already been compared with its whole bucket, so it no longer counts as a member.
    """
    best_pivot = F.max(when(col("linked"), struct("pivot_company", "pivot")))[
        "pivot"
    ].alias("best")
    parents = scratch.keep(
        pairs.groupBy("node").agg(
            best_pivot, flatten(collect_list("buckets")).alias("buckets")
        )
    )
    parents = lookup_join(
        parents, parents.select("node", "best").toDF("best", "part"), "best"
    )
    return (
        nodes.join(parents, "node", "left")
        .withColumn("part", coalesce("part", "best", "node"))
        .drop("best")
    )


def _filter_cross_component_groups(df: DataFrame, group_col: str) -> DataFrame:
    """Return the rows whose `group_col` value occurs in more than one component."""
    mixed_groups = (
        df.groupBy(group_col)
        .agg((F.min("part") != F.max("part")).alias("mixed"))
        .filter("mixed")
    )
    return lookup_join(df, mixed_groups, group_col, "left_semi")


def _prune_by_overlap_bound(
    nodes: DataFrame, similarity: Similarity, scratch: ScratchSpace
) -> DataFrame:
    """Keep the nodes that could match in another component, adding the maximum size of a match as `largest_partner`.

    A match requires (100 + percent) * overlap >= percent * (sum of both sizes), and the overlap is at most the
    number of a node's shingles that occur in other components.
    """

    def explode_shingles(batch: pa.RecordBatch) -> Columns:
        id_cols = {
            name: np.repeat(batch[name].to_numpy(), batch["size"].to_numpy())
            for name in ("node", "part")
        }
        return {
            **id_cols,
            "shingle": np.concatenate(similarity.sets(batch["text"])).view(np.int64),
        }

    texts = nodes.select("node", "part", "size", "text")
    shingles = scratch.keep(
        map_batches(texts, explode_shingles, "node long, part long, shingle long")
    )
    percent = similarity.percent
    max_overlap = col("count")
    size = col("size")
    overlaps = nodes.join(
        _filter_cross_component_groups(shingles, "shingle").groupBy("node").count(),
        "node",
    )
    max_size = floor((100 + percent) * max_overlap / percent) - size
    return (
        overlaps.filter(100 * max_overlap >= percent * size)
        .withColumn("largest_partner", max_size)
        .drop("count")
    )
