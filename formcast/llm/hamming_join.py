"""Cluster similar shingle sets using a multi-index Hamming join on their signatures.

Signatures within the Hamming radius share an index bucket. Every such pair is either compared on
its full shingle sets or connected transitively, without materializing all pairs in a bucket:

1. Each node joins the *family* of its nearest bucket leader (a bucket's first member). Families are
   split into tiles of bounded size, and each tile's nodes are compared with each other and with the
   family leader. This takes linear work and connects most of each duplicate group.
2. Buckets that still span several components are searched in blocks for signatures within the
   radius. Nodes with a candidate match are compared per tile pair, so a text is shuffled once per
   tile rather than once per match. Pairs within a bucket's largest component are skipped.

A *node* is the row number of the representative of all rows with the same shingle set.
"""

from collections import defaultdict
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formcast.llm.arrays import (
    BLOCK_BYTES,
    lengths_to_offsets,
    find_run_starts,
    spans,
    sum_runs,
)
from formcast.llm.components import connected_components
from formcast.llm.rows import MaterializeFn, lookup, partition_count, salted_join
from formcast.llm.signatures import SimilarityConfig, hamming_distances
from formcast.operators.keyed import repartition_and_group

# Maximum number of nodes whose bucket keys are sorted at once.
_SLICE_NODES = 2_500
# Approximate limits on text bytes and node count per tile.
_TILE_BYTES, _TILE_NODES = 2 * 2**20, 128
# Buckets with more than _CROWD members are skewed, and split into blocks of up to ~_BLOCK_NODES.
_CROWD, _BLOCK_NODES = 16, 256
_MEMBER_COLUMNS = ["node", "root", "tile", "signature"]
_ROOT = _MEMBER_COLUMNS.index("root")
_TILE = _MEMBER_COLUMNS.index("tile")


def find_similar_components(
    nodes: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    materialize: MaterializeFn,
) -> DataFrame:
    """Return ``node`` and ``root`` for every node connected to a lower-numbered node.

    ``nodes`` has ``node``, ``signature`` and ``n_bytes``; ``texts`` has ``node`` and ``text``.
    """
    followers = materialize(_assign_bucket_leaders(nodes, similarity))
    families = materialize(_assign_families(followers, nodes, similarity))
    tiled = materialize(_assign_tiles(families, F.col("family"), materialize))
    cells = tiled.select(
        "tile", F.explode(F.array("node", "family")).alias("node")
    ).distinct()
    cells = materialize(
        cells.select(F.col("tile").alias("cell"), "node", F.col("node").alias("root"))
    )
    roots = connected_components(_verify_links(cells, texts, similarity), materialize)

    members = materialize(_find_unresolved_members(followers, roots, materialize))
    skewed_buckets = materialize(_find_skewed_buckets(members))
    members = lookup(members, skewed_buckets, "bucket", spread="node")
    candidates = materialize(_retile_candidates(members, nodes, families, materialize))
    cells = _find_nodes_within_radius(_blocks(members, candidates), similarity)
    cells = lookup(cells, roots, "node", spread="cell")
    cells = materialize(cells.withColumn("root", F.coalesce("root", "node")))
    return connected_components(
        roots.union(_verify_links(cells, texts, similarity)), materialize
    )


def _assign_bucket_leaders(nodes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return ``bucket``, ``node`` and a lower-numbered ``leader`` for all but a bucket's first node.

    Within a slice, the lowest node in each bucket is its leader. Only these local leaders are
    grouped across slices, so a skewed bucket never ends up in a single task.
    """

    def build_index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slice_batches(batches):
            keys = similarity.keys(similarity.unpacked(batch["signature"]))
            order = np.argsort(keys, axis=None)
            buckets = keys.ravel()[order]
            members = batch["node"].to_numpy()[order // keys.shape[1]]
            starts = find_run_starts(buckets)
            sizes = np.diff(starts, append=len(buckets))
            leaders = np.repeat(np.minimum.reduceat(members, starts), sizes)
            leaders = pa.array(leaders, mask=leaders == members)
            yield pa.record_batch(
                {"bucket": buckets, "node": members, "leader": leaders}
            )

    entries = (
        nodes.select("node", "signature")
        .repartition(partition_count(nodes.sparkSession), "node")
        .mapInArrow(build_index, "bucket LONG, node LONG, leader LONG")
    )
    # Each entry that already has a leader gets its own window partition.
    window = Window.partitionBy(
        "bucket", F.when(F.col("leader").isNotNull(), F.col("node"))
    )
    leader = F.coalesce("leader", F.min("node").over(window))
    return entries.withColumn("leader", leader).filter("node != leader")


def _slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (
            batch.slice(start, _SLICE_NODES)
            for start in range(0, len(batch), _SLICE_NODES)
        )


def _assign_families(
    followers: DataFrame, nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``node``, ``n_bytes`` and ``family``, the node's nearest leader within the radius."""

    @F.arrow_udf("int")
    def hamming_udf(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(
            hamming_distances(similarity.unpacked(left), similarity.unpacked(right))
        )

    leaders = nodes.select(
        F.col("node").alias("leader"), F.col("signature").alias("led_by")
    )
    return (
        salted_join(
            followers.select("node", "leader").distinct(), leaders, ["leader"], "node"
        )
        .join(nodes, "node")
        .withColumn("distance", hamming_udf("signature", "led_by"))
        .groupBy("node", "n_bytes")
        .agg(F.min(F.struct("distance", "leader")).alias("nearest"))
        .filter(F.col("nearest.distance") <= similarity.radius)
        .select("node", "n_bytes", F.col("nearest.leader").alias("family"))
    )


def _assign_tiles(
    nodes: DataFrame, group_key: Column, materialize: MaterializeFn
) -> DataFrame:
    """Add a ``tile`` column that splits each group into chunks of bounded size."""
    nodes = nodes.withColumn("group", group_key)
    load = F.sum(F.col("n_bytes") / _TILE_BYTES + 1 / _TILE_NODES)
    tile_counts = materialize(
        nodes.groupBy("group").agg(F.ceil(load).alias("n_tiles")).filter("n_tiles > 1")
    )
    tile = F.xxhash64("group", F.pmod(F.xxhash64("node"), "n_tiles"))
    tiled = lookup(nodes, tile_counts, "group", spread="node").withColumn("tile", tile)
    return tiled.drop("group", "n_tiles")


def _find_unresolved_members(
    followers: DataFrame, roots: DataFrame, materialize: MaterializeFn
) -> DataFrame:
    """Return ``bucket``, ``node`` and ``root`` for buckets that span more than one component."""
    n_roots = roots.count()
    with_roots = lookup(followers, roots, "node", table_rows=n_roots)
    with_roots = lookup(
        with_roots, roots.toDF("leader", "led_to"), "leader", "left", "node", n_roots
    )
    with_roots = with_roots.withColumns(
        {"root": F.coalesce("root", "node"), "led_to": F.coalesce("led_to", "leader")}
    )
    unresolved_buckets = materialize(
        with_roots.filter("root != led_to").select("bucket").distinct()
    )
    endpoints = F.array(
        F.struct("node", "root"), F.expr("struct(leader AS node, led_to AS root)")
    )
    unresolved = lookup(
        with_roots, unresolved_buckets, "bucket", "inner", spread="node"
    )
    return unresolved.select("bucket", F.inline(endpoints)).distinct()


def _find_skewed_buckets(members: DataFrame) -> DataFrame:
    """Return each skewed bucket's largest component, with block counts for it and the rest."""
    bucket_size = F.sum("count")
    main_size = F.max("count")
    return (
        members.groupBy("bucket", "root")
        .count()
        .groupBy("bucket")
        .agg(
            bucket_size.alias("size"),
            main_size.alias("main_size"),
            F.max_by("root", "count").alias("main_root"),
            F.ceil(main_size / _BLOCK_NODES).alias("n_main"),
            F.ceil((bucket_size - main_size) / _BLOCK_NODES).alias("n_other"),
        )
        .filter(F.col("size") > _CROWD)
    )


def _retile_candidates(
    members: DataFrame,
    nodes: DataFrame,
    families: DataFrame,
    materialize: MaterializeFn,
) -> DataFrame:
    """Assign new tiles to the nodes in unresolved buckets.

    The largest component of a skewed bucket gets its own tiles, as do the nodes that neighbour it.
    """
    node_hubs = members.groupBy("node", "root").agg(
        F.max_by("main_root", "main_size").alias("hub")
    )
    candidates = node_hubs.join(nodes, "node").join(
        families.select("node", "family"), "node", "left"
    )
    hub_key = F.xxhash64("hub", F.col("root") == F.col("hub"))
    group_key = F.when(F.isnull("hub"), F.coalesce("family", "node")).otherwise(hub_key)
    return _assign_tiles(materialize(candidates), group_key, materialize).select(
        "node", "tile", "signature"
    )


def _blocks(members: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return the block pairs to compare in each bucket, as ``left`` and ``right`` member lists.

    Most buckets form a single block, paired with itself. In a skewed bucket, the largest component
    gets its own blocks, which are numbered last and paired only with the remaining blocks.
    """
    n_main, n_other, own_block, node_hash = (
        *map(F.col, ("n_main", "n_other", "own")),
        F.xxhash64("node"),
    )
    is_main = F.col("root").eqNullSafe(F.col("main_root"))
    block_id = F.when(is_main, n_other + F.pmod(node_hash, n_main)).otherwise(
        F.pmod(node_hash, n_other)
    )
    n_paired_blocks = F.when(is_main, n_other).otherwise(n_other + n_main)
    replicated = (
        members.fillna({"n_main": 0, "n_other": 1})
        .join(candidates, "node")
        .withColumn("own", block_id)
        .withColumn("met", F.explode(F.sequence(F.lit(0), n_paired_blocks - 1)))
    )
    member = F.struct(*_MEMBER_COLUMNS)
    pair_keys = "bucket", F.least(own_block, "met"), F.greatest(own_block, "met")
    return (
        replicated.repartition(partition_count(members.sparkSession), *pair_keys)
        .groupBy(*pair_keys)
        .agg(
            F.collect_list(F.when(own_block <= F.col("met"), member)).alias("left"),
            F.collect_list(F.when(own_block >= F.col("met"), member)).alias("right"),
        )
        .select("left", "right")
    )


def _find_nodes_within_radius(
    block_pairs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the nodes within the radius of another component, per ``cell`` (tile pair)."""

    def unpack_blocks(lists: pa.ListArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        *id_columns, signatures = lists.flatten().flatten()
        split_offsets = lengths_to_offsets(lists.value_lengths().to_numpy())[1:-1]
        columns = np.column_stack(id_columns), similarity.unpacked(signatures)
        return zip(*(np.split(column, split_offsets) for column in columns))

    def find_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = defaultdict(set)
            for (left, left_sigs), (right, right_sigs) in zip(
                unpack_blocks(batch["left"]), unpack_blocks(batch["right"])
            ):
                left_idx, right_idx = np.nonzero(left[:, [_ROOT]] != right[:, _ROOT])
                in_radius = (
                    hamming_distances(left_sigs[left_idx], right_sigs[right_idx])
                    <= similarity.radius
                )
                if not in_radius.any():
                    continue
                for members, neighbours in permutations(
                    (left[left_idx[in_radius]], right[right_idx[in_radius]])
                ):
                    matches = set(
                        zip(*members.T.tolist(), neighbours[:, _TILE].tolist())
                    )
                    for node, _, *tiles in matches:
                        cells[min(tiles), max(tiles)].add(node)
            lists = [
                pa.array(map(list, c), pa.list_(pa.int64()))
                for c in (cells, cells.values())
            ]
            yield pa.record_batch(lists, ["tiles", "nodes"])

    return (
        block_pairs.mapInArrow(find_candidates, "tiles ARRAY<LONG>, nodes ARRAY<LONG>")
        .groupBy(F.xxhash64("tiles").alias("cell"))
        .agg(F.array_distinct(F.flatten(F.collect_list("nodes"))).alias("nodes"))
        .select("cell", F.explode("nodes").alias("node"))
    )


def _verify_links(
    cells: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return enough links between component roots to connect all similar nodes in each ``cell``."""

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = batch["members"].value_lengths().to_numpy()
            n_bytes = pc.binary_length(
                batch["members"].flatten().field("text")
            ).to_numpy()
            for span in spans(sum_runs(n_bytes, counts), BLOCK_BYTES):
                roots, cell_texts = batch["members"][span].flatten().flatten()
                roots, shingle_sets = roots.to_numpy(), similarity.shingle_sets(
                    cell_texts
                )
                signatures, offsets = similarity.signatures(
                    shingle_sets
                ), lengths_to_offsets(counts[span])
                links = [
                    link
                    for cell in map(slice, offsets, offsets[1:])
                    for link in _find_spanning_links(
                        roots[cell], shingle_sets[cell], signatures[cell], similarity
                    )
                ]
                src, dst = np.array(links, np.int64).reshape(-1, 2).T
                yield pa.record_batch({"node": src, "root": dst})

    members = repartition_and_group(lookup(texts, cells, "node", "inner"), "cell").agg(
        F.collect_list(F.struct("root", "text")).alias("members")
    )
    return members.select("members").mapInArrow(verify_batches, "node LONG, root LONG")


def _find_spanning_links(
    roots: np.ndarray,
    shingle_sets: list[np.ndarray],
    signatures: np.ndarray,
    similarity: SimilarityConfig,
) -> Iterator[tuple[int, int]]:
    """Yield links by comparing the full shingle sets of unconnected pairs within the radius."""
    roots = roots.copy()
    for i in range(1, len(roots)):
        unconnected = np.flatnonzero(roots[:i] != roots[i])
        for j in unconnected[
            hamming_distances(signatures[unconnected], signatures[i])
            <= similarity.radius
        ]:
            if roots[j] != roots[i] and similarity.are_linked(
                shingle_sets[i], shingle_sets[j]
            ):
                min_root, max_root = sorted((roots[i], roots[j]))
                roots[roots == max_root] = min_root
                yield max_root, min_root
