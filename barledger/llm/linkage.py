"""Run tiled pairwise comparisons and group linked items into connected components.

An *item* is one distinct text or vector, with a ``key`` and a row count in ``copies``. Items are
partitioned into *blocks* of bounded size, and a *tile* is a pair of blocks. Links are aggregated
within each tile, which emits each item's link count and one edge to a local root. The rows emitted
for a component therefore scale with its number of tiles rather than its number of pairs.

The ``crowd`` column identifies a large cluster of items already known to be connected. Further
comparisons within such a cluster can be skipped unless link counts are needed.
"""

from collections.abc import Callable, Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    col,
    count,
    explode,
    expr,
    greatest,
    lit,
    nvl,
    pmod,
    xxhash64,
)
from pyspark.sql.types import LongType

from barledger.functions.frames import sql, stack
from barledger.llm.rows import broadcast_if_small
from barledger.scaling.batches import GroupedBatch, map_groups
from barledger.scaling.components import connected_components
from barledger.scaling.hot_keys import salted_join
from barledger.scaling.tasks import get_num_partitions
from barledger.sources.scratch import Materializer, materialize

# Block size scales with the number of items per partition, clamped to these bounds.
BLOCK_ITEMS = 128, 4096
MAX_BLOCK_VALUES = 1 << 20

# A bucket with more blocks than this is skewed, and worth searching for large clusters.
CROWDED_BLOCKS = 8

# Maximum children per block in that search. Connected components converge fast on a shallow tree.
FAN_OUT = 64

# Each tile is compared in square subtiles with this many items per side.
SQUARE = 1024

# Returns the linked pairs between two row ranges of a table, as indices relative to each range.
Comparer = Callable[[slice, slice], tuple[np.ndarray, np.ndarray]]


def assign_blocks(
    items: DataFrame, values: Column, checkpoint: Materializer
) -> tuple[DataFrame, DataFrame]:
    """Partition each bucket (``home``) into blocks. ``values`` is the size of an item's content.

    Returns the items with their ``block``, and each bucket's block count (``slices``).
    """
    buckets = items.groupBy("home").agg(
        count("*").alias("items"), F.sum(values).alias("values")
    )
    buckets = checkpoint(buckets, "homes")
    num_items, max_items = buckets.selectExpr(
        "nvl(sum(items), 0)", "nvl(max(items), 0)"
    ).first()
    block_size = int(
        np.clip(2 * num_items // get_num_partitions(items.sparkSession), *BLOCK_ITEMS)
    )
    num_blocks = ceil(
        greatest(col("items") / block_size, col("values") / MAX_BLOCK_VALUES)
    )
    buckets = buckets.select("home", num_blocks.alias("slices"))
    joined = salted_join(
        items, broadcast_if_small(buckets), ["home"], "key", at_most=max_items
    )
    return (
        joined.withColumn("block", block_id(pmod("key", "slices"))).drop("slices"),
        buckets,
    )


def block_id(block_idx: Column) -> Column:
    return xxhash64("home", block_idx.cast("long"))


def compare_tiles(
    items: DataFrame, tiles: DataFrame, make_comparer: Callable[[pa.Table], Comparer]
) -> DataFrame:
    """Compare the items in each tile's ``low`` and ``high`` blocks.

    Returns one ``(key, root, links)`` row per linked item per tile.
    """

    def compare_batch(groups: GroupedBatch) -> dict[str, np.ndarray]:
        compare = make_comparer(groups.table)
        keys, copies, blocks = map(groups.numbers, ["key", "copies", "block"])
        link_counts = np.zeros(len(keys), np.int64)
        roots = groups.position.copy()
        for start, end in zip(groups.starts, groups.starts + groups.sizes):
            for left, right in _squares(blocks, start, end):
                src, dst = compare(left, right)
                src, dst = src + left.start, dst + right.start
                is_ordered = src < dst
                src, dst = src[is_ordered], dst[is_ordered]
                np.add.at(link_counts, src, copies[dst])
                np.add.at(link_counts, dst, copies[src])
                _union_components(roots[start:end], src - start, dst - start)
        roots += groups.spread(groups.starts)
        linked = link_counts > 0
        return {
            "key": keys[linked],
            "root": keys[roots[linked]],
            "links": link_counts[linked],
        }

    tile_blocks = tiles.withColumn(
        "block", explode(array_distinct(array("low", "high")))
    )
    schema = dict.fromkeys(["key", "root", "links"], LongType())
    return map_groups(
        tile_blocks.join(items, "block"),
        ["low", "high"],
        ["block", "key"],
        compare_batch,
        schema,
    )


def find_skewed_buckets(buckets: DataFrame) -> DataFrame:
    return buckets.filter(col("slices") > CROWDED_BLOCKS)


def build_spanning_tiles(buckets: DataFrame) -> DataFrame:
    """Build one tile per block, forming a spanning tree rooted at each bucket's first block."""
    blocks = buckets.withColumn("child", expr("explode(sequence(0L, slices - 1))"))
    parent = block_id(expr(f"child DIV {FAN_OUT}"))
    child = block_id(blocks.child)
    return blocks.select(parent.alias("low"), child.alias("high"))


def find_large_clusters(edges: DataFrame, checkpoint: Materializer) -> DataFrame:
    """Return ``(key, crowd)`` for items in components of at least the minimum block size."""
    roots = _find_component_roots(edges, checkpoint).toDF("key", "crowd")
    sizes = roots.groupBy("crowd").count()
    large_roots = checkpoint(
        sizes.filter(col("count") >= BLOCK_ITEMS[0]).select("crowd"), "large"
    )
    members = salted_join(
        roots, large_roots, ["crowd"], spread_by="key", how="left_semi"
    )
    return checkpoint(
        stack(members, large_roots.withColumn("key", large_roots.crowd)), "crowds"
    )


def label_groups(
    items: DataFrame, edges: DataFrame, checkpoint: Materializer
) -> DataFrame:
    """Label ``(key, copies, least_id)`` items by component, using the ``edges`` from their tiles.

    Returns ``(key, n_links, root, component_id)`` for every item with a link or a duplicate.
    """
    edges = checkpoint(edges, "found")
    roots = _find_component_roots(edges, checkpoint)
    link_counts = edges.groupBy("key").agg(*sql("sum(links) AS links"))
    linked = items.join(link_counts, "key", "left").join(roots, "key", "left")
    linked = linked.selectExpr(
        "key",
        "least_id",
        "copies - 1 + nvl(links, 0) AS n_links",
        "nvl(root, key) AS root",
    )
    linked = checkpoint(linked.filter("n_links > 0"), "linked")
    components = checkpoint(
        linked.groupBy("root").agg(*sql("min(least_id) AS component_id")), "leaders"
    )
    labels = salted_join(linked, components, ["root"], spread_by="key")
    return materialize(
        labels.select("key", "n_links", "root", "component_id"), "groups"
    )


def with_group_labels(members: DataFrame, labels: DataFrame) -> DataFrame:
    """Join component labels on ``key``. Unmatched rows are singletons labelled by their ``id``."""
    labelled = salted_join(members, labels, ["key"], spread_by="id", how="left")
    return labelled.withColumns(
        {"n_links": nvl("n_links", lit(0)), "component_id": nvl("component_id", "id")}
    )


def _find_component_roots(edges: DataFrame, checkpoint: Materializer) -> DataFrame:
    return connected_components(
        edges.selectExpr("key AS a", "root AS b"), checkpoint
    ).toDF("key", "root")


def _squares(blocks: np.ndarray, start: int, end: int) -> Iterator[tuple[slice, slice]]:
    """Return subtiles covering all pairs of the tile in rows ``start:end``, sorted by block."""

    def split_range(lo: int, hi: int) -> list[slice]:
        return [
            slice(offset, min(offset + SQUARE, hi)) for offset in range(lo, hi, SQUARE)
        ]

    boundary = start + np.searchsorted(blocks[start:end], blocks[start], side="right")
    if boundary < end:
        return product(split_range(start, boundary), split_range(boundary, end))
    return (
        (a, b)
        for a, b in product(split_range(start, end), repeat=2)
        if a.start <= b.start
    )


def _union_components(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> None:
    """Union the components of each edge's endpoints in place, with full path compression."""
    while len(src):
        src, dst = roots[src], roots[dst]
        needs_merge = src != dst
        src, dst = src[needs_merge], dst[needs_merge]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]
