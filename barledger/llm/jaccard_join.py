"""Exact Jaccard self-join of documents, computed as a blocked product of their shingle matrix.

If ``A`` is the text-by-shingle incidence matrix, then ``A @ A.T`` holds every pairwise overlap.
Bounds derived from the set sizes prune parts of that product (see Bayardo et al., "Scaling Up All
Pairs Similarity Search", 2007). For a threshold ``t``:

1. Overlap filter: a text with ``n`` shingles is dropped unless it shares ``t * n`` with others.
2. Prefix filter: with shingles sorted rarest first, a linked pair shares one in the first ``1 - t``
   of the larger set and the first ``(1 - t) / (1 + t)`` of the smaller. Two row blocks are
   multiplied only if they share such a column, so widely quoted passages do not create candidates.
3. Size filter: the smaller set of a linked pair is at least ``t`` times the size of the larger.

These filters cannot prune near-duplicates of the same text. When only groups are needed, a few
tiles connect them first, and their remaining tiles are skipped because they cannot change a group.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod

from barledger.functions.frames import sql, stack
from barledger.llm.arrays import (
    row_offsets,
    flatten_lists,
    to_list_array,
    row_indices,
    row_sums,
    runs,
)
from barledger.llm.linkage import (
    Comparer,
    block_id,
    compare_tiles,
    find_skewed_buckets,
    find_large_clusters,
    assign_blocks,
    label_groups,
    build_spanning_tiles,
    with_group_labels,
)
from barledger.llm.rows import row_key, unwrap_row, wrap_row
from barledger.llm.shingles import (
    ENTRY_DTYPES,
    compute_num_blocks,
    group_by_block,
    broadcast_hot_shingles,
    summarize_shingle_set,
    build_shared_entries,
    unpack_entries,
)
from barledger.llm.texts import sanitize_text
from barledger.sources.scratch import Materializer, materialize, workspace

MATRIX_ROW_SCHEMA = (
    "key long, size long, copies long, columns array<long>, weights array<int>, "
    "long_prefix int, short_prefix int, home long"
)

# Overlaps are accumulated over this many columns at a time.
PANEL_COLUMNS = 2048


def group_similar_texts(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 5,
    min_jaccard: float = 0.75,
    passes: int = 2,
    count_links: bool = True,
) -> DataFrame:
    """Return the id, ``n_shingles``, ``component_id`` and ``n_links`` for each input row.

    Two rows are linked if the Jaccard similarity of their shingle sets is at least ``min_jaccard``,
    and ``component_id`` is the minimum id in the connected component. No link is missed; shingles
    and whole sets are compared by 64-bit hashes. The matrix is built in ``passes`` scans of the
    texts, each of which needs shuffle space only for its own columns. With ``count_links=False``,
    ``n_links`` is omitted and the same groups are found in time that is linear, rather than
    quadratic, in the number of near-duplicates of a text.

    A text with fewer than ``shingle_words`` words is a single shingle. A text that is null or has
    no words has an empty set and is never linked. Texts are never truncated. Duplicate rows link
    to each other. ``component_id`` is null only if every id in the group is null. Empty input
    produces an empty result.
    """
    members = _group_texts(
        docs,
        id_column,
        text_column,
        shingle_words,
        min_jaccard,
        passes,
        count_links=count_links,
    )
    groups = members.select(
        col("id").alias(id_column),
        col("size").alias("n_shingles"),
        "component_id",
        "n_links",
    )
    return groups if count_links else groups.drop("n_links")


def drop_similar_texts(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 5,
    min_jaccard: float = 0.75,
    passes: int = 2,
) -> DataFrame:
    """Deduplicate by keeping the full row with the minimum id per ``group_similar_texts`` group.

    Ties on id are broken by a hash of the text. Rows with the same id and text are reduced to one,
    even if the text is empty.
    """
    members = _group_texts(
        docs,
        id_column,
        text_column,
        shingle_words,
        min_jaccard,
        passes,
        count_links=False,
    )
    singletons = members.filter("root IS NULL").select("row_key")
    representatives = members.filter(
        "root IS NOT NULL AND id <=> component_id"
    ).groupBy("root")
    keys_to_keep = singletons.union(representatives.agg(F.min("row_key")).drop("root"))
    rows = wrap_row(docs, row_key=row_key(id_column, text_column))
    # One aggregation deduplicates rows and attaches the keep flag, so texts are shuffled only once.
    grouped = stack(rows, keys_to_keep.withColumn("is_kept", lit(True))).groupBy(
        "row_key"
    )
    merged = grouped.agg(
        *sql("any_value(row, true) AS row", "bool_or(is_kept) AS is_kept")
    )
    return unwrap_row(merged.filter("is_kept"))


def _group_texts(
    docs: DataFrame,
    id_column: str,
    text_column: str,
    width: int,
    min_jaccard: float,
    passes: int,
    count_links: bool,
) -> DataFrame:
    if not 0 < min_jaccard <= 1:
        raise ValueError("min_jaccard must be above 0 and at most 1")
    threshold = Fraction(min_jaccard).limit_denominator(10_000)
    members = docs.select(
        col(id_column).alias("id"),
        row_key(id_column, text_column).alias("row_key"),
        summarize_shingle_set(sanitize_text(text_column), width).alias("set"),
    )
    members = materialize(members.select("id", "row_key", "set.*"), "members")
    sets = members.dropna(subset="key").groupBy("key")
    sets = sets.agg(
        *sql("count(*) AS copies", "min(id) AS least_id", "max(size) AS size")
    )
    texts = docs.select(sanitize_text(text_column).alias("text"))

    with workspace(docs.sparkSession, "shingles") as checkpoint:
        sets = checkpoint(sets, "sets")
        rows = checkpoint(
            _build_matrix_rows(texts, sets, width, threshold, passes, checkpoint),
            "rows",
        )
        rows, buckets = assign_blocks(rows, F.size("columns"), checkpoint)
        rows, skewed_buckets = checkpoint(rows, "blocks"), find_skewed_buckets(buckets)
        if count_links or skewed_buckets.isEmpty():
            links = _compare_rows(
                rows, _find_candidate_tiles(rows, threshold), threshold
            )
        else:
            links = _compare_skewed_rows(rows, skewed_buckets, threshold, checkpoint)
        return with_group_labels(members, label_groups(sets, links, checkpoint))


def _compare_rows(rows: DataFrame, tiles: DataFrame, threshold: Fraction) -> DataFrame:
    items = rows.select("block", "key", "copies", "size", "columns", "weights")
    return compare_tiles(
        items, tiles, partial(_make_overlap_comparer, threshold=threshold)
    )


def _compare_skewed_rows(
    rows: DataFrame,
    skewed_buckets: DataFrame,
    threshold: Fraction,
    checkpoint: Materializer,
) -> DataFrame:
    """Return all links not internal to a large cluster, plus one link per cluster member."""
    first_blocks = rows.join(
        skewed_buckets.select(block_id(lit(0)).alias("block")), "block", "left_semi"
    )
    probe_tiles = (
        build_spanning_tiles(skewed_buckets)
        .union(_find_candidate_tiles(first_blocks, threshold))
        .distinct()
    )
    clusters = find_large_clusters(
        _compare_rows(rows, probe_tiles, threshold), checkpoint
    )
    # Give each cluster its own blocks, so that a few non-members do not prevent pruning its tiles.
    bucket_key = expr("if(crowd IS NULL, home, xxhash64(crowd))")
    rebucketed = checkpoint(
        rows.drop("block").join(clusters, "key", "left").withColumn("home", bucket_key),
        "moved",
    )
    rows = checkpoint(
        assign_blocks(rebucketed, F.size("columns"), checkpoint)[0], "blocks"
    )
    links = _compare_rows(
        rows, _find_cross_cluster_tiles(rows, threshold, checkpoint), threshold
    )
    return links.union(clusters.selectExpr("key", "crowd AS root", "1L AS links"))


def _build_matrix_rows(
    texts: DataFrame,
    sets: DataFrame,
    width: int,
    threshold: Fraction,
    passes: int,
    checkpoint: Materializer,
) -> DataFrame:
    """Build the matrix rows for the sets that share enough shingles to be linked."""
    num_distinct_texts, num_shingles = sets.selectExpr(
        "count(*)", "nvl(sum(size), 0)"
    ).first()
    hot_shingles = broadcast_hot_shingles(texts, width, num_distinct_texts)
    blocks_per_pass = compute_num_blocks(sets, num_shingles / passes)
    num_row_blocks = compute_num_blocks(sets, num_shingles)
    blocks = range(passes * blocks_per_pass)
    pass_entries = [
        build_shared_entries(
            texts,
            width,
            hot_shingles,
            blocks[start : start + blocks_per_pass],
            len(blocks),
            num_row_blocks,
        )
        for start in blocks[::blocks_per_pass]
    ]
    entries = reduce(
        DataFrame.union, [checkpoint(df, "entries") for df in pass_entries]
    )
    sets = sets.withColumn("block", pmod("key", lit(num_row_blocks)).cast("int"))
    cogrouped = group_by_block(entries, num_row_blocks).cogroup(
        group_by_block(sets, num_row_blocks)
    )

    def assemble_block(packed: pa.Table, summaries: pa.Table) -> pa.Table:
        return _assemble_rows(
            **unpack_entries(packed, ENTRY_DTYPES), sets=summaries, threshold=threshold
        )

    return cogrouped.applyInArrow(assemble_block, MATRIX_ROW_SCHEMA)


def _assemble_rows(
    key: np.ndarray,
    column: np.ndarray,
    holders: np.ndarray,
    weight: np.ndarray,
    sets: pa.Table,
    threshold: Fraction,
) -> pa.Table:
    """Sort each row's columns rarest first, and compute its prefix lengths and bucket key."""
    numerator, denominator = threshold.as_integer_ratio()
    sets = sets.sort_by("key")
    row = np.searchsorted(sets["key"].to_numpy(), key)
    is_candidate = (
        denominator * np.bincount(row, weight, len(sets))
        >= numerator * sets["size"].to_numpy()
    )

    order = np.flatnonzero(is_candidate[row])
    order = order[np.lexsort((column[order], holders[order], row[order]))]
    run_starts, run_lengths = runs(row[order], column[order])
    weight = row_sums(weight[order], row_offsets(run_lengths))
    row, column, holders = (
        values[order[run_starts]] for values in (row, column, holders)
    )

    row_starts, row_lengths = runs(row)
    offsets = row_offsets(row_lengths)
    cum_weights = row_offsets(weight)
    # If this is a pair's first shared column, the remaining weight is an upper bound on its overlap.
    remaining = np.repeat(cum_weights[offsets[1:]], row_lengths) - cum_weights[:-1]
    size = sets["size"].to_numpy()[row]
    long_prefix = row_sums(
        (denominator * remaining >= numerator * size).astype(np.int32), offsets
    )
    short_prefix = row_sums(
        ((denominator + numerator) * remaining >= 2 * numerator * size).astype(
            np.int32
        ),
        offsets,
    )
    # Bucket by the first high-frequency column in the prefix, which near-duplicates usually share.
    max_frequency = np.repeat(holders[row_starts + long_prefix - 1], row_lengths)
    bucket_key = column[
        row_starts + row_sums((holders < max_frequency // 2).astype(np.int32), offsets)
    ]
    return pa.table(
        {name: sets[name].filter(is_candidate) for name in ("key", "size", "copies")}
        | {
            "columns": to_list_array(column, row_lengths),
            "weights": to_list_array(weight, row_lengths),
        }
        | {"long_prefix": long_prefix, "short_prefix": short_prefix, "home": bucket_key}
    )


def _find_candidate_tiles(rows: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the block pairs that pass the prefix and size filters."""
    prefixes = _prefix_columns(rows, "block")
    pairs = prefixes.filter("is_early").alias("s").join(prefixes.alias("l"), "column")
    return _filter_by_size_bounds(pairs, threshold)


def _find_cross_cluster_tiles(
    rows: DataFrame, threshold: Fraction, checkpoint: Materializer
) -> DataFrame:
    """Like ``_find_candidate_tiles``, but never generates tiles within one cluster (``crowd``)."""
    prefixes = checkpoint(_prefix_columns(rows, "block", "crowd"), "prefixes")
    column_clusters = prefixes.selectExpr("column", "crowd AS partner").distinct()
    smaller = prefixes.join(column_clusters, "column").filter(
        "is_early AND (crowd = partner) IS NOT TRUE"
    )
    join_condition = expr("s.column = l.column AND s.partner <=> l.crowd")
    return _filter_by_size_bounds(
        smaller.alias("s").join(prefixes.alias("l"), join_condition), threshold
    )


def _prefix_columns(rows: DataFrame, *group_keys: str) -> DataFrame:
    """Aggregate text counts and set size ranges by prefix column and ``group_keys``."""
    prefixes = rows.selectExpr(
        "*", "posexplode(slice(columns, 1, long_prefix)) AS (place, column)"
    )
    return prefixes.groupBy("column", *group_keys).agg(
        *sql("count(*) AS texts", "min(size) AS least", "max(size) AS most"),
        *sql("bool_or(place < short_prefix) AS is_early"),
    )


def _filter_by_size_bounds(pairs: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the tiles that pass the size filter, where ``s`` is the smaller side and ``l`` the larger."""
    numerator, denominator = threshold.as_integer_ratio()
    return (
        pairs.filter(
            f"s.least <= l.most AND {denominator} * s.most >= {numerator} * l.least"
        )
        .filter("s.block != l.block OR s.texts > 1")
        .selectExpr(
            "least(s.block, l.block) AS low", "greatest(s.block, l.block) AS high"
        )
        .distinct()
    )


def _make_overlap_comparer(table: pa.Table, threshold: Fraction) -> Comparer:
    numerator, denominator = threshold.as_integer_ratio()
    (columns, offsets), (weights, _) = flatten_lists(table["columns"]), flatten_lists(
        table["weights"]
    )
    sizes = table["size"].to_numpy()
    row = row_indices(np.diff(offsets))
    exact_dtype = np.float32 if sizes.max() < 1 << 24 else np.float64

    def iter_panels(rows: slice, shared_columns: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the rows' weights in the shared columns as dense matrices of bounded width."""
        entries = np.arange(offsets[rows.start], offsets[rows.stop])
        positions = np.searchsorted(shared_columns, columns[entries])
        is_shared = shared_columns.take(positions, mode="clip") == columns[entries]
        for start in range(0, len(shared_columns), PANEL_COLUMNS):
            width = min(PANEL_COLUMNS, len(shared_columns) - start)
            in_panel = is_shared & (positions >= start) & (positions < start + width)
            panel = np.zeros((rows.stop - rows.start, width), exact_dtype)
            panel_entries = entries[in_panel]
            panel[row[panel_entries] - rows.start, positions[in_panel] - start] = (
                weights[panel_entries]
            )
            yield panel

    def compare(left: slice, right: slice) -> tuple[np.ndarray, np.ndarray]:
        left_columns, counts = np.unique_counts(
            columns[offsets[left.start] : offsets[left.stop]]
        )
        if left == right:
            shared_columns = left_columns[counts > 1]
        else:
            shared_columns = left_columns[
                np.isin(
                    left_columns, columns[offsets[right.start] : offsets[right.stop]]
                )
            ]
        overlap = np.zeros((left.stop - left.start, right.stop - right.start), np.int64)
        if len(shared_columns):
            for left_panel, right_panel in zip(
                iter_panels(left, shared_columns), iter_panels(right, shared_columns)
            ):
                overlap += (left_panel @ np.sign(right_panel).T).astype(np.int64)
        return np.nonzero(
            (denominator + numerator) * overlap
            >= numerator * (sizes[left, None] + sizes[right])
        )

    return compare
