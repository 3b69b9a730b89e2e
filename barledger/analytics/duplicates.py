"""Group duplicate series that represent the same instrument under different names.

A *quote* is a trading date with its OHLCV values. Two series are linked by an edge if they share
enough quotes, and each connected component is a group. Copies of a series share every quote, so a
self-join on quotes would be quadratic. Instead, each series is matched to the quote's *anchor*, the
longest series containing it, which resolves full and partial copies with one edge each. This is
repeated on quotes that still span multiple groups, and only the remainder needs an exact search.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    monotonically_increasing_id,
)

from barledger.functions.frames import sql
from barledger.scaling.components import connected_components
from barledger.scaling.hot_keys import salted_join
from barledger.scaling.tasks import get_num_partitions
from barledger.schemas import SERIES_JOIN_KEY, MEASURE_COLUMNS, SERIES_KEY
from barledger.sources.scratch import materialize

MIN_SHARED_QUOTES = 10

_QUOTE_KEY = [*MEASURE_COLUMNS, "trading_date"]


def group_duplicate_series(
    bars: DataFrame, min_shared: int = MIN_SHARED_QUOTES
) -> DataFrame:
    """Return each series with its group's first member, size and date range.

    A series with no duplicates forms its own group.
    """
    date_ranges = bars.groupBy(SERIES_JOIN_KEY).agg(
        *sql(
            "min(trading_date) AS first_date",
            "max(trading_date) AS last_date",
            "count(*) AS length",
        )
    )
    series = _with_stable_ids(date_ranges, "node")
    postings, max_frequency = _get_shared_quote_postings(
        bars.filter("volume > 0"), series
    )
    members = _with_root(
        series, _find_component_roots(postings, max_frequency, min_shared)
    )
    groups = members.groupBy("root").agg(
        *sql(
            "min(struct(provider, provider_symbol)) AS first_member",
            "count(*) AS group_size",
            "min(first_date) AS group_first_date",
            "max(last_date) AS group_last_date",
        )
    )
    return salted_join(members, groups, ["root"], spread_by="node").selectExpr(
        *SERIES_KEY,
        "first_member.provider AS group_provider",
        "first_member.provider_symbol AS group_symbol",
        "group_size",
        "group_first_date",
        "group_last_date",
    )


def consolidate_bars(bars: DataFrame, groups: DataFrame) -> DataFrame:
    """Deduplicate to one bar per group and date, preferring the member with the most bars.

    This merges the histories of renamed symbols and fills one provider's gaps from another.
    ``sources`` counts the members with a bar on that date, and ``closes_agree`` is true if all
    their closes are equal.
    """
    bar_counts = bars.groupBy(SERIES_JOIN_KEY).agg(count("*").alias("length"))
    source_fields = "provider AS source_provider, provider_symbol AS source_symbol"
    priority = "struct(-length, provider, provider_symbol)"
    group_key = ["group_provider", "group_symbol", "trading_date"]
    return (
        bars.join(groups.join(bar_counts, SERIES_JOIN_KEY), SERIES_JOIN_KEY)
        .groupBy("group_symbol", "group_provider", "trading_date")
        .agg(
            *sql(
                f"min_by(struct({', '.join(MEASURE_COLUMNS)}, {source_fields}), {priority}) AS chosen",
                "count(*) AS sources",
                "min(close) = max(close) AS closes_agree",
            )
        )
        .select(*group_key, "chosen.*", "sources", "closes_agree")
    )


def _with_stable_ids(rows: DataFrame, name: str) -> DataFrame:
    """Add a unique ID column and materialize the result so recomputation cannot change the IDs."""
    return materialize(rows.withColumn(name, monotonically_increasing_id()), f"{name}s")


def _find_component_roots(
    postings: DataFrame, max_frequency: int, min_shared: int
) -> DataFrame:
    """Map each linked node to the smallest node ID in its connected component."""
    singletons = postings.withColumn("root", col("node"))
    roots = connected_components(
        _find_anchor_edges(singletons, max_frequency, min_shared)
    )
    while True:
        quote_sets = _get_candidate_quote_sets(
            _with_root(postings, roots), max_frequency, min_shared
        )
        if quote_sets.isEmpty():
            return roots
        remaining_postings = quote_sets.selectExpr(
            "profile AS node",
            "root",
            "size(quotes) AS length",
            "explode(quotes) AS quote",
        )
        known_edges = roots.toDF("a", "b")
        new_edges = materialize(
            _find_anchor_edges(remaining_postings, max_frequency, min_shared), "ties"
        )
        if new_edges.isEmpty():
            return connected_components(
                known_edges.union(_find_overlap_edges(quote_sets, min_shared))
            )
        roots = connected_components(known_edges.union(new_edges))


def _find_anchor_edges(
    postings: DataFrame, max_frequency: int, min_shared: int
) -> DataFrame:
    """Find edges between groups where at least ``min_shared`` of a node's quotes share an anchor."""
    anchor_expr = expr("max(struct(length, node, root)) AS anchor")
    anchors = postings.groupBy("quote").agg(anchor_expr)
    return (
        salted_join(
            postings, anchors, ["quote"], spread_by="node", at_most=max_frequency
        )
        .filter("root != anchor.root")
        .groupBy("node", "root", "anchor")
        .count()
        .filter(f"count >= {min_shared}")
        .selectExpr("root AS a", "anchor.root AS b")
    )


def _with_root(rows: DataFrame, roots: DataFrame) -> DataFrame:
    return rows.join(roots, "node", "left").withColumn("root", coalesce("root", "node"))


def _get_shared_quote_postings(
    traded_bars: DataFrame, series: DataFrame
) -> tuple[DataFrame, int]:
    """Return an inverted index from shared quotes to series, and the highest quote frequency."""
    quote_counts = traded_bars.groupBy(_QUOTE_KEY).agg(count("*").alias("holders"))
    shared_quotes = _with_stable_ids(quote_counts.filter("holders > 1"), "quote")
    max_frequency = shared_quotes.agg(F.max("holders")).first()[0] or 0
    matched = salted_join(
        traded_bars,
        shared_quotes,
        _QUOTE_KEY,
        spread_by="provider_symbol",
        at_most=max_frequency,
    )
    postings = matched.join(series, SERIES_JOIN_KEY).select(
        "node", "length", "quote", "holders"
    )
    return materialize(postings, "holdings"), max_frequency


def _get_candidate_quote_sets(
    postings: DataFrame, max_frequency: int, min_shared: int
) -> DataFrame:
    """Return the distinct quote sets that could link two groups, each sorted rarest quote first."""
    quotes = postings.groupBy("quote").agg(
        expr("min(root) != max(root) AS spans_groups")
    )
    cross_group_quotes = quotes.filter("spans_groups")
    quote_sets = (
        salted_join(
            postings,
            cross_group_quotes,
            ["quote"],
            spread_by="node",
            at_most=max_frequency,
        )
        .groupBy("node", "root")
        .agg(expr("sort_array(collect_list(struct(holders, quote))).quote AS quotes"))
        .filter(f"size(quotes) >= {min_shared}")
    )
    return _with_stable_ids(quote_sets.drop("node").distinct(), "profile")


def _find_overlap_edges(quote_sets: DataFrame, min_shared: int) -> DataFrame:
    """Find edges between groups whose quote sets share at least ``min_shared`` quotes.

    Uses prefix filtering: sets that share k quotes still share one after dropping their k - 1 most
    frequent, so those are not searched. Each set is first joined to other groups, which avoids
    generating pairs within its own group.
    """
    explode_prefix = (
        f"explode(slice(quotes, 1, size(quotes) - {min_shared - 1})) AS quote"
    )
    # A few quote sets can fan out to many candidates, so input size is a poor guide to parallelism.
    repartitioned = quote_sets.repartition(
        get_num_partitions(quote_sets.sparkSession), "profile"
    )
    prefixes_a = repartitioned.selectExpr(
        "root AS a", "profile AS profile_a", explode_prefix
    )
    prefixes_b = prefixes_a.toDF("b", "profile_b", "quote")
    groups = prefixes_b.select("quote", "b").distinct()
    group_matches = salted_join(
        prefixes_a, groups, ["quote"], spread_by="profile_a"
    ).filter("a < b")
    candidates = salted_join(
        prefixes_b, group_matches, ["quote", "b"], spread_by="profile_b"
    )
    pairs = candidates = materialize(candidates.drop("quote").distinct(), "candidates")
    for side, other_side in ["ab", "ba"]:
        quotes = quote_sets.selectExpr(
            f"profile AS profile_{side}", f"quotes AS quotes_{side}"
        )
        pairs = salted_join(
            pairs,
            quotes,
            [f"profile_{side}"],
            spread_by=f"profile_{other_side}",
            measure=candidates,
        )
    matched_pairs = pairs.filter(
        f"size(array_intersect(quotes_a, quotes_b)) >= {min_shared}"
    )
    return matched_pairs.select("a", "b")
