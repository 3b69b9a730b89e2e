"""Tests that skew handling preserves results and that physical plans have the expected shape."""

import re
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, spark_partition_id

from barledger.audits import mismatches
from barledger.operators.indicators import tech_indicators
from barledger.operators.merge import compute_merge_changes
from barledger.operators.records import select_file_records
from barledger.queries import analyses, audits, reports
from barledger.queries.snapshot import create_working_store
from barledger.scaling import components
from barledger.scaling.components import connected_components
from barledger.scaling.hot_keys import (
    HOT_KEY_ROWS_SETTING,
    MAX_IN_LIST_VALUES,
    find_hot_keys,
    prefilter,
    salted_join,
)
from barledger.scaling.numbering import add_row_numbers
from barledger.scaling.reach import build_source_file_filter
from barledger.scaling.timeline import Timeline
from barledger.schemas import CURATED_BARS, SOURCE_FILES, SYMBOL_RUNS
from barledger.sources.scratch import materialize, workspace
from tests.compare import assert_same_table
from tests.rows import NOON, nth_day, make_df, values


@pytest.fixture
def skewed(spark, configure) -> DataFrame:
    """Return rows where a third have key 0, with auto-broadcast and AQE coalescing disabled."""
    configure(
        {
            HOT_KEY_ROWS_SETTING: "100",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    return spark.range(6000).selectExpr("id", "if(id % 3 = 0, 0, 1 + id % 500) AS key")


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


def largest_task_share(df: DataFrame) -> float:
    partition_sizes = (
        df.withColumn("task", spark_partition_id()).toPandas().task.value_counts()
    )
    return partition_sizes.max() / partition_sizes.sum()


def count_downstream_shuffles(plan: str, marker: str) -> list[int]:
    """Return the number of downstream exchanges for each plan line containing ``marker``."""
    exchange_depths, counts = [], []
    for line in re.findall(r"^[ :]*[+:]- .*", plan, re.MULTILINE):
        depth = re.search(r"\w", line).start()
        exchange_depths = [d for d in exchange_depths if d < depth]
        if "Exchange" in line:
            exchange_depths.append(depth)
        if marker in line:
            counts.append(len(exchange_depths))
    return counts


def test_find_hot_keys_detects_only_the_skewed_key(skewed):
    hot_keys = find_hot_keys(skewed, ["key"])
    assert set(values(skewed.where(hot_keys.condition), "key")) == {0}
    assert hot_keys.rows == 2000
    assert find_hot_keys(skewed.where("key > 0"), ["key"]) is None


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_salted_join_matches_plain_join_and_distributes_hot_key(spark, skewed, how):
    lookup_df = spark.range(300).selectExpr("id AS key", "-id AS value")
    salted_df = salted_join(skewed, lookup_df, ["key"], "id", how)
    assert_same_table(salted_df, skewed.join(lookup_df, "key", how))
    assert largest_task_share(salted_df) < 0.25


def test_hot_keys_are_salted_in_proportion_to_row_count(spark, skewed):
    df = skewed.selectExpr("id", "if(key = 0, 0, 1 + key % 20) AS key")
    joined_df = salted_join(df, spark.range(21).toDF("key"), ["key"], "id")
    tasks_by_key = (
        joined_df.withColumn("task", spark_partition_id())
        .toPandas()
        .groupby("key")
        .task
    )
    assert tasks_by_key.size().sum() == 6000
    assert tasks_by_key.nunique()[0] > 2 and set(tasks_by_key.nunique()[1:]) == {1}


@pytest.mark.parametrize("backwards", [False, True])
def test_timeline_splits_hot_key_into_blocks_without_changing_result(
    skewed, configure, backwards
):
    def walk_timeline() -> DataFrame:
        timeline = Timeline(skewed, ["key"], ["id"])
        return timeline.walk(skewed, expr("if(id % 70 = 0, id, NULL)"), backwards)

    split_df = walk_timeline()
    configure({HOT_KEY_ROWS_SETTING: "1000000"})
    assert_same_table(split_df, walk_timeline())
    assert (
        largest_task_share(split_df)
        < 0.25
        < 1 / 3
        < largest_task_share(walk_timeline())
    )


def test_timeline_splits_hot_key_with_identical_timestamps(skewed, plan_of):
    df = skewed.withColumn("landed_at", lit(NOON))
    result_df = Timeline(df, ["key"], ["landed_at", "id"]).walk(df, col("id"))
    assert "json" not in plan_of(result_df).lower()
    assert values(result_df.where("key = 0 AND id > 0"), "id", "carried") == [
        (row_id, row_id - 3) for row_id in range(3, 6000, 3)
    ]
    assert largest_task_share(result_df) < 0.25


def test_row_numbers_are_exact_across_partitions(skewed):
    numbered_pdf = add_row_numbers(skewed, "key", ["id"]).toPandas()
    assert (numbered_pdf.position == numbered_pdf.groupby("key").id.rank()).all()
    assert (
        numbered_pdf.total == numbered_pdf.groupby("key").id.transform("size")
    ).all()


def test_prefilter_is_skipped_when_in_list_exceeds_limit(spark, skewed):
    assert (
        prefilter(skewed, spark.range(MAX_IN_LIST_VALUES), "id").count()
        == MAX_IN_LIST_VALUES
    )
    assert (
        prefilter(skewed, spark.range(MAX_IN_LIST_VALUES + 1), "id").count()
        == skewed.count()
    )


def test_prefilter_keeps_very_old_dates(spark):
    dates_df = spark.sql(
        "SELECT explode(array(DATE '0224-06-20', DATE '1582-10-10')) AS day"
    )
    assert prefilter(dates_df, dates_df, "day").count() == 2


def make_symbol_runs_df(**start_days: int) -> DataFrame:
    rows = [
        {"provider_symbol": symbol, "date_from": nth_day(n)}
        for symbol, n in start_days.items()
    ]
    return make_df(SYMBOL_RUNS, rows)


def test_source_file_filter_prunes_superseded_deliveries_except_referenced_files():
    files_df = make_df(
        SOURCE_FILES, [{"delivery_date": nth_day(n // 4)} for n in range(12)]
    )
    attempts_df = files_df.where("file_id IN (2, 9, 10, 11)")
    assert values(files_df.where(build_source_file_filter(attempts_df)), "file_id") == [
        2,
        9,
        10,
        11,
    ]
    assert values(
        files_df.where(build_source_file_filter(attempts_df, max_listed=1)), "file_id"
    ) == [2, 9, 10, 11, 12]


def test_missed_corrections_pushes_filters_down_to_curated_and_payload_scans(
    spark, data_dir, plan_of
):
    scans = re.findall(
        r"FileScan .*", plan_of(audits.missed_corrections(spark, data_dir))
    )
    (curated_scan,) = (scan for scan in scans if "row_hash#" in scan)
    (payload_scan,) = (scan for scan in scans if "content#" in scan)
    assert "LessThanOrEqual(trading_date" in curated_scan
    assert re.search(r"PushedFilters: \[[^]]*delivery_date", payload_scan)


def test_file_records_are_not_shuffled_after_explode(skewed, plan_of):
    attempts_df = make_df(SYMBOL_RUNS, [{}, {"ins": 1}]).withColumn(
        "file_id", col("ins")
    )
    plan = plan_of(select_file_records(attempts_df, make_df(SOURCE_FILES, [{}])))
    assert count_downstream_shuffles(plan, "posexplode") == [0]


def test_connected_components_of_long_chain_and_large_star(spark, skewed):
    chain = np.random.default_rng(0).permutation(200).tolist()
    edges = [
        *zip(chain, chain[1:]),
        *[(999, leaf) for leaf in range(500, 999)],
        (300, 300),
    ]
    roots_df = connected_components(spark.createDataFrame(edges, "a long, b long"))
    expected = [(node, 0) for node in range(1, 200)] + [
        (node, 500) for node in range(501, 1000)
    ]
    assert values(roots_df, "node", "root") == expected


def test_salting_works_when_co_partitioning_on_key_subset_is_allowed(skewed, configure):
    configure({"spark.sql.requireAllClusterKeysForCoPartition": "false"})
    joined_df = salted_join(
        skewed, skewed.groupBy("key").count(), ["key"], spread_by="id"
    )
    assert largest_task_share(joined_df) < 0.3


def test_hub_node_is_salted_even_below_hot_key_threshold(
    spark, skewed, configure, monkeypatch
):
    configure({HOT_KEY_ROWS_SETTING: "1000000"})
    task_shares = []

    def salted_join_spy(*args, **kwargs) -> DataFrame:
        joined_df = salted_join(*args, **kwargs)
        task_shares.append(largest_task_share(joined_df))
        return joined_df

    monkeypatch.setattr(components, "salted_join", salted_join_spy)
    roots_df = connected_components(
        spark.range(4000).selectExpr("id AS a", "2000L AS b")
    )
    assert values(roots_df, "node", "root") == [(node, 0) for node in range(1, 4000)]
    assert max(task_shares) < 0.4


@pytest.mark.parametrize(
    "query",
    [
        reports.daily_returns,
        reports.tech_indicators,
        analyses.bollinger_bands,
        analyses.ema_macd,
        analyses.frozen_closes,
        analyses.max_drawdown,
        analyses.return_outliers,
        analyses.sma_crossovers,
        analyses.split_adjusted_closes,
        analyses.trailing_returns,
        analyses.yearly_range,
    ],
)
def test_time_series_queries_use_one_shuffle_and_one_sort(
    spark, data_dir, plan_of, query
):
    plan = plan_of(query(spark, data_dir))
    assert plan.count("Exchange") == plan.count("Sort [") == 1
    assert "row_hash" not in plan


@pytest.mark.parametrize(
    "query", [reports.latest_close, reports.watchlist_report, analyses.daily_top_movers]
)
def test_rank_filters_prune_rows_before_shuffle(spark, data_dir, plan_of, query):
    assert re.search(r"WindowGroupLimit .* Partial", plan_of(query(spark, data_dir)))


def test_bucketed_bars_are_merged_and_read_without_shuffle(
    spark, data_dir, skewed, plan_of
):
    def shuffles_bucketed_table(df: DataFrame) -> bool:
        return any(count_downstream_shuffles(plan_of(df), "default.barledger_"))

    spark.conf.unset("spark.sql.requireAllClusterKeysForCoPartition")
    store = create_working_store(spark, data_dir)
    store.curated_bars.compact(buckets=8)
    assert shuffles_bucketed_table(
        store.curated_bars.read().repartition("trading_date")
    )
    for _ in range(3):
        changes_df = compute_merge_changes(
            store.staged_bars.read(), store.curated_bars.read()
        )
        assert not shuffles_bucketed_table(changes_df)
        store.curated_bars.upsert(changes_df)
        assert not shuffles_bucketed_table(tech_indicators(store.curated_bars.read()))


def test_single_outlier_does_not_cause_all_pairs_price_comparison(skewed):
    materialized_dfs = []

    def materialize_spy(df: DataFrame, purpose: str) -> DataFrame:
        materialized_dfs.append(materialize(df, purpose))
        return materialized_dfs[-1]

    quotes_df = skewed.selectExpr(
        "id AS record_id",
        "string(id % 2) AS provider",
        "'A' AS provider_symbol",
        "DATE '2024-01-01' AS trading_date",
        "if(id = 0, 200D, 100 + id / 1e6) AS close",
        "timestamp_seconds(0) AS sent_at",
    )
    assert (
        values(
            mismatches.find_mismatches(quotes_df, quotes_df, materialize_spy),
            "record_a",
        )
        == [0] * 3000
    )
    assert (
        materialized_dfs[0].selectExpr("sum(prices * other_prices)").first()[0]
        == 2 * 3000
    )


def test_workspace_is_deleted_on_exit(spark):
    with workspace(spark, "job") as materialize_in_workspace:
        df = materialize_in_workspace(spark.range(3), "numbers")
        workspace_dir = Path(df.inputFiles()[0].removeprefix("file:")).parents[1]
        result_df = materialize(df, "kept")
        assert workspace_dir.exists()
    assert not workspace_dir.exists() and result_df.count() == 3
