"""Tests for store guarantees: atomic writes, idempotent labels and read-only external files."""

from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, lit, raise_error, when

from barledger.audits.revisions import rebuild_curated_from_raw
from barledger.operators.indicators import tech_indicators
from barledger.operators.merge import compute_merge_changes
from barledger.plans import catalog, derived, maintenance
from barledger.queries.snapshot import REPAIR_RUN, read_table, create_working_store
from barledger.schemas import (
    BAR_KEY,
    CURATED_BARS,
    RAW_BARS,
    RUNS,
    SOURCE_FILES,
    STAGED_BARS,
    WATCHLIST,
)
from barledger.sources.parts import APPEND, FULL
from barledger.sources.store import FOLD_AFTER_UPSERTS, Store, Table, TableWrite
from tests.compare import assert_same_table
from tests.rows import after, make_bars_df, make_df, make_series_rows, values


def read_close_prices(store: Store) -> list[float]:
    return [
        close for _, close in values(store.curated_bars.read(), "trading_date", "close")
    ]


@pytest.mark.parametrize("buckets", [0, 3])
def test_last_write_wins_per_key(spark, store, buckets):
    table = store.curated_bars
    table.append(make_bars_df([1, 1, 1]))
    table.compact(buckets)
    table.upsert(make_bars_df([2, 2]))
    table.append(make_df(CURATED_BARS, make_series_rows([9], start=3)))
    snapshot_df = table.read()
    table.upsert(make_bars_df([3]))
    assert read_close_prices(store) == [3, 2, 1, 9]
    table.replace(table.overlaid_with(make_bars_df([4])))
    assert read_close_prices(Store(spark, store.root)) == [4, 2, 1, 9]
    assert values(snapshot_df, "close") == [1, 2, 2, 9]
    assert table.read().schema == CURATED_BARS.schema


def test_staging_upsert_replaces_or_clears_entire_series(store):
    def upsert(**closes_by_symbol: list[float]) -> None:
        rows = [
            row
            for symbol, closes in closes_by_symbol.items()
            for row in make_series_rows(closes, symbol)
        ]
        tombstones = [
            {"provider_symbol": symbol, "trading_date": None}
            for symbol in closes_by_symbol
        ]
        store.staged_bars.upsert(make_df(STAGED_BARS, rows + tombstones))

    upsert(A=[1, 1], B=[2], C=[3])
    assert values(store.staged_bars.read(), "close") == [1, 1, 2, 3]
    store.staged_bars.compact()
    upsert(A=[4, 4, 4], B=[])
    upsert(A=[5])
    assert values(store.staged_bars.read(), "provider_symbol", "close") == [
        ("A", 5),
        ("C", 3),
    ]


def test_bucketed_table_is_readable_without_catalog_entry(spark, tmp_path):
    store = Store(spark, str(tmp_path / "it's a store"))
    store.curated_bars.append(make_bars_df([1, 2]))
    store.curated_bars.compact(buckets=2)
    for table in spark.catalog.listTables(pattern="barledger_*"):
        spark.sql(f"ALTER TABLE {table.name} RENAME TO forgotten_{table.name}")
    assert read_close_prices(store) == [1, 2]
    with pytest.raises(ValueError, match="not keyed by bar"):
        store.raw_bars.compact(buckets=2)


def test_labeled_writes_are_idempotent(store):
    store.curated_bars.append(make_bars_df([1]), "run")
    assert values(store.curated_bars.append(make_bars_df([2, 2]), "run"), "close") == [
        1
    ]
    assert read_close_prices(store) == [1]
    with pytest.raises(ValueError, match="label"):
        store.curated_bars.append(make_bars_df([1]), "../elsewhere")


def test_failed_write_leaves_table_unchanged(store):
    store.curated_bars.replace(make_bars_df([1, 2]))
    failing_close = when(col("close") == 2, raise_error("disk full")).otherwise(7.0)
    with pytest.raises(Exception, match="disk full"):
        store.curated_bars.replace(
            store.curated_bars.read().withColumn("close", failing_close), "run"
        )
    assert read_close_prices(store) == [1, 2]
    assert not store.curated_bars.has("run")


def test_commit_stops_publishing_at_first_failed_write(store):
    def commit(close) -> None:
        store.commit(
            TableWrite(store.watchlist, APPEND, make_df(WATCHLIST, [{}]), "run"),
            TableWrite(
                store.curated_bars,
                FULL,
                make_bars_df([1]).withColumn("close", close),
                "run",
            ),
            TableWrite(store.runs, APPEND, make_df(RUNS, [{}]), "run"),
        )

    def get_row_counts() -> list[int]:
        return [
            table.read().count()
            for table in (store.watchlist, store.curated_bars, store.runs)
        ]

    with pytest.raises(Exception, match="disk full"):
        commit(raise_error("disk full").cast("double"))
    assert get_row_counts() == [1, 0, 0]
    commit(lit(2.0))
    assert get_row_counts() == [1, 1, 1]


@pytest.mark.parametrize("buckets", [0, 2])
def test_branch_starts_from_current_snapshot_and_isolates_writes(
    store, tmp_path, buckets
):
    store.curated_bars.append(make_bars_df([1, 1, 1]))
    store.curated_bars.compact(buckets)
    store.curated_bars.upsert(make_bars_df([2, 2]))
    branch = store.branch(str(tmp_path / "branch"))
    branch.curated_bars.upsert(make_bars_df([3]))
    store.curated_bars.upsert(make_bars_df([4]))
    assert read_close_prices(Store(store.spark, branch.root)) == [3, 2, 1]
    assert read_close_prices(store) == [4, 2, 1]


def test_write_is_rejected_when_concurrent_job_commits_first(spark, store, monkeypatch):
    original_write = DataFrameWriter.parquet

    def write_after_concurrent_commit(writer, path):
        monkeypatch.undo()
        Store(spark, store.root).curated_bars.replace(make_bars_df([2]))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_after_concurrent_commit)
    with pytest.raises(RuntimeError, match="another job"):
        store.curated_bars.replace(make_bars_df([1]))
    assert read_close_prices(store) == [2]


def test_upserts_are_compacted_at_threshold_without_rewriting_base_data(store):
    store.curated_bars.replace(make_bars_df([99, 99, 99]))
    store.curated_bars.upsert(make_bars_df([50, 50]))
    for close in range(FOLD_AFTER_UPSERTS):
        store.curated_bars.upsert(make_bars_df([close]))
    assert read_close_prices(store) == [FOLD_AFTER_UPSERTS - 1, 50, 99]
    obsolete_kinds = [path.split(".")[-3] for path in store.obsolete_folders()]
    assert obsolete_kinds == ["upsert"] * FOLD_AFTER_UPSERTS


def test_external_files_are_read_in_place_and_never_modified(spark, tmp_path):
    source_dir = tmp_path / "existing"
    make_bars_df([1, 2]).write.partitionBy("provider").parquet(str(source_dir))

    def read_source_files() -> dict[Path, bytes]:
        return {
            path: path.read_bytes() for path in source_dir.rglob("*") if path.is_file()
        }

    original_files = read_source_files()
    store = Store(spark, str(tmp_path / "store"), {"curated_bars": str(source_dir)})
    store.curated_bars.upsert(make_bars_df([5]))
    store.curated_bars.append(make_df(CURATED_BARS, make_series_rows([9], start=2)))
    store.curated_bars.compact()
    assert read_close_prices(store) == [5, 2, 9]
    assert read_source_files() == original_files
    assert all(
        path.startswith(store.root) for path in store.curated_bars.obsolete_folders()
    )
    with pytest.raises(ValueError, match="cannot adopt"):
        Store(spark, store.root, {"raw_bars": str(source_dir)})


def test_sql_views_are_queryable_when_empty_and_reflect_writes(spark, store):
    catalog.publish(store)
    assert values(catalog.describe(spark), "row_count") == [0] * 11
    store.watchlist.append(make_df(WATCHLIST, [{}]))
    store.curated_bars.append(make_bars_df([10, 20]))
    Store(spark, store.root).curated_bars.upsert(make_bars_df([10, 15]))
    Store(spark, f"{store.root}-other").curated_bars.upsert(make_bars_df([1, 1]))
    report_df = spark.sql("SELECT * FROM watchlist_report")
    assert values(report_df, "latest_close", "ret_pct") == [(15, 50)]


def test_repairs_persist_reported_changes_and_are_idempotent(spark, odd_dir):
    store = create_working_store(spark, odd_dir)
    staged_df = maintenance.rebuild_staging(store, REPAIR_RUN)
    assert True in values(store.table(maintenance.STAGING_REBUILDS).read(), "refused")

    curated_df = store.curated_bars.read()
    changes_df = compute_merge_changes(staged_df, curated_df).select(curated_df.columns)
    expected_df = changes_df.union(curated_df.join(changes_df, BAR_KEY, "left_anti"))
    maintenance.merge_staging(store)
    assert_same_table(store.curated_bars.read(), expected_df)
    for folder in store.curated_bars.contents().folders:
        assert spark.read.parquet(folder).columns == CURATED_BARS.columns

    assert not maintenance.repair_watermarks(store, REPAIR_RUN).isEmpty()
    assert maintenance.repair_watermarks(store, REPAIR_RUN).isEmpty()
    assert 0 in values(maintenance.close_finished_runs(store), "pending")
    assert 0 not in values(maintenance.close_finished_runs(store), "pending")


def test_deduplicated_raw_is_smaller_and_rebuilds_same_curated_table(spark, odd_dir):
    store = create_working_store(spark, odd_dir)
    raw_df = store.raw_bars.read()
    deduplicated_df = maintenance.prune_raw_duplicates(store, REPAIR_RUN, keep_days=0)
    assert deduplicated_df.count() < 0.7 * raw_df.count()
    assert_same_table(
        rebuild_curated_from_raw(store.raw_bars.read()),
        rebuild_curated_from_raw(raw_df),
    )


def test_refreshed_indicators_match_full_recomputation(spark, odd_dir):
    store = create_working_store(spark, odd_dir)
    derived.build_indicators(store)
    derived.refresh_indicators(store)
    refreshed_df = store.table(derived.INDICATORS).read()
    maintenance.merge_staging(store)
    assert_same_table(refreshed_df, derived.build_indicators(store))


def test_indicator_updates_reflect_merges_and_overwrites(store):
    def stage_and_merge(closes: list[float], start: int) -> None:
        rows = [
            row | {"row_hash": str(row["close"])}
            for row in make_series_rows(closes, start=start)
        ]
        store.staged_bars.replace(make_df(STAGED_BARS, rows))
        maintenance.merge_staging(store)

    def update_and_verify() -> int:
        rows_written = derived.update_indicators(store).count()
        stored_df = store.table(derived.INDICATORS).read()
        assert_same_table(stored_df, tech_indicators(store.curated_bars.read()))
        return rows_written

    stage_and_merge(range(1, 81), start=0)
    assert [update_and_verify(), update_and_verify()] == [80, 0]
    stage_and_merge([7], start=10)
    stage_and_merge([8], start=10)
    stage_and_merge([80, 81], start=79)
    assert update_and_verify() == 50 + 1
    store.curated_bars.replace(make_bars_df([1, 2]))
    assert update_and_verify() == 2


def test_file_validation_persists_only_rejected_files(spark, store, odd_dir):
    validated_df = derived.screen_files(store, read_table(spark, odd_dir, SOURCE_FILES))
    rejected_df = validated_df.filter("verdict != 'ok'").drop("record_count")
    assert_same_table(store.table(derived.REFUSED_FILES).read(), rejected_df)


def test_concurrent_writers_with_stale_listings_cannot_both_publish(store, monkeypatch):
    table = store.curated_bars
    first_draft, second_draft = (
        table.draft(TableWrite(table, FULL, make_bars_df([close]))) for close in (1, 2)
    )
    with monkeypatch.context() as stale_listing:
        stale_listing.setattr(Table, "_parts", lambda table: [])
        table.publish(first_draft)
        with pytest.raises(RuntimeError, match="another job"):
            table.publish(second_draft)
    assert read_close_prices(store) == [1]

    store.folder.create("curated_bars/_taken/000002")
    table.replace(make_bars_df([3]))
    assert read_close_prices(store) == [3]


def test_tiered_compaction_rewrites_only_upserts_since_last_compaction_of_same_tier(
    spark, store, monkeypatch
):
    monkeypatch.setattr("barledger.sources.store.FOLD_AFTER_UPSERTS", 3)
    store.curated_bars.replace(make_bars_df([0]))
    for n in range(1, 14):
        store.curated_bars.upsert(make_df(CURATED_BARS, make_series_rows([n], start=n)))
    compacted_parts = [
        name for name in store.folder.names("curated_bars") if "folded" in name
    ]
    row_counts = [
        spark.read.parquet(f"{store.root}/curated_bars/{name}").count()
        for name in compacted_parts
    ]
    assert row_counts == [3, 3, 3, 9, 3]
    assert (
        read_close_prices(store) == list(range(14))
        and len(store.curated_bars.contents().upserts) == 3
    )
