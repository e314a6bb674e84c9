from datetime import date, datetime
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql.functions import lit, raise_error

from shelfgauge.plans import setup
from shelfgauge.plans.marts import refresh_marts
from shelfgauge.plans.parallel import run_concurrently
from shelfgauge.queries import comparison, prices
from shelfgauge.sources import scratch
from shelfgauge.sources.files import Location
from shelfgauge.sources.folder import Folder
from shelfgauge.sources.literals import create_literal_df
from shelfgauge.sources.store import ConcurrentWriteError
from shelfgauge.sources.tables import (
    DAILY_SUMMARY,
    HISTORY_TABLES,
    MONTHLY_INDEX,
    RAW_INDEX,
    RAW_LISTINGS,
    RUN_LOG,
)
from tests.support.builders import NOW, listings
from tests.support.compare import (
    collect_as_dicts,
    assert_rows_equal,
    collect_rows_by_file,
    values,
)
from tests.support.settings import configured
from tests.support.stops import reopen_store, stopping_at_publish

JAN_4 = date(2026, 1, 4)
JAN_11 = date(2026, 1, 11)
FEB_1 = date(2026, 2, 1)


def create_summaries_df(spark, medians_by_date):
    rows = [
        {"item_code": "A", "price_date": d, "median_price": m}
        for d, m in medians_by_date.items()
    ]
    return create_literal_df(spark, DAILY_SUMMARY.columns, rows)


def read_stored_medians(store):
    return dict(
        values(reopen_store(store).read(DAILY_SUMMARY), "price_date", "median_price")
    )


@pytest.fixture
def filled(spark, store):
    store.append(
        DAILY_SUMMARY, create_summaries_df(spark, {JAN_4: 1, JAN_11: 2, FEB_1: 3})
    )
    return store


def test_upsert_preserves_unmatched_rows_and_rewrites_only_affected_partition(
    spark, filled
):
    february_files = filled.read(DAILY_SUMMARY, ["202602"]).inputFiles()
    filled.upsert(DAILY_SUMMARY, create_summaries_df(spark, {JAN_4: 9}))
    assert read_stored_medians(filled) == {JAN_4: 9, JAN_11: 2, FEB_1: 3}
    assert filled.read(DAILY_SUMMARY).count() == 3
    assert filled.read(DAILY_SUMMARY, ["202602"]).inputFiles() == february_files


def test_interrupted_upsert_preserves_data_and_can_be_retried(spark, filled):
    with stopping_at_publish():
        filled.upsert(DAILY_SUMMARY, create_summaries_df(spark, {JAN_4: 9}))
    assert read_stored_medians(filled) == {JAN_4: 1, JAN_11: 2, FEB_1: 3}
    filled.upsert(DAILY_SUMMARY, create_summaries_df(spark, {JAN_4: 9}))
    assert read_stored_medians(filled) == {JAN_4: 9, JAN_11: 2, FEB_1: 3}


def test_task_failure_rolls_back_transaction(spark, filled):
    failing_df = create_summaries_df(spark, {FEB_1: 0}).withColumn(
        "item_name", raise_error(lit("lost task"))
    )
    with pytest.raises(Exception, match="lost task"), filled.transaction():
        filled.upsert(DAILY_SUMMARY, create_summaries_df(spark, {JAN_4: 9}))
        filled.upsert(DAILY_SUMMARY, failing_df)
    assert read_stored_medians(filled) == {JAN_4: 1, JAN_11: 2, FEB_1: 3}
    assert values(filled.read(DAILY_SUMMARY), "median_price") == [1, 2, 3]


def test_uncommitted_writes_are_visible_only_within_transaction(spark, store):
    with store.transaction():
        store.append(DAILY_SUMMARY, create_summaries_df(spark, {JAN_4: 1}))
        assert store.read(DAILY_SUMMARY).count() == 1
        assert read_stored_medians(store) == {}
    assert read_stored_medians(store) == {JAN_4: 1}


def test_concurrent_write_conflict_rejects_later_commit(spark, store):
    with pytest.raises(ConcurrentWriteError), store.transaction():
        store.append(DAILY_SUMMARY, create_summaries_df(spark, {JAN_4: 1}))
        reopen_store(store).append(
            DAILY_SUMMARY, create_summaries_df(spark, {FEB_1: 2})
        )
    store.append(DAILY_SUMMARY, create_summaries_df(spark, {JAN_4: 1}))
    assert read_stored_medians(store) == {JAN_4: 1, FEB_1: 2}


def test_each_reader_consumes_each_write_exactly_once(spark, filled):
    assert values(filled.take_unseen(DAILY_SUMMARY, "one"), "median_price") == [1, 2, 3]
    filled.append(DAILY_SUMMARY, create_summaries_df(spark, {date(2026, 1, 18): 4}))
    with stopping_at_publish():
        filled.take_unseen(DAILY_SUMMARY, "one")
    assert values(filled.take_unseen(DAILY_SUMMARY, "one"), "median_price") == [4]
    assert filled.take_unseen(DAILY_SUMMARY, "one").isEmpty()
    assert filled.take_unseen(DAILY_SUMMARY, "another").count() == 4


def test_upsert_does_not_duplicate_row_when_partition_changes(spark, store):
    for started_at in (None, "2026-02-01T00:00", "2026-01-31T23:59"):
        run = {"id": "run", "started_at": started_at}
        store.upsert(RUN_LOG, create_literal_df(spark, RUN_LOG.columns, [run]))
    assert values(store.read(RUN_LOG), "started_at") == [datetime(2026, 1, 31, 23, 59)]


def test_attached_files_are_readable_by_month_and_never_modified(spark, tables, store):
    tables.add(RUN_LOG, {"id": "a"}, {"id": "b", "started_at": datetime(2025, 1, 1)})
    original_contents = {
        path: path.read_bytes() for path in Path(tables.path_of(RUN_LOG)).iterdir()
    }
    for _ in range(2):
        store.attach(RUN_LOG, tables.path_of(RUN_LOG))
    assert values(store.read(RUN_LOG, ["202501"]), "id") == ["b"]
    with pytest.raises(ValueError, match="not partitioned"):
        store.drop_months(RUN_LOG, ["202501"])

    store.upsert(
        RUN_LOG,
        create_literal_df(spark, RUN_LOG.columns, [{"id": "a", "status": "FAILED"}]),
    )
    assert values(store.read(RUN_LOG), "id", "status") == [
        ("a", "FAILED"),
        ("b", "RUNNING"),
    ]
    assert {
        path: path.read_bytes() for path in Path(tables.path_of(RUN_LOG)).iterdir()
    } == original_contents


def test_unused_folders_match_unreferenced_data_folders(spark, filled):
    filled.upsert(DAILY_SUMMARY, create_summaries_df(spark, {JAN_4: 9}))
    all_folders = {str(path.parent) for path in Path(filled.root).rglob("*.parquet")}
    files = filled.read(DAILY_SUMMARY).inputFiles()
    referenced_folders = {
        path.removeprefix("file://").rpartition("/")[0] for path in files
    }
    assert (
        set(filled.unused_folders(DAILY_SUMMARY))
        == all_folders - referenced_folders
        != set()
    )


def test_setup_is_idempotent_and_copies_history_unchanged(generated, store):
    history = generated["messy"]
    with stopping_at_publish():
        setup.create_store(store, history)
    for _ in range(2):
        setup.create_store(reopen_store(store), history)

    store = reopen_store(store)
    for table in HISTORY_TABLES:
        assert_rows_equal(store.read(table), collect_as_dicts(history.read(table)))
    for mart in (DAILY_SUMMARY, MONTHLY_INDEX):
        assert store.read(mart).isEmpty()
        assert dict(store.read(mart).dtypes) == mart.columns


@pytest.mark.parametrize(
    "table", [RAW_LISTINGS, RAW_INDEX], ids=lambda table: table.name
)
def test_setup_splits_large_single_month_file_into_sorted_files(
    tables, store, small_write_tasks, table
):
    rows = (
        {"item_code": f"K{n % 7}", "price_date": (JAN_11, JAN_4)[n % 2]}
        for n in range(16_000)
    )
    history_df = tables.add(table, *rows)
    setup.create_store(store, tables)

    assert_rows_equal(store.read(table), collect_as_dicts(history_df))
    for file_rows in collect_rows_by_file(store.read(table)):
        assert len(file_rows) < 8_000
        sort_keys = [[row[name] for name in table.sort_by] for row in file_rows]
        assert sort_keys == sorted(sort_keys)
        assert list(file_rows[0]) == list(table.columns)


@pytest.mark.parametrize(
    "known_size", [True, False], ids=["known-size", "unknown-size"]
)
@pytest.mark.parametrize(
    "table", [RAW_LISTINGS, RAW_INDEX], ids=lambda table: table.name
)
def test_large_write_is_split_into_sorted_files_without_aqe(
    spark, tables, store, small_write_tasks, table, known_size
):
    days = (JAN_11, JAN_4)
    rows = ({"page_id": n // 50, "price_date": days[n % 2]} for n in range(2_000))
    input_df = tables.add(table, *rows)
    if not known_size:
        input_df = spark.createDataFrame(input_df.collect(), table.schema).coalesce(1)
    with configured(spark, {"spark.sql.adaptive.enabled": False}):
        stored_df = store.append(table, input_df)

    assert_rows_equal(stored_df, collect_as_dicts(input_df))
    for file_rows in collect_rows_by_file(stored_df):
        assert len(file_rows) < 500
        sort_keys = [[row[name] for name in table.sort_by] for row in file_rows]
        assert sort_keys == sorted(sort_keys)
        assert list(file_rows[0]) == list(table.columns)


def test_write_ignores_implausibly_large_size_estimate(spark, tables, store):
    source_df = tables.add(RAW_LISTINGS, *listings(range(1, 101)))
    unknown_size_df = spark.createDataFrame(source_df.collect(), RAW_LISTINGS.schema)
    # Dropping a column puts Spark's size estimate slightly below its "unknown size" sentinel.
    input_df = unknown_size_df.drop("benefit_price").localCheckpoint()

    assert_rows_equal(
        store.append(RAW_LISTINGS, input_df).drop("benefit_price"),
        collect_as_dicts(input_df),
    )


def test_store_sql_and_reports_match_results_from_source_history(
    spark, data_dir, store
):
    history = Folder(spark, data_dir / "sf0.001")
    setup.create_store(store, history)
    refresh_marts(store, NOW)
    expected = collect_as_dicts(comparison.price_vs_cpi(spark, history.root))
    assert_rows_equal(comparison.price_vs_cpi(spark, store.root), expected)

    code = expected[0]["kostat_code"]
    query = "SELECT * FROM price_vs_cpi WHERE kostat_code = :code"
    filtered_df = setup.run_sql(store, query, {"code": code})
    assert_rows_equal(
        filtered_df, [row for row in expected if row["kostat_code"] == code]
    )


def test_store_reports_read_marts_instead_of_raw_listings(spark, tables, filled):
    filled.append(RAW_LISTINGS, tables.add(RAW_LISTINGS, *listings([500])))
    assert values(prices.latest_item_snapshot(spark, filled.root), "median_price") == [
        3
    ]


def test_intermediate_results_are_written_to_checkpoint_dir(spark, tmp_path):
    settings = {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": False}
    with configured(spark, settings), configured(
        spark, {"spark.checkpoint.dir": tmp_path}
    ):
        files = scratch.materialize(spark.range(3)).inputFiles()
    assert files and all(str(tmp_path) in path for path in files)


def test_scratch_cleanup_removes_only_folders_created_in_scope(spark, tmp_path):
    outer_folder = scratch.new_scratch_folder(spark, "rows")
    with scratch.short_lived_scratch():
        (scoped_folder,) = run_concurrently(
            spark, lambda: scratch.new_scratch_folder(spark, "rows")
        )
    Location(spark, str(tmp_path)).remove_temporary_folder()
    folders_exist = [
        Location(spark, str(path)).exists()
        for path in (scoped_folder, outer_folder, tmp_path)
    ]
    assert folders_exist == [False, True, True]


def test_scratch_folder_on_cluster_requires_checkpoint_dir():
    mock_spark = mock.Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.new_scratch_folder(mock_spark, "rows")


def test_compaction_preserves_rows_and_reader_offsets(spark, store):
    for medians_by_date in ({JAN_4: 1}, {JAN_11: 2}, {FEB_1: 3}):
        store.append(DAILY_SUMMARY, create_summaries_df(spark, medians_by_date))
    store.take_unseen(DAILY_SUMMARY, "reader")
    store.append(DAILY_SUMMARY, create_summaries_df(spark, {date(2026, 1, 18): 4}))
    original_medians = read_stored_medians(store)

    assert (store.compact(DAILY_SUMMARY), store.compact(DAILY_SUMMARY)) == (2, 0)
    assert (
        read_stored_medians(store) == original_medians
        and len(store.read(DAILY_SUMMARY).inputFiles()) == 3
    )
    assert values(store.take_unseen(DAILY_SUMMARY, "reader"), "median_price") == [4]
