import pytest

from shelfgauge import commands
from shelfgauge.cli import main
from shelfgauge.sources import tables as declared
from tests.support.builders import (
    make_catalog_page,
    make_index_row,
    make_json_page,
    listings,
    make_feed_listing,
    make_xml_page,
)
from tests.support.compare import values
from tests.support.stops import reopen_store


@pytest.fixture
def run(tables, store, capsys):
    """Provide a function that runs a CLI command on the store and returns the printed rows."""
    tables.add(declared.CATALOG_RESPONSES, {"body": make_catalog_page(A="tea")})
    feed_listings = (
        make_feed_listing(10),
        make_feed_listing(30, "2026-02-01"),
        make_feed_listing(50, "2026-01-04"),
    )
    tables.add(declared.LISTING_RESPONSES, {"body": make_xml_page(*feed_listings)})
    tables.add(
        declared.INDEX_RESPONSES,
        {"api_call_id": "cpi", "body": make_json_page(make_index_row(100))},
    )
    tables.add(declared.RUN_EVENTS, {"api_call_id": "next", "event_type": "START"})
    tables.add(declared.RAW_LISTINGS, *listings([20]))

    def run_command(command, *extra_args):
        args = command.replace("TABLES", tables.root).split()
        main([*args, *extra_args, "--store", store.root, "--now", "2026-03-23T12:00"])
        output_lines = [
            line for line in capsys.readouterr().out.splitlines() if line.strip("+-")
        ]
        return [
            [cell.strip() for cell in line.strip("|").split("|")]
            for line in output_lines
        ]

    return run_command


def test_batch_commands_run_in_sequence(spark, tmp_path, run):
    import_report = run("create-store --history TABLES --landing TABLES")
    assert ["raw_listings", "202603", "1", "1"] in import_report
    plan = run("plan-collection --start 2026-02-01 --end 2026-03-05")
    assert [row[-1] for row in plan] == ["pending", "false", "true"]
    assert len(run("check-drift")) == 3
    assert run("check-catalogs")[1][3] == "UNCHANGED"
    load_report = run("load-listings --date 20260301 --items A B")
    assert load_report[1:] == [["2026-03-01", "1"]]
    assert run("backfill --start 2026-01-01 --end 2026-01-31")[1][-1] == "50"
    assert run("load-index --start 202603")[1:] == [["202603", "1"]]
    assert len(run("build-mapping")) == 2
    assert run("aggregate")[1:] == [
        ["daily_price_summary", "1"],
        ["monthly_cpi_index", "1"],
    ]
    assert len(run("repair --since 2026-03-01")) == 4
    assert run("merge-run-events")[1:] == [["RUNNING", "1"]]
    assert len(run("status -n 1")) == 2
    # The date filters above excluded the February listing, and a retry does not load it.
    assert run("retry-held")[1:] == [["run", "0", "0", "1", "NULL"]]
    for command in ("report-failures", "retract-failed"):
        assert len(run(command)) == 1

    results = run(
        "validate --as-of 2026-03-02 --expected-items 1 --max-listing-age-days 0"
    )
    assert [row[1] for row in results[1:]] == [
        "WARN",
        "PASS",
        "PASS",
        "PASS",
        "PASS",
        "WARN",
    ]

    statement = (
        "SELECT median_price, cpi_index FROM price_vs_cpi WHERE kostat_code = :item"
    )
    assert run("sql --set item=A", statement)[1:] == [["15", "100.00"]]
    assert ["KOSTAT", "2026-03-01", "2"] in run(
        "report source_freshness --set as_of=2026-03-03"
    )
    assert run("report active_items")[1:] == [["A", "tea"]]
    run(f"report price_trend --set item_code=A --output {tmp_path}/trend")
    assert values(spark.read.parquet(f"{tmp_path}/trend"), "median_price") == [15, 50]

    assert run("expire --keep-from 2026-02-01")[1] == ["202601", "true", "1", "0", "1"]
    assert ["raw_listings", "2"] in run("compact --min-folders 2")
    assert any("raw_listings" in path for (path,) in run("unused-folders"))


def test_run_all_honors_skip_index(run):
    run("create-store")
    metrics = dict(zip(*run("run-all --landing TABLES --skip-index"), strict=True))
    assert (metrics["listings_added"], metrics["index_rows_added"]) == ("3", "0")


def test_streams_populate_target_tables(store, run):
    run("create-store --landing TABLES")
    for feed in commands.FEEDS:
        run(f"stream {feed}")
    expected_counts = {
        declared.DAILY_SUMMARY: 3,
        declared.MONTHLY_INDEX: 1,
        declared.RUN_STATE: 1,
        declared.RESPONSE_HEALTH: 2,
    }
    assert {
        table: reopen_store(store).read(table).count() for table in expected_counts
    } == expected_counts


@pytest.mark.parametrize(
    ("line", "complaint"),
    [
        ("load-listings --date 2026-03-01 --end 2026-03-02", "either --date or"),
        ("load-index", "give --landing"),
        ("validate --expected-items 0", "must be above 0"),
        ("report recent_runs --set colour=red", "takes count, not colour"),
        ("report recent_runs --set count=many", "count: invalid"),
        ("report no_such_report", "invalid choice"),
    ],
)
def test_invalid_arguments_raise_usage_error(store, run, capsys, line, complaint):
    store.create(declared.RUN_LOG)
    with pytest.raises(SystemExit):
        run(line)
    assert complaint in capsys.readouterr().err


def test_missing_store_exits_with_error(run, capsys):
    with pytest.raises(SystemExit):
        run("status")
    assert "there is no store" in capsys.readouterr().err
