"""Evaluate the models on held-out data and on small cases with known expected results."""

import math
from datetime import date
from statistics import median

import numpy as np
import pytest
from pyspark.sql.functions import col, concat, crc32, lit, when

from shelfgauge.models import item_classifier, nowcast, trend_clusters
from shelfgauge.models.mapping_suggestions import mapping_suggestions
from shelfgauge.queries import comparison, feeds, index, prices
from shelfgauge.queries.definitions import render_sql
from shelfgauge.queries.inputs import QueryInputs
from shelfgauge.sources.tables import (
    CATALOG_RESPONSES,
    INDEX_TREE,
    ITEM_MAPPING,
    RAW_INDEX,
    RAW_LISTINGS,
)
from tests.support.builders import make_catalog_page
from tests.support.compare import connect_duckdb, values

MONTHS = ["202412", *(f"2025{month:02d}" for month in range(1, 13))]
TRAINING_DAY = date(2025, 6, 1)


@pytest.fixture(scope="module")
def largest(data_dir):
    return str(data_dir / "sf0.1")


@pytest.mark.parametrize(
    "query",
    [
        comparison.cpi_nowcast,
        comparison.mapping_suggestions,
        index.index_trend_clusters,
        prices.listing_item_classifier,
        prices.trimmed_price_summary,
    ],
)
def test_empty_tables_return_no_rows(spark, generated, query):
    assert query(spark, generated["empty"].root).collect() == []


def test_nowcast_outperforms_last_value_baseline(spark, largest):
    rows = comparison.cpi_nowcast(spark, largest).filter("actual_index > 0").collect()

    def median_relative_error(column):
        return median(
            abs(float(row[column]) / float(row.actual_index) - 1) for row in rows
        )

    assert len(rows) > 100
    assert median_relative_error("predicted_index") < 0.8 * median_relative_error(
        "previous_index"
    )


@pytest.mark.parametrize("name", ["cpi_nowcast"])
def test_nowcast_covers_all_months_with_available_inputs(answers, name):
    expected_sql = f"""
        WITH priced AS (
            SELECT DISTINCT item_code, date_trunc('month', price_date) AS month_start
            FROM raw_listings WHERE sale_price > 0
        ), months AS ({render_sql("index_by_month")})
        SELECT kostat_code, ecos_code, strftime(c.month_start, '%Y%m'), b.index_value, a.index_value
        FROM ({render_sql("mapping_pairs")})
        JOIN priced c ON c.item_code = kostat_code AND c.month_start >= '2025-12-01'
        JOIN priced p
          ON p.item_code = kostat_code AND p.month_start = c.month_start - INTERVAL 1 MONTH
        JOIN months b ON b.item_code = ecos_code AND b.month_start = p.month_start
        LEFT JOIN months a ON a.item_code = ecos_code AND a.month_start = c.month_start
        WHERE b.index_value > 0
    """
    rows = answers[name].rows
    with connect_duckdb(answers.path) as connection:
        assert sorted(row[:-1] for row in rows) == sorted(
            connection.sql(expected_sql).fetchall()
        )
    assert all(0 < row.predicted_index < math.inf for row in rows)


def test_nowcast_is_independent_of_future_data_and_row_order(spark, data_dir):
    inputs = QueryInputs(spark, str(data_dir / "sf0.01"))
    listings = inputs.read(RAW_LISTINGS)
    mart = inputs.index()
    mapping = inputs.read(ITEM_MAPPING)

    def predict_december(listings_df, index_df):
        predictions = nowcast.cpi_nowcast(listings_df, index_df, mapping, "202511")
        return values(predictions.filter("year_month = '202512'"), "predicted_index")

    history = listings.filter("price_date < '2026-01-01'").repartition(5)
    assert (
        predict_december(history, mart.filter("year_month < '202512'"))
        == predict_december(listings, mart)
        != []
    )


def test_classifier_predicts_items_for_unseen_names(spark, largest):
    predictions = prices.listing_item_classifier(spark, largest)
    expected_sql = """
        SELECT product_name, item_code, count(*)
        FROM raw_listings
        ANTI JOIN (FROM raw_listings WHERE price_date < '2025-12-01') USING (product_name)
        WHERE trim(product_name, ' ') <> ''
        GROUP BY ALL
    """
    rows = predictions.collect()
    with connect_duckdb(largest) as connection:
        assert sorted(row[:3] for row in rows) == sorted(
            connection.sql(expected_sql).fetchall()
        )
    assert sum(not row.suspect for row in rows) > 0.9 * len(rows)


def test_classifier_tolerates_label_noise_and_ignores_case(tables):
    train_labels = {
        "Acme green TEA": "tea",
        "Acme black tea": "tea",
        "Bolt tea 500g": "tea",
        "Bolt tea 1kg": "rice",
        "Acme rice 500g": "rice",
    }
    holdout_labels = {
        " big TEA ": "rice",
        "big tea": "tea",
        "wild Rice": "rice",
        "???": "tea",
    }
    excluded_labels = {"Acme black tea": "rice", "  ": "tea", None: "tea"}

    def rows(labels, **columns):
        return [
            {"product_name": name, "item_code": item, **columns}
            for name, item in labels.items()
        ]

    tables.add(RAW_LISTINGS, *rows(train_labels, price_date=TRAINING_DAY))
    listings = tables.add(RAW_LISTINGS, *rows(holdout_labels | excluded_labels))
    predictions = item_classifier.listing_item_classifier(listings, date(2025, 12, 1))
    assert values(predictions, "product_name", "predicted_item", "suspect") == [
        (" big TEA ", "tea", True),
        ("???", "tea", False),
        ("big tea", "tea", False),
        ("wild Rice", "rice", False),
    ]
    untrained_predictions = item_classifier.listing_item_classifier(
        listings, TRAINING_DAY
    )
    assert set(values(untrained_predictions, "predicted_item", "suspect")) == {
        (None, None)
    }


def test_clustering_converges_and_is_deterministic(spark, largest):
    versions = QueryInputs(spark, largest).read(RAW_INDEX)
    clustered = trend_clusters.index_trend_clusters(versions, 2025)
    profiles = trend_clusters.movement_profiles(versions, 2025)
    rows = clustered.join(profiles, ["stat_code", "item_code"]).collect()
    points = np.array([r.profile for r in rows])
    labels = np.array([r.cluster for r in rows])

    assert set(labels) == set(range(6))
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(6)])
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert [row.distance for row in rows] == pytest.approx(
        distances[range(len(rows)), labels]
    )
    assert (distances.argmin(axis=1) == labels).mean() >= 0.98

    reclustered = trend_clusters.index_trend_clusters(versions.repartition(7), 2025)
    assert sorted(reclustered.collect()) == sorted(clustered.collect())


def test_clustering_separates_seasonal_and_steady_items(tables):
    patterns = {
        "steady": lambda month: 0,
        "seasonal": lambda month: 8 * math.sin(month / 2),
    }
    rows = [
        {
            "item_code1": f"{kind} {n}",
            "time_period": p,
            "data_value": round(100 + n + pattern(m)),
        }
        for kind, pattern in patterns.items()
        for n in range(5)
        for m, p in enumerate(MONTHS)
    ]
    incomplete_series = (
        {"time_period": p, "data_value": n} for n, p in enumerate(MONTHS)
    )
    clustered = trend_clusters.index_trend_clusters(
        tables.add(RAW_INDEX, *rows, *incomplete_series), 2025, 2
    )
    assignments = {
        (row.item_code.split()[0], row.cluster) for row in clustered.collect()
    }
    assert assignments in (
        {("steady", 0), ("seasonal", 1)},
        {("steady", 1), ("seasonal", 0)},
    )


def test_single_profile_forms_one_cluster(spark, tables):
    tables.add(
        RAW_INDEX, *({"time_period": period, "data_value": 100} for period in MONTHS)
    )
    assert values(
        index.index_trend_clusters(spark, tables.root), "cluster", "distance"
    ) == [(0, 0)]


def test_suggestions_recover_mappings_for_recoded_items(spark, largest):
    inputs = QueryInputs(spark, largest)
    code = col("item_code")
    recoded = when(crc32(code) % 3 == 0, concat(lit("new-"), code)).otherwise(code)
    items = feeds.active_items(spark, largest).withColumn("item_code", recoded)
    mapping, tree, listings, versions = map(
        inputs.read, (ITEM_MAPPING, INDEX_TREE, RAW_LISTINGS, RAW_INDEX)
    )
    listings = listings.withColumn("item_code", recoded)
    suggestions = mapping_suggestions(items, mapping, tree, listings, versions)
    top_ranked = suggestions.filter("rank_no = 1").collect()
    assert len(top_ranked) >= 10 and all(
        row.kostat_code.startswith("new-") for row in top_ranked
    )
    assert sum(
        row.kostat_code == f"new-{row.ecos_code}" for row in top_ranked
    ) >= 0.9 * len(top_ranked)


def test_price_movements_break_name_similarity_ties(spark, tables):
    tables.add(
        CATALOG_RESPONSES,
        {"body": make_catalog_page(A="Green tea", B="green tea", C="soap")},
    )
    tables.add(
        RAW_INDEX, {"item_code1": "B"}, {"item_code1": "A", "stat_code": "other"}
    )
    names = {
        "against": "green tea cake",
        "along": "green tea leaf",
        "valueless": "green tea",
    }
    nodes = (
        {"item_code": c, "item_name": n, "parent_code": "drinks"}
        for c, n in names.items()
    )
    tables.add(INDEX_TREE, *nodes, {"item_code": "drinks", "item_name": "drinks"})
    for month, delta in enumerate([0, 5, 2, 9, 1, 7, 3, 8], start=1):
        listing = {
            "product_id": "p",
            "price_date": date(2025, month, 1),
            "sale_price": 100 + delta,
        }
        tables.add(RAW_LISTINGS, listing)
        levels = {"along": 100 + delta, "against": 100 - delta, "drinks": 100}
        versions = (
            {"item_code1": code, "data_value": level} for code, level in levels.items()
        )
        tables.add(
            RAW_INDEX,
            *({**version, "time_period": MONTHS[month]} for version in versions),
        )
    suggestions = comparison.mapping_suggestions(spark, tables.root)
    assert values(
        suggestions, "kostat_code", "rank_no", "ecos_code", "basis", "confidence"
    ) == [
        ("A", 1, "along", "NAME", "MEDIUM"),
        ("A", 2, "drinks", "CLASS", "LOW"),
        ("A", 3, "against", "NAME", "LOW"),
    ]
