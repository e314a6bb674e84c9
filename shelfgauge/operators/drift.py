"""Detect drift in the feeds: changes to catalog items and to the schema of index rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_except,
    array_join,
    array_size,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    count_if,
    desc,
    explode_outer,
    format_string,
    from_json,
    get,
    json_object_keys,
    lit,
    lower,
    map_from_entries,
    max_by,
    nullif,
    posexplode,
    sort_array,
    struct,
    to_json,
    when,
)

from shelfgauge.functions.aggregates import concat_ordered
from shelfgauge.functions.parsing import parse_json_object
from shelfgauge.operators.catalog import (
    INGESTION_ORDER,
    catalog_entries,
    latest_catalog_page,
)
from shelfgauge.operators.ordering import last_per_key, with_running_total
from shelfgauge.settings import INDEX_SOURCE, LISTING_SOURCE
from shelfgauge.sources.json_pages import ROW_FIELDS, decode_index_pages
from shelfgauge.sources.scratch import materialize
from shelfgauge.sources.xml_pages import decode_catalog_pages

CATALOG_CHECK = "item_catalog"
FIELD_CHECK = "field_presence"

BASELINE_ORDER = ("checked_at", "baseline_id")
CHANGE_KINDS = ("added", "removed", "renamed")


def latest_baseline(baselines: DataFrame) -> DataFrame:
    """Return the latest baseline for each source and check."""
    return last_per_key(baselines, ["source", "check_type"], BASELINE_ORDER)


def catalog_drift(catalog_pages: DataFrame, baselines: DataFrame) -> DataFrame:
    """Return the items ADDED, REMOVED or RENAMED since the baseline, ignoring edition changes.

    The result is empty if there is no valid page or no parseable baseline to compare.
    """
    return _detect_catalog_changes(
        latest_catalog_page(decode_catalog_pages(catalog_pages)), baselines
    )


def _detect_catalog_changes(page: DataFrame, baselines: DataFrame) -> DataFrame:
    baseline = _get_catalog_baseline(baselines)
    changes = _diff_item_names(
        _baseline_names(baseline), catalog_entries(page), ["item_code"]
    )
    return changes.filter(page.exists() & baseline.exists())


def _get_catalog_baseline(baselines: DataFrame) -> DataFrame:
    """Return the latest catalog baseline's ``entries``; no row if it is missing or unparseable."""
    return (
        baselines.filter(col("source") == LISTING_SOURCE)
        .filter(col("check_type") == CATALOG_CHECK)
        .orderBy(*map(desc, BASELINE_ORDER))
        .limit(1)
        .select(parse_json_object(col("baseline_value")).alias("entries"))
        .filter(col("entries").isNotNull())
    )


def _baseline_names(baseline: DataFrame) -> DataFrame:
    return (
        baseline.select(posexplode("entries").alias("pos", "item_code", "entry"))
        .groupBy("item_code")
        .agg(
            from_json(max_by("entry", "pos"), "name string")["name"].alias("item_name")
        )
    )


def _diff_item_names(old: DataFrame, new: DataFrame, keys: list[str]) -> DataFrame:
    """Return keys whose ``item_name`` differs, with ``change``, ``old_name`` and ``new_name``."""
    old = old.select(
        *keys, col("item_name").alias("old_name"), lit(True).alias("was_listed")
    )
    change_type = (
        when(col("was_listed").isNull(), "ADDED")
        .when(col("new_name").isNull(), "REMOVED")
        .when(~col("new_name").eqNullSafe(col("old_name")), "RENAMED")
    )
    return (
        old.join(new.select(*keys, col("item_name").alias("new_name")), keys, "full")
        .select(*keys, change_type.alias("change"), "old_name", "new_name")
        .filter(col("change").isNotNull())
    )


def _format_change() -> Column:
    """Such as ``renamed A01: 'tea' -> 'green tea'``; null for a row without a change."""
    names = (concat(lit("'"), name, lit("'")) for name in ("old_name", "new_name"))
    prefix = concat(lower("change"), lit(" "), "item_code", lit(": "))
    return concat(prefix, concat_ws(" -> ", *names))


def _build_baseline_entry() -> Column:
    attributes = struct(col("item_name").alias("name"), col("edition").alias("ed"))
    return struct("item_code", attributes)


def _serialize_baseline(entry: Column) -> Column:
    """Aggregate one page's entries into the JSON object stored in the baseline history."""
    return to_json(map_from_entries(sort_array(collect_list(entry))))


def check_catalog_pages(
    catalog_pages: DataFrame, baselines: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Compare each valid page with the previous one, and the first with the baseline.

    Returns the findings and the valid pages. A page's findings are its rows of ``catalog_drift``
    or one row with an empty ``item_code``, marked ERROR, BASELINE (nothing to compare with) or
    UNCHANGED. Valid pages include ``copy_no``, ``baseline_value`` and ``drift_details``.
    """
    decoded = materialize(
        decode_catalog_pages(catalog_pages.dropDuplicates(["page_id"]))
    )
    valid_pages = decoded.filter(col("status") == "OK")
    snapshots = valid_pages.select(*INGESTION_ORDER)
    snapshots = with_running_total(
        snapshots, [], INGESTION_ORDER, lit(1), "copy_no"
    ).drop("collected_at")
    entries = materialize(catalog_entries(valid_pages).join(snapshots, "page_id"))
    baseline = materialize(_get_catalog_baseline(baselines))

    lagged = entries.select(
        (col("copy_no") + 1).alias("copy_no"), "item_code", "item_name"
    )
    previous = lagged.unionByName(
        _baseline_names(baseline).withColumn("copy_no", lit(1))
    )
    has_previous = col("copy_no") > (1 if baseline.isEmpty() else 0)
    changes = _diff_item_names(previous, entries, ["copy_no", "item_code"]).filter(
        has_previous
    )
    changes = materialize(changes.withColumn("message", _format_change()))
    snapshots = materialize(_with_catalog_details(snapshots, entries, changes))
    findings = (
        decoded.drop("items")
        .join(snapshots.drop("baseline_value"), "page_id", "left")
        .join(changes, "copy_no", "left")
        .withColumns(
            {
                n: coalesce(n, value)
                for n, value in _no_change_finding(has_previous).items()
            }
        )
    )
    return findings, snapshots


def _with_catalog_details(
    snapshots: DataFrame, entries: DataFrame, changes: DataFrame
) -> DataFrame:
    """Add ``total_items``, ``baseline_value`` and ``drift_details`` to each catalog snapshot."""
    contents = entries.groupBy("copy_no").agg(
        count("*").alias("total_items"),
        _serialize_baseline(_build_baseline_entry()).alias("baseline_value"),
    )
    details = concat_ordered(col("message"), struct("change", "item_code"), "; ")
    return (
        snapshots.join(contents, "copy_no", "left")
        .join(
            changes.groupBy("copy_no").agg(details.alias("drift_details")),
            "copy_no",
            "left",
        )
        .fillna({"total_items": 0, "baseline_value": "{}"})
    )


def _no_change_finding(has_previous: Column) -> dict[str, Column]:
    """Build the default finding columns for a page with no detected changes."""
    is_invalid = col("status") != "OK"
    outcome = (
        when(is_invalid, "ERROR").when(has_previous, "UNCHANGED").otherwise("BASELINE")
    )
    message = (
        when(col("status") == "MALFORMED", "the page is not well-formed XML")
        .when(
            is_invalid,
            format_string("no items; result '%s': %s", "result_code", "result_msg"),
        )
        .when(has_previous, "no item was added, removed or renamed")
        .otherwise("there was no baseline to compare with")
    )
    return {"item_code": lit(""), "change": outcome, "message": message}


def _expected_fields() -> Column:
    return lit(sorted(ROW_FIELDS))


def extract_page_schemas(index_pages: DataFrame) -> DataFrame:
    """Return each distinct index page with its ``outcome`` and its first row's ``fields``."""
    outcome = (
        when(col("status") == "MALFORMED", "MALFORMED")
        .when(~col("has_data_key"), "NO_DATA_KEY")
        .when(array_size("rows") > 0, "CHECKED")
        .otherwise("NO_ROWS")
    )
    keys = coalesce(json_object_keys(get("rows", 0)), array())
    fields = when(outcome == "CHECKED", sort_array(array_distinct(keys)))
    schema_columns = outcome.alias("outcome"), fields.alias("fields")
    return (
        decode_index_pages(index_pages)
        .select(*INGESTION_ORDER, *schema_columns)
        .distinct()
    )


def _with_field_drift(page_schemas: DataFrame) -> DataFrame:
    """Add the ``missing`` and ``extra`` keys and a ``drift`` flag to each page schema."""
    expected = _expected_fields()
    has_mismatch = coalesce(col("fields") != expected, lit(False))
    drift_columns = {
        "drift": (col("outcome") == "NO_DATA_KEY") | has_mismatch,
        "missing": array_except(expected, "fields"),
        "extra": array_except("fields", expected),
    }
    return page_schemas.withColumns(drift_columns)


def field_drift(index_pages: DataFrame) -> DataFrame:
    """Report the missing and unexpected fields in the first row of each index page."""
    return _with_field_drift(extract_page_schemas(index_pages)).select(
        "page_id",
        "outcome",
        "drift",
        array_join("missing", ",").alias("missing_fields"),
        array_join("extra", ",").alias("extra_fields"),
    )


def catalog_findings(catalog_pages: DataFrame, baselines: DataFrame) -> DataFrame:
    """Build the listing feed's row for ``drift_report``."""
    code = col("item_code")
    decoded = decode_catalog_pages(catalog_pages)
    page = latest_catalog_page(decoded)
    entries = catalog_entries(page).select(_build_baseline_entry().alias("entry"))
    snapshot = _serialize_baseline(col("entry"))
    # Union changes, pages and entries so that a single aggregation reduces them to one row.
    combined = (
        _detect_catalog_changes(page, baselines)
        .unionByName(
            decoded.select("page_id", "status").distinct(), allowMissingColumns=True
        )
        .unionByName(entries, allowMissingColumns=True)
    )
    return combined.agg(
        lit(LISTING_SOURCE).alias("source"),
        lit(CATALOG_CHECK).alias("check_type"),
        (count("change") > 0).alias("drift"),
        *(
            concat_ordered(when(col("change") == kind.upper(), code), code, ",").alias(
                kind
            )
            for kind in CHANGE_KINDS
        ),
        count_if(col("status") != "OK").alias("failed_pages"),
        when(bool_or(col("status") == "OK"), snapshot).alias("baseline_value"),
        concat_ordered(_format_change(), struct("change", code), "; ").alias(
            "drift_details"
        ),
    )


def field_findings(page_schemas: DataFrame) -> DataFrame:
    """Build the index feed's row for ``drift_report`` from ``extract_page_schemas`` output."""

    def concat_distinct_keys(column: str) -> Column:
        keys = collect_set(when(array_contains(column, col("key")), col("key")))
        return array_join(sort_array(keys), ",")

    checked_order = when(col("outcome") == "CHECKED", struct(*INGESTION_ORDER))
    latest_fields = max_by("fields", checked_order)
    snapshot = when(
        latest_fields.isNotNull(), to_json(struct(latest_fields.alias("fields")))
    )
    # Explode to one row per drifted key to collect distinct keys rather than their combinations.
    drifted_key = explode_outer(concat("extra", "missing"))
    findings = _with_field_drift(page_schemas).withColumn("key", drifted_key)
    findings = findings.agg(
        lit(INDEX_SOURCE).alias("source"),
        lit(FIELD_CHECK).alias("check_type"),
        (count_if("drift") > 0).alias("drift"),
        concat_distinct_keys("extra").alias("added"),
        concat_distinct_keys("missing").alias("removed"),
        lit("").alias("renamed"),
        count_if(col("outcome") == "MALFORMED").alias("failed_pages"),
        snapshot.alias("baseline_value"),
    )
    parts = (
        when(col(kind) != "", concat(lit(f"{kind}: "), kind)) for kind in CHANGE_KINDS
    )
    change_summary = nullif(concat_ws("; ", *parts), lit(""))
    details = coalesce(change_summary, lit("some replies lack the data key"))
    return findings.withColumn("drift_details", details)


def drift_report(catalog_summary: DataFrame, field_summary: DataFrame) -> DataFrame:
    """Return one row per source with its drift, failed page count and severity.

    ``baseline_value`` is the source's current catalog or schema as JSON, null if no page was valid.
    ``drift_details`` describes any drift, including the old and new names of catalog items.
    """
    has_drift = col("drift")
    report_columns = {
        "severity": when(has_drift, "WARNING").otherwise("INFO"),
        "drift_details": when(has_drift, col("drift_details")),
    }
    return catalog_summary.unionByName(field_summary).withColumns(report_columns)
