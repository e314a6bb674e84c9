"""Generate small tables with many ties, nulls, extreme values and malformed responses.

All data is synthetic, including the deliberately corrupted response bodies.
"""

import json
import random
from datetime import date, datetime, timedelta

from shelfgauge.settings import CPI_SERIES
from shelfgauge.sources import tables
from tests.support.builders import (
    ACTIVE,
    RETIRED,
    make_index_row,
    make_json_error,
    make_json_page,
    make_xml_page,
)

INT_MAX = 2**31 - 1

ITEM_CODES = ["A", "a", "B ", "C/1", "가", ""]
# The last two names sort in opposite orders by code point and by UTF-16 code unit.
NAMES = [None, "", " rice", "Rice", "쌀", "x" * 201, "Ａ", "\U0001f35a"]
RUN_IDS = [f"run-{n}" for n in range(12)]
DAYS = [date(2025, 1, 5) + timedelta(weeks=2 * n) for n in range(30)]
HISTORICAL_DATES = [date(1, 1, 1), date(1582, 10, 10)]
MONTHS = ["202412", *(f"2025{month:02d}" for month in range(1, 13)), "202601", "202602"]
EDGE_CASE_PERIODS = [
    "2025Q3",
    "2024",
    "202513",
    "202500",
    "20250101",
    "",
    "a=b/c",
    " 202501",
]
EDGE_CASE_VALUES = [None, 0, -3, 29.99, 30, 250, 99999999]
DURATIONS = [0, 0.05, 0.15, 0.25, 0.5, 1.5, 2.5, -0.5, -0.25, 3600.000001, 86400 * 40]
TIMESTAMPS = [
    datetime(2025, 3, 9, 2, 30),
    datetime(2025, 6, 8, 23, 59, 59, 999999),
    datetime(2026, 1, 31, 23, 59, 59, 999999),
    datetime(2026, 2, 1),
    datetime(2026, 3, 8, 2, 15),
]
PRICE_TEXTS = [
    *[
        "100",
        "101",
        "1,500",
        " 7 ",
        "+8",
        "-9",
        "0",
        "007",
        ",1,",
        "2147483647",
        "-2147483648",
    ],
    *["", " ", "12.5", "1e3", "1_000", "1 000", "N/A", "９", "2147483648"],
]
DATE_TEXTS = [
    *["2026-03-01", "2026-3-8", "2026-03-21", "2026-03-22", "2025-12-23", "2025-12-22"]
    * 3,
    *[
        "2026-01-04",
        "2025-12-07",
        "2024-02-29",
        "2026-02-29",
        "0000-01-01",
        "26-03-01",
        "",
        " ",
    ],
    *[
        "2026-03-01 ",
        "2026-03-01\n",
        "2026-03-01T00",
        "2026/03/01",
        "2026-003-01",
        "2026-03",
    ],
    *["0026-03-01", "1582-10-10", "9999-12-31"],
]
NUMBERS = [
    *[
        "101.5",
        99,
        100.125,
        "2.675",
        "-2.675",
        " 1e2 ",
        ".5",
        "5.",
        "+3",
        "1e-30",
        "99999999.99",
    ],
    *["99999999.995", "1e9", "1,000", "-", "", "null", "NaN", "잠정", "1d", None, True],
]
MALFORMED_XML = [
    None,
    "",
    " ",
    "plain",
    "<html><hr></html>",
    make_xml_page()[:-3],
    make_xml_page() + "tail",
]
_ITEM_XML = "<item><sp>5</sp><sd>2026-03-01</sd></item>"
NONSTANDARD_XML = [
    f"<response><body><items>{_ITEM_XML}</items><items>{_ITEM_XML * 2}</items></body></response>",
    f"<response><body><items><list>{_ITEM_XML}</list></items></body></response>",
    "<response><error><resultCode>30</resultCode></error></response>",
    "<reply><a><resultCode>21</resultCode></a><resultCode>30</resultCode></reply>",
    f'<!DOCTYPE response [<!ENTITY five "5">]><response>{_ITEM_XML.replace("5", "&five;")}</response>',
    make_xml_page(
        "<item>x<sp>5</sp></item>", "<item><zz>1</zz><SD>2026-03-01</SD></item>"
    ),
    make_xml_page(
        f"<item><pn>a<b>bold</b>c</pn>{_ITEM_XML}<sd unit='day'>2026-03-01</sd></item>"
    ),
    make_xml_page({"resultCode": "in an item", "sd": "2026-03-01"}),
    _ITEM_XML,
]
EDGE_CASE_JSON = [
    *[
        None,
        "",
        "[]",
        "null",
        "[{}]",
        "{'a': 1}",
        "{} {}",
        make_json_page()[:-1],
        make_json_page() + "}",
    ],
    *[
        "{}",
        '{"statisticsearch": {}}',
        '{"StatisticSearch": null}',
        '{"StatisticSearch": {}}',
    ],
    '{"StatisticSearch": {"list_total_count": "7", "row": null}, "RESULT": {"CODE": "INFO-000"}}',
    '{"StatisticSearch": {"list_total_count": 1.5}}',
    '{"StatisticSearch": {"list_total_count": null}}',
    '{"StatisticSearch": {"row": [{"TIME": "202501"}]}, "RESULT": {"CODE": "INFO-200"}}',
]


def write_input_tables(folder, seed):
    """Write all input tables, shuffling generated rows and splitting them across multiple files."""
    rng = random.Random(seed)
    table_specs = {
        tables.RAW_LISTINGS: (1500, _make_listing),
        tables.RAW_INDEX: (700, _make_index_version),
        tables.LISTING_RESPONSES: (220, _make_listing_page),
        tables.CATALOG_RESPONSES: (14, _make_catalog_page),
        tables.INDEX_RESPONSES: (160, _make_index_page),
        tables.INDEX_TREE: (26, _make_hierarchy_node),
        tables.RUN_LOG: (70, _make_run),
        tables.RUN_EVENTS: (120, _make_run_event),
        tables.QUALITY_LOG: (200, _make_check_result),
        tables.ANOMALY_LOG: (130, _make_anomaly),
        tables.SCHEMA_BASELINE: (12, _make_baseline),
    }
    for table, (row_count, make_row) in table_specs.items():
        rows = [make_row(rng, number) for number in range(row_count)]
        if table.layer == "landing":
            rows += rng.sample(rows, row_count // 5)
        rng.shuffle(rows)
        for file_index in range(3):
            folder.add(table, *rows[file_index::3])
    nonstandard_pages = (
        {"page_id": 1000 + n, "body": body}
        for n, body in enumerate(NONSTANDARD_XML * 6)
    )
    pages = (
        {**page, "item_code": ITEM_CODES[n // len(NONSTANDARD_XML)]}
        for n, page in enumerate(nonstandard_pages)
    )
    folder.add(tables.LISTING_RESPONSES, *pages)
    code_pairs = [(code, code) for code in ("A", "A", "a", "가")]
    code_pairs += [("A", "B "), ("C/1", "B "), ("", "gone"), ("x", "A")]
    mapping_rows = (
        {"kostat_code": k, "ecos_code": e, "ecos_name": rng.choice(NAMES)}
        for k, e in code_pairs
    )
    folder.add(tables.ITEM_MAPPING, *mapping_rows)


def _pick_default_or_edge_case(rng, default, edge_cases, default_probability=0.85):
    return default if rng.random() < default_probability else rng.choice(edge_cases)


def _make_listing(rng, number):
    item_code = rng.choice(ITEM_CODES)
    price_date = _pick_default_or_edge_case(
        rng, rng.choice(DAYS), HISTORICAL_DATES, 0.99
    )
    base_price = random.Random(f"{item_code}{price_date}").choice(
        [200, 200, 200, 230, 1000]
    )
    price = _pick_default_or_edge_case(
        rng, base_price + rng.randrange(12), [None, 0, -5, 1, 260, 5000, INT_MAX]
    )
    return {
        "listing_id": number,
        "collected_at": rng.choice(TIMESTAMPS),
        "item_code": item_code,
        "item_name": rng.choice(NAMES),
        "product_id": rng.choice([None, "", "p", "P", "q", "r", "s" * 31]),
        "product_name": rng.choice(NAMES),
        "sale_price": price,
        "discount_price": rng.choice(
            [None, None, 0, 193, 199, 201, 207, -INT_MAX - 1, INT_MAX]
        ),
        "price_date": price_date,
        "api_call_id": rng.choice([*RUN_IDS, "unlogged"]),
    }


def _make_index_version(rng, number):
    return {
        "index_id": number,
        "collected_at": rng.choice(TIMESTAMPS),
        "stat_code": rng.choice([CPI_SERIES, CPI_SERIES, "other"]),
        "item_code1": rng.choice([*ITEM_CODES, "root", None]),
        "item_name1": rng.choice(NAMES),
        "weight": rng.choice([None, 0, -1, 1.5, 7, 7, 999999.99, 1000000]),
        "time_period": _pick_default_or_edge_case(
            rng, rng.choice(MONTHS), EDGE_CASE_PERIODS
        ),
        "data_value": _pick_default_or_edge_case(
            rng, rng.randrange(99, 103), EDGE_CASE_VALUES
        ),
        "api_call_id": rng.choice(RUN_IDS[:3]),
    }


def _make_listing_page(rng, number):
    def make_item():
        tags = {
            "pi": rng.choice(["", " p ", "a&b"]),
            "pn": rng.choice(["", "  ", "<쌀>"]),
            "sp": rng.choice(PRICE_TEXTS),
            "dp": rng.choice(PRICE_TEXTS),
            "bp": "",
            "sd": rng.choice(DATE_TEXTS),
            rng.choice(["SP", "extra"]): rng.choice(["", "1"]),
        }
        edge_cases = [
            "<item/>",
            "<item>\n</item>",
            "<item><sp>1</sp><sp/><sd>x</sd><sd>2026-03-01</sd></item>",
            "<item n='1'> <pn><![CDATA[</response> &]]></pn> <sd>2026<!-- -->-3-1</sd> </item>",
        ]
        return _pick_default_or_edge_case(
            rng,
            {tag: text for tag, text in tags.items() if rng.random() < 0.9},
            edge_cases,
        )

    items = [make_item() for _ in range(rng.choice([0, 1, 2, 2, 3]))]
    code = rng.choice([None, None, "", "00", "21", "0", " 00", "99"])
    body = make_xml_page(
        *items, code=code, message=" a &amp; b", total=rng.choice(["", " ", "x", 5])
    )
    return {
        "page_id": number,
        "api_call_id": rng.choice(RUN_IDS),
        "item_code": rng.choice(ITEM_CODES),
        "start_date": _pick_default_or_edge_case(rng, DAYS[0], DAYS[1:3]),
        "page_no": rng.choice([1, 1, 1, 2, 2, 3, 4]),
        "page_size": rng.choice([1, 2]),
        "collected_at": rng.choice(TIMESTAMPS),
        "body": _pick_default_or_edge_case(rng, body, MALFORMED_XML, 0.93),
    }


def _make_catalog_page(rng, number):
    def make_entry(code):
        name = _pick_default_or_edge_case(rng, "쌀", ["", " 쌀"])
        edition = _pick_default_or_edge_case(rng, ACTIVE, [RETIRED, ""])
        return _pick_default_or_edge_case(
            rng, {"ic": code, "in": name, "ed": edition}, [{"ic": code}, {"in": name}]
        )

    body = make_xml_page(*map(make_entry, [*ITEM_CODES, rng.choice(ITEM_CODES)]))
    body = _pick_default_or_edge_case(
        rng,
        body,
        [*MALFORMED_XML, make_xml_page(code="21"), make_xml_page(code="00")],
        0.7,
    )
    return {"page_id": number, "collected_at": rng.choice(TIMESTAMPS), "body": body}


def _make_index_page(rng, number):
    def make_row():
        fields = make_index_row(
            rng.choice(NUMBERS),
            item=rng.choice(["A", "가", "", None]),
            period=rng.choice([*MONTHS[-2:], "202603", "2025Q3", None]),
            STAT_CODE=_pick_default_or_edge_case(rng, CPI_SERIES, ["other", None]),
            ITEM_NAME1=rng.choice(NAMES),
            WGT=rng.choice(NUMBERS),
        )
        if rng.random() < 0.2:
            fields[rng.choice(["wgt", "NOTE"])] = fields.pop("WGT")
        return fields

    errors = [
        make_json_error(f"ERROR-{code}")
        for code in (100, 200, 301, 400, 500, 600, 602, 2001)
    ]
    body = make_json_page(*(make_row() for _ in range(rng.randrange(5))))
    return {
        "page_id": number,
        "api_call_id": rng.choice([*RUN_IDS, "unlogged"]),
        "page_no": rng.choice([1, 2, 3]),
        "collected_at": rng.choice(TIMESTAMPS),
        "body": _pick_default_or_edge_case(rng, body, [*errors, *EDGE_CASE_JSON], 0.65),
    }


def _make_hierarchy_node(rng, number):
    groups = ["root", "g1", "g2", "g3"]
    code = [*ITEM_CODES, *groups][number % 10]
    parent = _pick_default_or_edge_case(
        rng, rng.choice(groups[:3]), ["lost", code, None]
    )
    return {
        "stat_code": CPI_SERIES if number < 14 else "other",
        "item_code": code,
        "item_name": rng.choice(NAMES),
        "parent_code": {"root": None, "g1": "root"}.get(code, parent),
        "weight": rng.choice([None, 0, 1.5, 2, 30]),
    }


def _make_run(rng, number):
    started_at = rng.choice(TIMESTAMPS)
    duration_seconds = rng.choice(DURATIONS)
    request_params = json.dumps({"stat_code": CPI_SERIES, "start_period": "202501"})
    return {
        "id": f"run-{number}",
        "source": rng.choice(["KOSTAT", "ECOS"]),
        "request_params": rng.choice(
            [
                request_params,
                request_params,
                request_params[:-1],
                request_params + "x",
                "[]",
                None,
            ]
        ),
        "started_at": started_at,
        "finished_at": _pick_default_or_edge_case(
            rng, started_at + timedelta(seconds=duration_seconds), [None]
        ),
        "status": rng.choice(
            ["SUCCESS", "SUCCESS", "FAILED", "RUNNING", "PARTIAL", "success"]
        ),
        "records_fetched": rng.choice([None, 0, 5, INT_MAX]),
        "error_message": rng.choice([None, "", "\U0001f35a" * 120]),
    }


def _make_run_event(rng, number):
    return {
        "event_id": number,
        "api_call_id": f"run-{rng.randrange(55, 90)}",
        "event_type": rng.choice(
            ["START", "START", "SUCCESS", "FAILED", "start", "PAUSE"]
        ),
        "event_at": rng.choice(TIMESTAMPS),
        "source": rng.choice([None, "KOSTAT", "ECOS"]),
        "records_fetched": rng.choice([None, 7]),
        "error_message": rng.choice([None, "timeout"]),
        "http_status": rng.choice([None, 206, 503]),
    }


def _make_check_result(rng, number):
    return {
        "check_id": number * 1000 - 5000,
        "check_name": rng.choice(["a_check", "a_check", "A_check", "plain"]),
        "status": rng.choice(["PASS", "WARN", "WARN", "FAIL", "warn", "SKIP"]),
        "metric_value": rng.choice([None, 0, -1.5, 3]),
        "threshold": rng.choice([None, 2]),
        "details": rng.choice([None, "{", '{"message": "fine"}', "{}"]),
        "checked_at": rng.choice(TIMESTAMPS),
    }


def _make_anomaly(rng, number):
    return {
        "anomaly_id": number,
        "item_code": rng.choice(ITEM_CODES),
        "item_name": rng.choice(NAMES),
        "price_date": rng.choice(DAYS),
        "flagged_at": rng.choice(TIMESTAMPS),
        "resolved": rng.random() < 0.4,
    }


def _make_baseline(rng, number):
    catalog = {
        code: {"name": rng.choice([None, "쌀", "쌀", ""])}
        for code in [*ITEM_CODES[1:], "gone"]
    }
    return {
        "baseline_id": number,
        "source": rng.choice(["KOSTAT", "KOSTAT", "ECOS"]),
        "baseline_value": _pick_default_or_edge_case(
            rng, json.dumps(catalog), ["[]", "{", "{}"]
        ),
        "checked_at": rng.choice(TIMESTAMPS),
        "drift_details": rng.choice([None, "changed"]),
    }
