"""Tests for decoding raw response pages. The corrupted bodies are synthetic."""

import random
import re
from datetime import date

import pytest

from shelfgauge.operators.listing_requests import paging_resume_points
from shelfgauge.queries import feeds
from shelfgauge.sources.json_pages import decode_index_pages
from shelfgauge.sources.tables import (
    CATALOG_RESPONSES,
    INDEX_RESPONSES,
    LISTING_RESPONSES,
    SCHEMA_BASELINE,
)
from shelfgauge.sources.xml_pages import decode_listing_pages
from tests.support.builders import (
    make_catalog_page,
    make_index_row,
    make_json_page,
    make_feed_listing,
    make_xml_page,
)
from tests.support.compare import values
from tests.support.messy import NONSTANDARD_XML
from tests.support.plain_feeds import parse_json_object, read_xml


def generate_corrupted_bodies(body, fragments, count=1500):
    """Yield copies of ``body`` corrupted by random truncation, deletion or fragment insertion."""
    rng = random.Random(0)
    for _ in range(count):
        offset = rng.choice([rng.randrange(len(body)), len(body)])
        suffix = rng.choice(
            ["", body[offset:], body[offset:], body[offset + rng.randrange(12) :]]
        )
        yield body[:offset] + rng.choice(["", *fragments]) + suffix


def decode_bodies(tables, table, decode, bodies):
    pages_df = tables.add(table, *({"body": body} for body in bodies))
    return decode(pages_df).orderBy("page_id").collect()


def test_corrupted_xml_decoding_matches_strict_parser(tables):
    body = make_xml_page(
        make_feed_listing(100), make_feed_listing("a&b"), code="00"
    ).partition("?>")[2]
    fragments = [
        "<",
        "&",
        "x",
        " ",
        "<b/>",
        "</response>",
        "<!-- c -->",
        "<![CDATA[<]]>",
        "<?p?>",
    ]
    bodies = list(generate_corrupted_bodies(body, [*fragments, body]))
    pages = decode_bodies(tables, LISTING_RESPONSES, decode_listing_pages, bodies)
    for text, page in zip(bodies, pages, strict=True):
        actual = {**page.asDict(), "items": page["items"] or []}
        assert read_xml(text).items() <= actual.items(), text


def test_malformed_json_detection_matches_strict_parser(tables):
    bodies = list(
        generate_corrupted_bodies(
            make_json_page(make_index_row(1.5)), [*'{}[],:"\\ x0', "]}", "\n", "/**/"]
        )
    )
    pages = decode_bodies(tables, INDEX_RESPONSES, decode_index_pages, bodies)
    for text, page in zip(bodies, pages, strict=True):
        assert (page.status == "MALFORMED") == (parse_json_object(text) is None), text


def test_malicious_xml_does_not_fail_job_or_read_local_files(tables, tmp_path):
    local_file = tmp_path / "local.txt"
    local_file.write_text("not for the feed")
    xxe_doctype = f'<!DOCTYPE response [<!ENTITY x SYSTEM "{local_file.as_uri()}">]>'
    bodies = [
        xxe_doctype + make_xml_page("<item><pn>&x;</pn></item>").partition("?>")[2],
        make_xml_page("<a>" * 50_000),
        make_xml_page("<item><pn>" + "<a>" * 50_000),
        make_xml_page(make_feed_listing(1, pn="\0")),
        make_xml_page(make_feed_listing(1, pn="가" * 2_000_000)) + "<!-- end -->",
    ]
    pages = decode_bodies(tables, LISTING_RESPONSES, decode_listing_pages, bodies)
    assert [page.status for page in pages] == ["MALFORMED"] * 4 + ["OK"]
    assert len(pages[-1]["items"][0]["pn"]) == 2_000_000


def test_unexpected_json_types_do_not_fail_job(spark, tables):
    bodies = [
        '{"a":' * 50_000,
        '{"StatisticSearch": [1], "RESULT": "x"}',
        '{"StatisticSearch": {"row": {"TIME": "202501"}}, "RESULT": [{"CODE": "100"}]}',
        make_json_page(
            None,
            7,
            [],
            make_index_row({"a": 1}, period=202501),
            make_index_row("9" * 5000),
        ),
    ]
    tables.add(INDEX_RESPONSES, *({"body": body} for body in bodies))
    statuses = (
        feeds.json_response_status(spark, tables.root).orderBy("page_id").collect()
    )
    assert [page.row_count for page in statuses] == [None, 0, 0, 5]
    rows = values(
        feeds.index_normalized(spark, tables.root), "pos", "time_period", "data_value"
    )
    assert rows[2:] == [(3, None, None), (4, "202501", None), (5, "202603", None)]


def test_text_is_decoded_but_not_trimmed_and_tags_are_case_sensitive(tables):
    item = "<item><pn> a &amp; <![CDATA[<b>]]> </pn><sp>1</sp><SP>2</SP></item>"
    (page,) = decode_bodies(
        tables, LISTING_RESPONSES, decode_listing_pages, [make_xml_page(item, total=3)]
    )
    assert page["items"] == [{"pn": " a & <b> ", "sp": "1", "SP": "2"}]
    assert (page.result_code, page.total_count, page.item_count, page.status) == (
        "",
        3,
        1,
        "OK",
    )


def test_xml_wrapper_elements_are_optional(tables):
    standard_body = make_xml_page(
        make_feed_listing(1), make_feed_listing(2), code="00", message="fine", total=9
    )
    bodies = [
        re.sub(f"</?({tags})>", "", standard_body)
        for tags in ("header|body", "items", "body|items")
    ]
    pages = decode_bodies(tables, LISTING_RESPONSES, decode_listing_pages, bodies)
    for page in pages:
        assert {field: page[field] for field in read_xml(standard_body)} == read_xml(
            standard_body
        )


def test_text_directly_inside_item_element_is_ignored(tables):
    body = make_xml_page("<item>note<sp>5</sp></item>", "<item>note</item>")
    (page,) = decode_bodies(tables, LISTING_RESPONSES, decode_listing_pages, [body])
    assert page["items"] == [{"sp": "5"}, {}]


def test_items_and_result_codes_are_parsed_at_any_depth(tables):
    namespaced_body = make_xml_page(make_feed_listing(1)).replace(
        "<response>", '<response xmlns="urn:feed">'
    )
    pages = decode_bodies(
        tables,
        LISTING_RESPONSES,
        decode_listing_pages,
        [*NONSTANDARD_XML, namespaced_body],
    )
    assert [(page.status, page.item_count) for page in pages] == [
        *[("OK", 3), ("OK", 1), ("ERROR", 0), ("NO_DATA", 0), ("OK", 1)],
        *[("OK", 2), ("OK", 2), ("OK", 1), ("OK", 1), ("OK", 1)],
    ]
    assert pages[4]["items"] == [{"sp": "5", "sd": "2026-03-01"}]
    assert pages[5]["items"] == [{"sp": "5"}, {"zz": "1", "SD": "2026-03-01"}]


def test_excessive_entity_expansion_marks_page_malformed(tables):
    nested_entities = "".join(
        f'<!ENTITY e{n + 1} "{f"&e{n};" * 10}">' for n in range(12)
    )
    body = f'<!DOCTYPE item [<!ENTITY e0 "x">{nested_entities}]><item><pn>&e12;</pn></item>'
    assert (
        decode_bodies(tables, LISTING_RESPONSES, decode_listing_pages, [body])[0].status
        == "MALFORMED"
    )


def test_json_numbers_preserve_original_digits(spark, tables):
    row_json = '{"WGT": 100.00499999999999999, "ITEM_CODE1": 1.10, "ITEM_NAME1": "\\" 1,", "TIME": -0}'
    tables.add(
        INDEX_RESPONSES, {"body": f'{{"StatisticSearch": {{"row": [{row_json}]}}}}'}
    )
    (actual,) = feeds.index_normalized(spark, tables.root).collect()
    assert (str(actual.weight), actual.item_code1) == ("100.00", "1.10")
    assert (actual.item_name1, actual.time_period) == ('" 1,', "-0")


@pytest.mark.parametrize(
    ("end", "chunks"),
    [
        ("2026-03-05", ["01-01 01-30", "01-31 03-01", "03-02 03-05"]),
        ("2026-01-30", ["01-01 01-30"]),
        ("2026-01-01", ["01-01 01-01"]),
        ("2025-12-31", []),
    ],
)
def test_date_range_is_split_into_thirty_day_chunks(spark, tables, end, chunks):
    tables.add(CATALOG_RESPONSES, {"body": make_catalog_page(A="tea")})
    plan_df = feeds.collection_plan(
        spark, tables.root, date(2026, 1, 1), date.fromisoformat(end)
    )
    assert [
        f"{first:%m-%d} {last:%m-%d}"
        for first, last in values(plan_df, "chunk_start", "chunk_end")
    ] == chunks


def test_large_paginated_request_resumes_at_first_missing_page(tables):
    page_numbers = [*range(1, 5001), *range(5002, 9000), 0, 2**31 - 1]
    full_page = {"page_size": 1, "body": make_xml_page(make_feed_listing(1))}
    pages_df = tables.add(
        LISTING_RESPONSES,
        *({**full_page, "page_no": page_no} for page_no in page_numbers),
    )
    resume_df = paging_resume_points(pages_df)
    assert values(resume_df, "complete", "resume_page", "items_seen") == [
        (False, 5001, 5000)
    ]


@pytest.mark.parametrize(
    ("body", "baseline", "changes"),
    [
        (make_catalog_page(A="tea"), '{"A": {"name": "tea", "ed": "older"}}', []),
        (make_catalog_page(A=""), '{"A": {"name": null}}', ["RENAMED"]),
        (make_catalog_page(A="tea"), "{}", ["ADDED"]),
        (make_catalog_page(A="tea"), "[]", []),
        (make_xml_page({"ic": ""}), '{"A": {"name": "tea"}}', ["REMOVED"]),
        (make_xml_page(code="30"), '{"A": {"name": "tea"}}', []),
    ],
    ids=[
        "edition",
        "null-name",
        "empty-baseline",
        "bad-baseline",
        "blank-codes",
        "error-page",
    ],
)
def test_catalog_drift_requires_valid_page_and_baseline(
    spark, tables, body, baseline, changes
):
    tables.add(CATALOG_RESPONSES, {"body": body})
    tables.add(SCHEMA_BASELINE, {"baseline_value": baseline})
    assert values(feeds.catalog_drift(spark, tables.root), "change") == changes
