"""Decode the XML pages of the listing feed, which contain either listings or the item catalog.

Items and result fields may appear at any depth. ``from_xml`` only supports fixed paths, so it is
used only for pages that match the feed's standard layout. Others fall back to a full XML parser.
"""

from collections.abc import Callable
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    arrow_udf,
    coalesce,
    col,
    from_xml,
    lit,
    nullif,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from shelfgauge.functions.evaluation import bind, evaluate_once
from shelfgauge.functions.parsing import parse_integer

# The tags of a listing: product id and name; sale, discount and benefit price; date.
LISTING_TAGS = ("pi", "pn", "sp", "dp", "bp", "sd")

# The feed's result codes. Successful responses often omit the code.
SUCCESS_CODES = ("", "00")
NO_DATA_CODE = "21"

FAILED_STATUSES = ("MALFORMED", "ERROR")

_PAGE = pa.struct(
    {
        "resultCode": pa.string(),
        "resultMsg": pa.string(),
        "totalCount": pa.string(),
        "items": pa.list_(pa.map_(pa.string(), pa.string())),
    }
)
_STANDARD_ENVELOPE_SCHEMA = """
    header struct<resultCode: string, resultMsg: string>,
    body struct<totalCount: string, items: struct<item: array<map<string, string>>>>,
    _unreadable string
"""
_XML_OPTIONS = {
    "ignoreSurroundingSpaces": "false",
    "columnNameOfCorruptRecord": "_unreadable",
}

_WHITESPACE_PATTERN = r"[\x20\t\r\n]*+"
_TEXT_PATTERN = r"(?: [^<]++ | <!\[CDATA\[ .*? \]\]> )*+"
_STANDARD_LAYOUT_PATTERN = rf"""(?sx)
    ^ (?: <\?xml\x20 [^>]*+ > )?+ {_WHITESPACE_PATTERN} <response> {_WHITESPACE_PATTERN}
    (?: <header> {_WHITESPACE_PATTERN}
        (?: <resultCode> {_TEXT_PATTERN} </resultCode> {_WHITESPACE_PATTERN} )?+
        (?: <resultMsg> {_TEXT_PATTERN} </resultMsg> {_WHITESPACE_PATTERN} )?+
    </header> {_WHITESPACE_PATTERN} )?+
    (?: <body> {_WHITESPACE_PATTERN}
        (?: <totalCount> {_TEXT_PATTERN} </totalCount> {_WHITESPACE_PATTERN} )?+
        (?: <items/> | <items> {_WHITESPACE_PATTERN}
            (?: <item> {_WHITESPACE_PATTERN}
                (?: < (?! item | result | total ) (\w++) (?: /> | > {_TEXT_PATTERN} </\1> ) {_WHITESPACE_PATTERN} )*+
            </item> {_WHITESPACE_PATTERN} )*+
        </items> )?+ {_WHITESPACE_PATTERN}
    </body> {_WHITESPACE_PATTERN} )?+
    </response> {_WHITESPACE_PATTERN} \z
"""


def decode_listing_pages(pages: DataFrame) -> DataFrame:
    """Replace ``body`` with the parsed envelope fields, ``items`` and a ``status``.

    Each item is a map from its original child tag names to their untrimmed text. The status is OK
    if the page has any items, regardless of the result code. Otherwise it is MALFORMED, END
    (success), NO_DATA or ERROR.
    """
    return _decode_pages(pages, no_data_status="NO_DATA")


def decode_catalog_pages(pages: DataFrame) -> DataFrame:
    """Decode pages like ``decode_listing_pages``, but treat a no-data response as an ERROR."""
    return _decode_pages(pages, no_data_status="ERROR")


def _decode_pages(pages: DataFrame, no_data_status: str) -> DataFrame:
    body = col("body")
    standard_page = col("usual")
    page = col("page")
    result_code = col("result_code")
    total_count = nullif(page["totalCount"], lit(""))
    fields = {
        "result_code": coalesce(page["resultCode"], lit("")),
        "result_msg": coalesce(page["resultMsg"], lit("")),
        "total_count": parse_integer(coalesce(total_count, lit("0"))),
        "item_count": coalesce(array_size(page["items"]), lit(0)),
    }
    status = (
        when(page.isNull(), "MALFORMED")
        .when(col("item_count") > 0, "OK")
        .when(result_code.isin(*SUCCESS_CODES), "END")
        .when(result_code == NO_DATA_CODE, no_data_status)
        .otherwise("ERROR")
    )
    fallback_page = _build_fallback_parser()(
        when(standard_page.isNull(), body.cast("binary"))
    )
    return (
        pages.withColumn("usual", evaluate_once(_parse_standard_layout(body)))
        .withColumn("page", evaluate_once(coalesce(standard_page, fallback_page)))
        .withColumns(
            {name: when(page.isNotNull(), value) for name, value in fields.items()}
        )
        .withColumns({"status": status, "items": page["items"]})
        .drop("body", "usual", "page")
    )


def _parse_standard_layout(body: Column) -> Column:
    """Parse a page's fields and items, returning null for malformed XML or a nonstandard layout."""

    def flatten_envelope(envelope: Column) -> Column:
        page = struct(
            envelope["header"]["resultCode"].alias("resultCode"),
            envelope["header"]["resultMsg"].alias("resultMsg"),
            envelope["body"]["totalCount"].alias("totalCount"),
            envelope["body"]["items"]["item"].alias("items"),
        )
        return when(envelope.isNotNull() & envelope["_unreadable"].isNull(), page)

    parsed = bind(
        from_xml(body, _STANDARD_ENVELOPE_SCHEMA, _XML_OPTIONS), flatten_envelope
    )
    return when(body.rlike(_STANDARD_LAYOUT_PATTERN), parsed)


def _build_fallback_parser() -> Callable[[Column], Column]:
    """Build an Arrow UDF that parses a body into its fields and items, or null if it is malformed.

    The parser never resolves external entities, and rejects excessive entity expansion.
    The functions are nested so they are pickled by value and executors need not import this module.
    """

    def parse_page(body: bytes) -> dict | None:
        try:
            root = ElementTree.fromstring(body.decode())
        except (ElementTree.ParseError, ValueError):
            return None
        for element in root.iter():
            element.tag = element.tag.rpartition("}")[2]
        fields = ("resultCode", "resultMsg", "totalCount")
        page = {
            tag: next((node.text for node in root.iter(tag)), None) for tag in fields
        }
        items = [
            {child.tag: child.text or "" for child in item}
            for item in root.iter("item")
        ]
        return {**page, "items": [list(item.items()) for item in items]}

    def parse_nonstandard_pages(bodies: pa.Array) -> pa.Array:
        return pa.array(
            [parse_page(body) if body else None for body in bodies.to_pylist()], _PAGE
        )

    return arrow_udf(parse_nonstandard_pages, from_arrow_type(_PAGE))
