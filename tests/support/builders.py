"""Build small tables and API response pages for tests. All data is synthetic."""

import itertools
import json
import re
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq

from shelfgauge.settings import CPI_SERIES
from shelfgauge.sources import tables
from shelfgauge.sources.folder import Folder
from shelfgauge.sources.json_pages import ROW_FIELDS

DAY = date(2026, 3, 1)
COLLECTED_AT = datetime(2026, 3, 16, 9)
NOW = datetime(2026, 3, 23, 12)
LATER = datetime(2026, 3, 24, 12)

ACTIVE = "2024년 이후"
RETIRED = "2024년 이전"

INPUT_TABLES = (
    *tables.HISTORY_TABLES,
    tables.LISTING_RESPONSES,
    tables.CATALOG_RESPONSES,
    tables.INDEX_RESPONSES,
    tables.INDEX_TREE,
    tables.RUN_EVENTS,
)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

# Default values for non-nullable columns that a test does not set.
_DEFAULTS = {
    "api_call_id": "run",
    "collected_at": COLLECTED_AT,
    "item_code": "A",
    "price_date": DAY,
    "start_date": DAY,
    "end_date": DAY,
    "page_no": 1,
    "page_size": 1000,
    "stat_code": CPI_SERIES,
    "item_code1": "A",
    "time_period": "202603",
    "source": "KOSTAT",
    "endpoint": "prices",
    "started_at": COLLECTED_AT,
    "status": "RUNNING",
    "event_at": COLLECTED_AT,
    "check_name": "check",
    "checked_at": COLLECTED_AT,
    "flagged_at": COLLECTED_AT,
    "resolved": False,
    "check_type": "item_catalog",
    "drift_detected": False,
}


class TableFolder(Folder):
    """A directory of test tables that supports appending rows one Parquet file at a time."""

    def __init__(self, spark, root):
        super().__init__(spark, root)
        self._numbers = itertools.count(1)
        for table in INPUT_TABLES:
            Path(self.path_of(table)).mkdir(parents=True)
            self.add(table)

    def add(self, table, *rows):
        """Append rows as a new Parquet file, auto-incrementing any IDs not provided.

        Return the full table, or ``None`` if no rows were given.
        """
        schema = pa.schema(
            [
                (name, _to_arrow_type(spark_type))
                for name, spark_type in table.columns.items()
            ]
        )
        arrow_table = pa.Table.from_pylist(
            [self._fill(schema, row) for row in rows], schema
        )
        pq.write_table(
            arrow_table, f"{self.path_of(table)}/{next(self._numbers):06d}.parquet"
        )
        return self.read(table) if rows else None

    def spoil_bodies(self, table):
        """Give ``body`` an incompatible type in all existing files so that reading it fails."""
        for file in Path(self.path_of(table)).iterdir():
            arrow_table = pq.read_table(file).drop_columns("body")
            invalid_bodies = pa.array([0.5] * len(arrow_table), pa.float64())
            pq.write_table(arrow_table.append_column("body", invalid_bodies), file)

    def _fill(self, schema, row):
        first_field = schema.field(0)
        generated_id = (
            {first_field.name: next(self._numbers)}
            if first_field.type == pa.int64()
            else {}
        )
        row = {**_DEFAULTS, **generated_id, **row}
        for field in schema:
            if pa.types.is_decimal(field.type) and row.get(field.name) is not None:
                row[field.name] = Decimal(str(row[field.name]))
        return row


def _to_arrow_type(spark_type):
    if match := re.fullmatch(r"decimal\((\d+),(\d+)\)", spark_type):
        return pa.decimal128(int(match[1]), int(match[2]))
    return _ARROW_TYPES[spark_type]


def listings(prices, **columns):
    """Build one raw listing row per sale price."""
    return [{"sale_price": price, **columns} for price in prices]


def make_xml_page(*items, code=None, message="", total=None):
    """Build a listing or catalog response. Each item is a dict of tags or a raw XML string."""

    def serialize_item(item):
        if isinstance(item, str):
            return item
        tags = "".join(
            f"<{tag}>{escape(str(text))}</{tag}>" for tag, text in item.items()
        )
        return f"<item>{tags}</item>"

    result = f"<resultCode>{code}</resultCode><resultMsg>{message}</resultMsg>"
    header = "" if code is None else f"<header>{result}</header>"
    count = f"<totalCount>{len(items) if total is None else total}</totalCount>"
    body = f"<body>{count}<items>{''.join(map(serialize_item, items))}</items></body>"
    return f'<?xml version="1.0" encoding="UTF-8"?><response>{header}{body}</response>'


def make_feed_listing(price, day=DAY, **tags):
    """Build a listing in the source feed's format."""
    return {"pi": "p", "pn": "보리차", "sp": price, "sd": day, **tags}


def make_catalog_page(**names_by_code):
    """Build a catalog response with the given item codes marked as active."""
    return make_xml_page(
        *(
            {"ic": code, "in": name, "ed": ACTIVE}
            for code, name in names_by_code.items()
        )
    )


def make_index_row(value, item="A", period="202603", **fields):
    """Build an index row in the source feed's format, with all expected keys."""
    base_fields = {
        "STAT_CODE": CPI_SERIES,
        "ITEM_CODE1": item,
        "TIME": period,
        "DATA_VALUE": value,
    }
    return {**dict.fromkeys(ROW_FIELDS), **base_fields, **fields}


def make_json_page(*rows):
    return json.dumps({"StatisticSearch": {"list_total_count": len(rows), "row": rows}})


def make_json_error(code):
    return json.dumps({"RESULT": {"CODE": code, "MESSAGE": "not now"}})
