"""Compare results ignoring row order. Floats use a tolerance; other values must match exactly."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq


def collect_as_dicts(df):
    return [row.asDict() for row in df.collect()]


def values(df, *columns):
    """Collect sorted values for a single column, or sorted tuples for multiple columns."""
    rows = sorted((tuple(row) for row in df.select(*columns).collect()), key=_sort_key)
    return [row[0] for row in rows] if len(columns) == 1 else rows


def assert_rows_equal(df, expected):
    """Assert that ``df`` matches ``expected``, ignoring row order.

    ``expected`` is a list of dicts, each containing at least the DataFrame's columns.
    """
    expected_rows = sorted(
        (tuple(row[c] for c in df.columns) for row in expected), key=_sort_key
    )
    actual_rows = sorted(map(tuple, df.collect()), key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{df.columns}\n got {actual_row}\nwant {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, want {len(expected_rows)}"


def connect_duckdb(dataset_path):
    """Open a DuckDB connection with a view for each Parquet table in ``dataset_path``."""
    connection = duckdb.connect()
    for path in Path(dataset_path).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(path.stem)
    return connection


def append_rows_to_view(connection, view, rows):
    """Replace the view with the union of its existing rows and ``rows``."""
    existing_table = connection.table(view).to_arrow_table()
    combined_table = pa.concat_tables(
        [existing_table, pa.Table.from_pylist(rows, existing_table.schema)]
    )
    connection.from_arrow(combined_table).create_view(view)


def fetch_sql_rows(connection, statement):
    result = connection.sql(statement)
    return [dict(zip(result.columns, row, strict=True)) for row in result.fetchall()]


def _sort_key(row):
    return [
        (value is None, round(value, 6) if isinstance(value, float) else value)
        for value in row
    ]


def _values_match(actual, expected):
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def collect_rows_by_file(df):
    """Return the rows of each input file of ``df``, preserving write order within each file."""
    paths = (path.removeprefix("file://") for path in df.inputFiles())
    return [pq.ParquetFile(path).read().to_pylist() for path in paths]
