"""Inspect the physical plans of DataFrames, including a job's intermediate writes."""

import re
from contextlib import contextmanager
from contextvars import ContextVar
from typing import NamedTuple
from unittest import mock

from pyspark.sql import DataFrameWriter

_written = ContextVar("written", default=None)


class Write(NamedTuple):
    plan: str
    files: list[str]


class Shuffle(NamedTuple):
    kind: str
    columns: set[str]


def get_physical_plan(df):
    """Return the output of ``df.explain("formatted")`` as a string."""
    jvm = df.sparkSession._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def find_shuffles(plan):
    """Return the partitioning type and input columns of every shuffle in a physical plan."""
    matches = re.findall(
        r"^\(\d+\) Exchange\nInput (.*)\nArguments: (\w+)", plan, re.MULTILINE
    )
    return [
        Shuffle(partitioning, set(re.findall(r"(\w+)#", columns)))
        for columns, partitioning in matches
    ]


def record_writes():
    """Return a Parquet writer patch that enables ``written_frames`` in any thread while active."""
    original_parquet = DataFrameWriter.parquet

    def record_and_write(writer, path):
        if (writes := _written.get()) is not None:
            writes.append(Write(get_physical_plan(writer._df), writer._df.inputFiles()))
        original_parquet(writer, path)

    return mock.patch.object(DataFrameWriter, "parquet", record_and_write)


@contextmanager
def written_frames():
    """Yield a list that collects a ``Write`` for every DataFrame written inside the block."""
    writes = []
    token = _written.set(writes)
    try:
        yield writes
    finally:
        _written.reset(token)
