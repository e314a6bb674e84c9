"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names.

They are written as Parquet, so they outlive any executor, cut the lineage of iterative jobs, and
give later steps column pruning and true sizes. Each lies in a new folder of its own, and only
these folders are removed when the application ends.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from shelfgauge.sources.files import Location

_scoped_scratch_folders: ContextVar[list[Location] | None] = ContextVar(
    "made_in_block", default=None
)


def new_scratch_folder(
    spark: SparkSession, prefix: str, outlive_block: bool = False
) -> str:
    """Create an empty scratch folder and return its path.

    The folder is deleted when the enclosing ``short_lived_scratch`` block exits. If there is no
    such block or ``outlive_block`` is set, it is deleted when the application exits.
    """
    folder = Location(spark, f"{_get_shared_root(spark)}/{prefix}-{uuid.uuid4().hex}")
    folder.make_temporary_folder()
    if (
        not outlive_block
        and (scoped_folders := _scoped_scratch_folders.get()) is not None
    ):
        scoped_folders.append(folder)
    return folder.path


@contextmanager
def short_lived_scratch() -> Iterator[None]:
    """Delete the scratch folders created inside the block when it exits."""
    scoped_folders: list[Location] = []
    token = _scoped_scratch_folders.set(scoped_folders)
    try:
        yield
    finally:
        _scoped_scratch_folders.reset(token)
        for folder in scoped_folders:
            folder.remove_temporary_folder()


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly write ``df`` to scratch storage and return a DataFrame that reads it back."""
    spark = df.sparkSession
    folder = new_scratch_folder(spark, "rows")
    df.write.mode("append").parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def _get_shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return _get_local_root()


@cache
def _get_local_root() -> str:
    return f"file://{tempfile.mkdtemp(prefix='shelfgauge-')}"
