"""Set up the executors' Python workers and limit their memory use."""

import io
import uuid
import zipfile
from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

import shelfgauge
from shelfgauge.functions.evaluation import evaluate_once
from shelfgauge.sources.files import Location
from shelfgauge.sources.scratch import new_scratch_folder

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2 * 1024 * 1024
_SLICE_BYTES = 512 * 1024

_prepared_contexts: WeakSet[SparkContext] = WeakSet()


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the executors and cap the Arrow batch size unless already configured."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)
    package = Path(shelfgauge.__file__).parent
    # A package imported from an archive was shipped with --py-files, so executors already have it.
    if spark.sparkContext in _prepared_contexts or not package.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package.rglob("*.py"):
            archive.writestr(
                module.relative_to(package.parent).as_posix(), module.read_bytes()
            )
    scratch_dir = Location(spark, new_scratch_folder(spark, "code", outlive_block=True))
    target = scratch_dir.child(f"shelfgauge-{uuid.uuid4().hex}.zip")
    target.write_bytes(buffer.getvalue())
    spark.sparkContext.addPyFile(target.absolute())
    _prepared_contexts.add(spark.sparkContext)


def with_fields(df: DataFrame, udf_result: Column, *field_names: str) -> DataFrame:
    """Add fields of a Python UDF's struct result as columns, evaluating the UDF only once.

    A filter on one of them would otherwise re-evaluate the UDF in a second worker per task.
    """
    with_struct = df.withColumn(field_names[0], evaluate_once(udf_result))
    return with_struct.withColumns(
        {name: col(field_names[0])[name] for name in field_names}
    )


def text_slices(texts: pa.Array, target_bytes: int = _SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive row slices of about ``target_bytes`` each, never splitting a text."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    boundaries = (
        np.flatnonzero(np.diff((np.cumsum(lengths) - lengths) // target_bytes)) + 1
    )
    for start, stop in pairwise([0, *boundaries.tolist(), len(texts)]):
        yield slice(start, stop)
