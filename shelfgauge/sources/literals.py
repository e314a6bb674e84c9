"""Build small DataFrames from literal values on the driver."""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct


def create_literal_df(
    spark: SparkSession, columns: Mapping[str, str], rows: Sequence[Mapping[str, Any]]
) -> DataFrame:
    """Create a DataFrame of one or more rows with the given column types. Missing values are null.

    The rows are embedded in the query plan, so no Python worker is started, unlike with
    ``createDataFrame``.
    """
    structs = (
        struct(
            *(
                lit(row.get(name)).cast(dtype).alias(name)
                for name, dtype in columns.items()
            )
        )
        for row in rows
    )
    return spark.range(1, numPartitions=1).select(inline(array(*structs)))
