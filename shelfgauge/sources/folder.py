"""A read-only folder of tables, each a Parquet file or directory called ``NAME.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from shelfgauge.sources.tables import Table


class Folder:
    """Batch and streaming reader for landed pages or an export of the stored tables."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/")

    def path_of(self, table: Table) -> str:
        return f"{self.root}/{table.name}.parquet"

    def read(self, table: Table) -> DataFrame:
        return table.scan(self.spark, self.path_of(table))

    def stream(self, table: Table, files_per_batch: int | None = None) -> DataFrame:
        """Read the table as a streaming file source."""
        reader = self.spark.readStream.schema(table.schema)
        # Files moved into place keep their old modification times and must not be skipped.
        reader = reader.option("maxFileAge", "36500d")
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # A file source needs a directory or a glob. Use a glob so that a single file also matches.
        return reader.parquet(f"{self.root}/{{{table.name}.parquet}}")
