"""Select landed pages by metadata, then read only the bodies of the selected pages."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from shelfgauge.operators.joins import lookup_join
from shelfgauge.sources.scratch import materialize

_FILE_PATH_COLUMN = "_metadata.file_path"


def build_page_manifest(pages: DataFrame) -> DataFrame:
    """Drop ``body`` and add each page's source ``file`` path, or null if it is unavailable."""
    file_path = (
        col(_FILE_PATH_COLUMN)
        if _has_file_metadata(pages)
        else lit(None).cast("string")
    )
    return pages.withColumn("file", file_path).drop("body")


def read_page_bodies(manifest: DataFrame, pages: DataFrame) -> DataFrame:
    """Join page bodies to the selected ``manifest`` rows, deduplicated by ``page_id``.

    When file metadata is available, files without a selected page are pruned from the scan.
    """
    manifest = materialize(manifest.dropDuplicates(["page_id"]))
    if _has_file_metadata(pages):
        # Safe to collect: the driver already holds the full list of landed files.
        file_paths = [row.file for row in manifest.select("file").distinct().collect()]
        pages = pages.filter(col(_FILE_PATH_COLUMN).isin(file_paths))
    matched_pages = lookup_join(
        pages.select("page_id", "body"), manifest.drop("file"), ["page_id"]
    )
    return matched_pages.dropDuplicates(["page_id"])


def _has_file_metadata(pages: DataFrame) -> bool:
    """Return True for a file scan, and False for a union or a streaming micro-batch."""
    return not pages._jdf.queryExecution().analyzed().metadataOutput().isEmpty()
