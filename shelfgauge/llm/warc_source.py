"""The ``warc`` data source: read and write web archives on any Arrow-supported file system."""

import io
import operator
import posixpath
import re
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import chain, pairwise
from typing import Any, NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, datasource
from pyspark.sql.functions import array, inline, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfgauge.llm import warc_format
from shelfgauge.llm.workers import prepare_workers

# Header fields exposed as top-level columns. Filters on these are pushed down.
HEADER_COLUMNS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To",
    "payload_digest": "WARC-Payload-Digest",
    "content_type": "Content-Type",
}
HEADER_SCHEMA = ", ".join(
    [
        *(f"{column} string" for column in HEADER_COLUMNS),
        "content_length long, headers map<string, string>, file string",
    ]
)
RECORD_SCHEMA = f"{HEADER_SCHEMA}, http_headers string, payload binary"

_MEGABYTE = 1024 * 1024
_BATCH_BYTES = 8 * _MEGABYTE
_ROW_BYTES = 1024
_ARCHIVE_NAME_PATTERN = re.compile(r"[^._].*\.warc(\.gz)?")
_HTTP_HEADERS_END_PATTERN = re.compile(rb"\r?\n\r?\n")
_FILTER_OPERATORS: dict[type, Callable[[Any, Any], bool]] = {
    datasource.EqualTo: operator.eq,
    datasource.GreaterThan: operator.gt,
    datasource.GreaterThanOrEqual: operator.ge,
    datasource.LessThan: operator.lt,
    datasource.LessThanOrEqual: operator.le,
    datasource.In: lambda value, values: value in values
    or (None if None in values else False),
    datasource.StringStartsWith: str.startswith,
    datasource.StringEndsWith: str.endswith,
    datasource.StringContains: operator.contains,
}
_NULL_FILTERS = (datasource.IsNull, datasource.IsNotNull)


def read_warc(
    spark: SparkSession,
    path: str,
    where: Column | None = None,
    payloads: bool = True,
    **options: int,
) -> DataFrame:
    """Read records from an archive, or from all ``.warc`` and ``.warc.gz`` files under a directory.

    ``headers`` holds the fields without a dedicated column, keyed by lowercase name. The block of
    an HTTP record is split into ``http_headers`` and ``payload``, as transferred; any other block
    goes entirely into ``payload``. Predicates in ``where`` on header columns are pushed down and
    evaluated before the block is decoded. If ``payloads`` is false, no blocks are decoded.

    Missing fields are null, a directory without archives yields no rows, and a corrupt archive
    raises an error. The ``partition_bytes`` option sets the target input size per task.
    """
    _register(spark)
    reader = spark.read.format("warc").schema(
        RECORD_SCHEMA if payloads else HEADER_SCHEMA
    )
    records = reader.options(**options).load(path)
    # Spark keeps one set of pushed filters per loaded Python source, so one query's filters would
    # leak into the next query on the same DataFrame. The generator blocks any further pushdown.
    filtered = records if where is None else records.where(where)
    return filtered.select(inline(array(struct("*"))))


def write_warc(records: DataFrame, path: str, **options: int) -> None:
    """Append rows with any of the ``read_warc`` columns to a directory as ``.warc.gz`` files.

    Null fields are omitted and null payloads are written as empty. Files stay hidden until every
    task has succeeded, so task retries create no duplicates. Each file gets a sidecar file of
    split offsets. The options are ``file_bytes``, ``split_bytes`` and the gzip ``level``.
    """
    _register(records.sparkSession)
    writable_columns = (*HEADER_COLUMNS, "headers", "http_headers", "payload")
    records = records.select(
        *(column for column in writable_columns if column in records.columns)
    )
    records.write.format("warc").options(**options).mode("append").save(path)


class WarcDataSource(datasource.DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return RECORD_SCHEMA

    def reader(self, schema: StructType) -> "WarcReader":
        return WarcReader(self.options, to_arrow_schema(schema))

    def writer(self, schema: StructType, overwrite: bool) -> "WarcWriter":
        if overwrite:
            raise ValueError(
                "archives are never overwritten: append, or choose a new folder"
            )
        return WarcWriter(self.options)


class _WarcPartition(NamedTuple):
    file: str
    start: int
    stop: int


class WarcReader(datasource.DataSourceReader):
    def __init__(self, options: Mapping[str, str], schema: pa.Schema) -> None:
        self._path = options["path"]
        self._partition_bytes = int(options.get("partition_bytes", 32 * _MEGABYTE))
        self._schema = schema
        self._filters: list[datasource.Filter] = []

    def pushFilters(
        self, filters: list[datasource.Filter]
    ) -> Iterable[datasource.Filter]:
        self._filters = [
            condition for condition in filters if _is_header_filter(condition)
        ]
        return [condition for condition in filters if not _is_header_filter(condition)]

    def partitions(self) -> list[datasource.InputPartition]:
        """Plan partitions by splitting large archives at listed offsets and grouping small ones."""
        tasks: list[list[_WarcPartition]] = [[]]
        size = 0
        for split in self._ranges():
            if size >= self._partition_bytes:
                tasks.append([])
                size = 0
            size += split.stop - split.start
            if tasks[-1] and tasks[-1][-1].file == split.file:
                split = split._replace(start=tasks[-1].pop().start)
            tasks[-1].append(split)
        return [datasource.InputPartition(task) for task in tasks]

    def read(self, partition: datasource.InputPartition) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for row in chain.from_iterable(map(self._records, partition.value)):
            rows.append(row)
            size += _ROW_BYTES + len(row.get("payload", b""))
            if size >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, self._schema)
                rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, self._schema)

    def _ranges(self) -> Iterator[_WarcPartition]:
        filesystem, root = _resolve(self._path)
        files = [filesystem.get_file_info(root)]
        if not files[0].is_file:
            infos = filesystem.get_file_info(fs.FileSelector(root, recursive=True))
            files = [
                f
                for f in infos
                if f.is_file and _ARCHIVE_NAME_PATTERN.fullmatch(f.base_name)
            ]
        for file in sorted(files, key=lambda info: info.path):
            offsets = []
            splits_path = _splits_path(file.path)
            if (
                file.size > self._partition_bytes
                and filesystem.get_file_info(splits_path).is_file
            ):
                with filesystem.open_input_stream(splits_path) as stream:
                    offsets = [int(offset) for offset in stream.read().split()]
            for start, stop in pairwise([0, *offsets, file.size]):
                yield _WarcPartition(file.path, start, stop)

    def _records(self, split: _WarcPartition) -> Iterator[dict[str, Any]]:
        filesystem, _ = _resolve(self._path)
        needs_block = not {"payload", "http_headers"}.isdisjoint(self._schema.names)
        with io.BufferedReader(
            filesystem.open_input_file(split.file), _MEGABYTE
        ) as file:
            reader = warc_format.RecordReader(file, split.start, split.stop)
            try:
                while (fields := reader.next_header()) is not None:
                    row = _header_row(fields, split.file)
                    is_match = all(
                        _evaluate_filter(condition, row) for condition in self._filters
                    )
                    if is_match and needs_block:
                        row |= _split_block(reader.read_block(), row["content_type"])
                    else:
                        reader.skip_block()
                    if is_match:
                        yield row
            except warc_format.CorruptArchiveError as error:
                raise warc_format.CorruptArchiveError(
                    f"{split.file}: {error}"
                ) from error


@dataclass
class _WarcCommitMessage(datasource.WriterCommitMessage):
    files: list[str]


class WarcWriter(datasource.DataSourceArrowWriter):
    def __init__(self, options: Mapping[str, str]) -> None:
        self._path = options["path"]
        self._file_bytes = int(options.get("file_bytes", 1024 * _MEGABYTE))
        self._split_bytes = int(options.get("split_bytes", 4 * _MEGABYTE))
        self._level = int(options.get("level", 3))

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _WarcCommitMessage:
        filesystem, directory = _resolve(self._path)
        filesystem.create_dir(directory)
        rows = chain.from_iterable(batch.to_pylist() for batch in iterator)
        members = (
            warc_format.gzip_member(_serialize_row(row), self._level) for row in rows
        )
        files = []
        while first_member := next(members, None):
            files.append(f"{directory}/records-{uuid.uuid4().hex}.warc.gz")
            self._write_file(filesystem, files[-1], chain([first_member], members))
        return _WarcCommitMessage(files)

    def commit(self, messages: list[_WarcCommitMessage]) -> None:
        filesystem, _ = _resolve(self._path)
        for file in chain.from_iterable(message.files for message in messages):
            filesystem.move(_in_progress_path(file), file)

    def _write_file(
        self, filesystem: fs.FileSystem, file: str, members: Iterator[bytes]
    ) -> None:
        """Write gzip members until the file reaches its target size, then write split offsets."""
        offsets, size = [0], 0
        with filesystem.open_output_stream(
            _in_progress_path(file), None, _MEGABYTE
        ) as stream:
            while size < self._file_bytes and (member := next(members, None)):
                if size - offsets[-1] >= self._split_bytes:
                    offsets.append(size)
                size += stream.write(member)
        with filesystem.open_output_stream(_splits_path(file)) as stream:
            stream.write("".join(f"{offset}\n" for offset in offsets[1:]).encode())


def _register(spark: SparkSession) -> None:
    prepare_workers(spark)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)


def _resolve(path: str) -> tuple[fs.FileSystem, str]:
    """Return the file system and path. Accepts Hadoop-style ``s3a://`` and unencoded ``file:/``."""
    if "://" in path and not path.startswith("file:"):
        return fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", path))
    return fs.LocalFileSystem(), posixpath.abspath(re.sub("^file:/*", "/", path))


def _in_progress_path(file: str) -> str:
    directory, name = posixpath.split(file)
    return f"{directory}/.{name}.open"


def _splits_path(file: str) -> str:
    return f"{file}.splits"


def _header_row(fields: dict[str, str], file: str) -> dict[str, Any]:
    row = {
        column: fields.pop(name.lower(), None)
        for column, name in HEADER_COLUMNS.items()
    }
    length = int(fields.pop("content-length"))
    return row | {
        "content_length": length,
        "headers": list(fields.items()),
        "file": file,
    }


def _split_block(block: bytes, content_type: str | None) -> dict[str, Any]:
    is_http = (content_type or "").lower().startswith("application/http")
    if is_http and (separator := _HTTP_HEADERS_END_PATTERN.search(block)):
        http_headers = block[: separator.start()].decode("latin-1")
        return {"http_headers": http_headers, "payload": block[separator.end() :]}
    return {"payload": block}


def _serialize_row(row: dict[str, Any]) -> bytes:
    fields = [(name, row.get(column)) for column, name in HEADER_COLUMNS.items()]
    fields += row.get("headers") or []
    block = row.get("payload") or b""
    if (http_headers := row.get("http_headers")) is not None:
        block = http_headers.encode("latin-1") + warc_format.BLANK_LINE + block
    return warc_format.serialize_record(
        (field for field in fields if field[1] is not None), block
    )


def _is_header_filter(condition: datasource.Filter) -> bool:
    if isinstance(condition, datasource.Not):
        return _is_header_filter(condition.child)
    is_supported = type(condition) in _FILTER_OPERATORS or isinstance(
        condition, _NULL_FILTERS
    )
    return is_supported and ".".join(condition.attribute) in (
        *HEADER_COLUMNS,
        "content_length",
    )


def _evaluate_filter(condition: datasource.Filter, row: dict[str, Any]) -> bool | None:
    """Evaluate a filter with SQL three-valued logic, returning None for unknown."""
    if isinstance(condition, datasource.Not):
        child_result = _evaluate_filter(condition.child, row)
        return None if child_result is None else not child_result
    value = row[condition.attribute[0]]
    if isinstance(condition, _NULL_FILTERS):
        return (value is None) == isinstance(condition, datasource.IsNull)
    return (
        None
        if value is None
        else _FILTER_OPERATORS[type(condition)](value, condition.value)
    )
