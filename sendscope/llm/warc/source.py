"""The ``warc`` data source. Paths may be on any filesystem supported by PyArrow.

The reader accepts a file or a directory, with these options:

- ``fields``: comma-separated extra WARC fields to expose as columns that support filter pushdown;
- ``payloads``: ``false`` skips decoding content blocks and leaves their columns null;
- ``partitionBytes``: target input size per task; files are never split (default 32 MiB).

The writer appends files to a directory. It accepts the reader's schema, with these options:

- ``compression``: ``gzip`` (per record) or ``none``;
- ``fileBytes``: the size at which a task rolls over to a new file (default 1 GB).
"""

import io
import operator
import os
import posixpath
import re
import uuid
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from itertools import chain

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import datasource as ds
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sendscope.llm.arrays import sizes_to_offsets, chunk_slices
from sendscope.llm.warc.records import encode_record, scan_records

# Standard WARC fields exposed as top-level columns.
FIELD_COLUMNS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "content_type": "Content-Type",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
}
_REQUIRED_COLUMNS = ("record_type", "record_id", "date")
_OTHER_COLUMNS = (
    "content_length long, path string, fields map<string, string>, http_headers binary,"
    " payload binary"
)
_COMPARISONS = {
    ds.EqualTo: operator.eq,
    ds.GreaterThan: operator.gt,
    ds.GreaterThanOrEqual: operator.ge,
    ds.LessThan: operator.lt,
    ds.LessThanOrEqual: operator.le,
    ds.StringStartsWith: str.startswith,
    ds.StringEndsWith: str.endswith,
    ds.StringContains: operator.contains,
}
_HTTP_HEADERS_END = re.compile(rb"\r?\n\r?\n|\Z")
_BATCH_BYTES = 2**22
_BYTES_PER_ROW = 1024
_GZIP_LEVEL = 3


def read_warc(spark: SparkSession, path: str, **options: object) -> DataFrame:
    """Read one row per WARC record, applying filters on header columns before decoding blocks.

    An HTTP block is split into ``http_headers`` and the raw ``payload``; any other block is treated
    entirely as payload. Spark keeps one set of pushed filters per loaded table, so call this
    separately for each query branch that applies different filters.
    """
    _register(spark)
    records = spark.read.format("warc").options(**options).load(path)
    # This always-true predicate forces a new pushdown, so an earlier query's filters aren't reused.
    return records.where(records["content_length"] >= 0)


def write_warc(records: DataFrame, folder: str, **options: object) -> None:
    """Append records to ``folder``. Files become visible only after every task has succeeded."""
    _register(records.sparkSession)
    records.write.format("warc").options(**options).mode("append").save(folder)


def _register(spark: SparkSession) -> None:
    # Spark resolves Python data sources only through the calling thread's active session.
    spark._jvm.org.apache.spark.sql.SparkSession.setActiveSession(spark._jsparkSession)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)


class WarcDataSource(ds.DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def _field_columns(self) -> dict[str, str]:
        extra_fields = self.options.get("fields", "").replace(",", " ").split()
        return FIELD_COLUMNS | {
            re.sub(r"\W", "_", name.lower()): name for name in extra_fields
        }

    def schema(self) -> str:
        return ", ".join(
            [*(f"`{name}` string" for name in self._field_columns()), _OTHER_COLUMNS]
        )

    def reader(self, schema: StructType) -> "WarcReader":
        return WarcReader(
            self.options["path"],
            to_arrow_schema(schema),
            {column: name.lower() for column, name in self._field_columns().items()},
            self.options.get("payloads", "true").lower() != "false",
            int(self.options.get("partitionBytes", 2**25)),
        )

    def writer(self, schema: StructType, overwrite: bool) -> "WarcWriter":
        if overwrite:
            raise ValueError(
                "archives are only appended to; write to a new folder instead"
            )
        level = {"gzip": _GZIP_LEVEL, "none": None}[
            self.options.get("compression", "gzip")
        ]
        return WarcWriter(
            self.options["path"], level, int(self.options.get("fileBytes", 10**9))
        )


@dataclass
class WarcReader(ds.DataSourceReader):
    path: str
    schema: pa.Schema
    field_columns: dict[str, str]
    payloads: bool
    partition_bytes: int
    filters: tuple[ds.Filter, ...] = ()

    def pushFilters(self, filters: list[ds.Filter]) -> Iterable[ds.Filter]:
        self.filters = tuple(filter(self._can_decide, filters))
        return [predicate for predicate in filters if not self._can_decide(predicate)]

    def _can_decide(self, predicate: ds.Filter) -> bool:
        if isinstance(predicate, ds.Not):
            return self._can_decide(predicate.child)
        supported_types = (
            *_COMPARISONS,
            ds.In,
            ds.IsNull,
            ds.IsNotNull,
            ds.EqualNullSafe,
        )
        columns = [(name,) for name in (*self.field_columns, "content_length", "path")]
        return isinstance(predicate, supported_types) and predicate.attribute in columns

    def partitions(self) -> list[ds.InputPartition]:
        """Pack whole files into partitions by size, skipping names starting with ``.`` or ``_``."""
        filesystem, root = _resolve_filesystem(self.path)
        files = [filesystem.get_file_info(root)]
        if not files[0].is_file:
            listing = filesystem.get_file_info(fs.FileSelector(root, recursive=True))
            visible = (
                file
                for file in listing
                if not re.search("/[._]", file.path[len(root) :])
            )
            files = sorted(
                (file for file in visible if file.is_file), key=lambda file: file.path
            )
        file_slices = chunk_slices(
            sizes_to_offsets(file.size for file in files), self.partition_bytes
        )
        path_groups = [
            [file.path for file in files[file_slice]] for file_slice in file_slices
        ]
        return [ds.InputPartition(paths) for paths in path_groups or [[]]]

    def read(self, partition: ds.InputPartition) -> Iterator[pa.RecordBatch]:
        rows, batch_bytes = [], 0
        for row in chain.from_iterable(map(self._rows, partition.value)):
            rows.append(row)
            batch_bytes += _BYTES_PER_ROW + len(row.get("payload", b""))
            if batch_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, self.schema)
                rows, batch_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, self.schema)

    def _rows(self, path: str) -> Iterator[dict]:
        with io.BufferedReader(
            _resolve_filesystem(self.path)[0].open_input_file(path), 2**20
        ) as file:
            try:
                for fields, read_block in scan_records(file):
                    row = {
                        column: fields.get(name)
                        for column, name in self.field_columns.items()
                    }
                    row |= {
                        "content_length": int(fields["content-length"]),
                        "path": path,
                    }
                    if all(
                        _evaluate_filter(predicate, row) for predicate in self.filters
                    ):
                        block = (
                            _split_http_block(read_block(), row["content_type"])
                            if self.payloads
                            else {}
                        )
                        yield row | {"fields": fields} | block
            except Exception as error:
                error.add_note(f"while reading {path}")
                raise


@dataclass
class _WarcCommitMessage(ds.WriterCommitMessage):
    names: list[str]


@dataclass
class WarcWriter(ds.DataSourceArrowWriter):
    """Write hidden staging files, then commit only those from task attempts that Spark accepts."""

    path: str
    level: int | None
    file_bytes: int

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _WarcCommitMessage:
        filesystem, folder = _resolve_filesystem(self.path)
        filesystem.create_dir(folder)
        chunks = (
            batch[i : i + 256] for batch in iterator for i in range(0, len(batch), 256)
        )
        records = (self._encode(row) for chunk in chunks for row in chunk.to_pylist())
        filenames = []
        for first_record in records:
            filenames.append(
                uuid.uuid4().hex + (".warc" if self.level is None else ".warc.gz")
            )
            staging_path = posixpath.join(folder, f"_{filenames[-1]}")
            with filesystem.open_output_stream(
                staging_path, compression=None, buffer_size=2**20
            ) as file:
                bytes_written = file.write(first_record)
                while bytes_written < self.file_bytes and (
                    record := next(records, None)
                ):
                    bytes_written += file.write(record)
        return _WarcCommitMessage(filenames)

    def _encode(self, row: dict) -> bytes:
        if missing := [column for column in _REQUIRED_COLUMNS if not row.get(column)]:
            raise ValueError(f"a WARC record lacks {missing}")
        reserved = {"content-length", *map(str.lower, FIELD_COLUMNS.values())}
        fields = {name: row.get(column) for column, name in FIELD_COLUMNS.items()}
        fields.update(
            field
            for field in row.get("fields") or ()
            if field[0].lower() not in reserved
        )
        non_null_fields = {
            name: value for name, value in fields.items() if value is not None
        }
        block = (row.get("http_headers") or b"") + (row.get("payload") or b"")
        return encode_record(non_null_fields, block, self.level)

    def commit(self, messages: list[_WarcCommitMessage | None]) -> None:
        filesystem, folder = _resolve_filesystem(self.path)
        filesystem.create_dir(folder)

        def commit_file(name: str) -> None:
            filesystem.move(
                posixpath.join(folder, f"_{name}"), posixpath.join(folder, name)
            )

        with ThreadPoolExecutor() as pool:
            list(
                pool.map(
                    commit_file, (name for msg in messages if msg for name in msg.names)
                )
            )


def _evaluate_filter(predicate: ds.Filter, row: dict) -> bool | None:
    """Evaluate a filter using SQL three-valued logic, where None means unknown."""
    if isinstance(predicate, ds.Not):
        child_result = _evaluate_filter(predicate.child, row)
        return None if child_result is None else not child_result
    value = row[predicate.attribute[0]]
    if isinstance(predicate, ds.IsNull | ds.IsNotNull):
        return (value is None) == isinstance(predicate, ds.IsNull)
    if isinstance(predicate, ds.EqualNullSafe):
        return value == predicate.value
    if value is None or predicate.value is None:
        return None
    if isinstance(predicate, ds.In):
        return value in predicate.value or (None if None in predicate.value else False)
    return _COMPARISONS[type(predicate)](value, predicate.value)


def _split_http_block(block: bytes, content_type: str | None) -> dict[str, bytes]:
    if not (content_type or "").lower().startswith("application/http"):
        return {"payload": block}
    headers_end = _HTTP_HEADERS_END.search(block).end()
    return {"http_headers": block[:headers_end], "payload": block[headers_end:]}


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style path to a PyArrow filesystem and the path within it."""
    if path.startswith("file:") or "://" not in path:
        return fs.LocalFileSystem(), os.path.abspath(re.sub("^file:(//)?", "", path))
    return fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", path).rstrip("/"))
