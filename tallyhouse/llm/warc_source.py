"""The ``warc`` Python data source, which reads and writes web archives on any file system that pyarrow supports."""

import io
import math
import operator
import re
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from http.client import responses
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import datasource as api
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.llm.warc_records import (
    Record,
    WarcFormatError,
    format_record,
    gzip_member,
    scan_records,
)

# Maps column names to WARC header fields.
HEADER_FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To",
    "profile": "WARC-Profile",
    "payload_digest": "WARC-Payload-Digest",
    "content_type": "Content-Type",
}
_HEADER_COLUMNS = {
    "file": "string",
    **dict.fromkeys(HEADER_FIELDS, "string"),
    "content_length": "long",
}
_HTTP_COLUMNS = {"http_status": "int", "http_content_type": "string"}
COLUMNS = {
    **_HEADER_COLUMNS,
    "headers": "map<string,string>",
    **_HTTP_COLUMNS,
    "payload": "binary",
}

_SUFFIXES = {"gzip": ".warc.gz", "none": ".warc"}
_FILE_BYTES = 128 * 2**20
_BUFFER_BYTES = 2**18
_BATCH_BYTES = 4 * 2**20
_BATCH_ROWS = 2048

_COMPARISONS = {
    api.EqualTo: operator.eq,
    api.GreaterThan: operator.gt,
    api.GreaterThanOrEqual: operator.ge,
    api.LessThan: operator.lt,
    api.LessThanOrEqual: operator.le,
    api.StringStartsWith: str.startswith,
    api.StringEndsWith: str.endswith,
    api.StringContains: operator.contains,
}
_PREDICATES = (*_COMPARISONS, api.In, api.EqualNullSafe, api.IsNull, api.IsNotNull)


def build_schema_ddl(columns: Iterable[str]) -> str:
    return ", ".join(f"{name} {COLUMNS[name]}" for name in columns)


def _resolve_path(path: str) -> tuple[fs.FileSystem, str]:
    """Return the file system and the path within it. As in Hadoop, URIs are treated literally, not percent-decoded."""
    if ":/" not in path:
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", path), safe=":/@"))


def _get_predicate_column(predicate: api.Filter) -> str | None:
    if isinstance(predicate, api.Not):
        return _get_predicate_column(predicate.child)
    return ".".join(predicate.attribute) if isinstance(predicate, _PREDICATES) else None


def _evaluate_predicate(
    predicate: api.Filter, row: Mapping[str, object]
) -> bool | None:
    """Evaluate the predicate using SQL three-valued logic, where None means unknown."""
    if isinstance(predicate, api.Not):
        return (
            None
            if (child_result := _evaluate_predicate(predicate.child, row)) is None
            else not child_result
        )
    value = row[predicate.attribute[0]]
    match predicate:
        case api.IsNull():
            return value is None
        case api.IsNotNull():
            return value is not None
        case api.EqualNullSafe():
            return value == predicate.value
        case _ if value is None or predicate.value is None:
            return None
        case api.In():
            return value in predicate.value or (
                None if None in predicate.value else False
            )
    return _COMPARISONS[type(predicate)](value, predicate.value)


class WarcReader(api.DataSourceReader):
    """Reads each record's header, then only as much of its block as the pushed filters and selected columns need."""

    def __init__(self, options: Mapping[str, str], schema: StructType):
        self._path, self._schema = options["path"], schema
        self._partition_bytes = int(options.get("partition_bytes", _FILE_BYTES))
        self._min_partitions = int(options.get("min_partitions", 1))
        self._on_header: list[api.Filter] = []
        self._on_http: list[api.Filter] = []

    def pushFilters(self, filters: list[api.Filter]) -> list[api.Filter]:
        self._on_header = [
            predicate
            for predicate in filters
            if _get_predicate_column(predicate) in _HEADER_COLUMNS
        ]
        self._on_http = [
            predicate
            for predicate in filters
            if _get_predicate_column(predicate) in _HTTP_COLUMNS
        ]
        return [
            predicate
            for predicate in filters
            if predicate not in [*self._on_header, *self._on_http]
        ]

    def _files(self) -> list[fs.FileInfo]:
        file_system, root = _resolve_path(self._path)
        if (root_info := file_system.get_file_info(root)).is_file:
            return [root_info]
        return [
            file
            for file in file_system.get_file_info(fs.FileSelector(root, recursive=True))
            if file.is_file
            and file.path.endswith(tuple(_SUFFIXES.values()))
            and not any(
                name.startswith(("_", "."))
                for name in file.path.removeprefix(root).split("/")
            )
        ]

    def partitions(self) -> list[api.InputPartition]:
        """Bin-pack whole files, largest first, into partitions of roughly equal size."""
        files = sorted(self._files(), key=lambda file: (-file.size, file.path))
        target_bytes = min(
            self._partition_bytes,
            math.ceil(sum(file.size for file in files) / self._min_partitions),
        )
        file_groups, group_bytes = [[]], 0
        for file in files:
            if file_groups[-1] and group_bytes + file.size > target_bytes:
                file_groups.append([])
                group_bytes = 0
            file_groups[-1].append(file.path)
            group_bytes += file.size
        return [api.InputPartition(paths) for paths in file_groups]

    def _row(self, path: str, record: Record) -> dict | None:
        row = {
            column: record.headers.get(field.lower())
            for column, field in HEADER_FIELDS.items()
        }
        row |= {
            "file": path,
            "content_length": record.length,
            "headers": record.headers,
        }
        if not all(
            _evaluate_predicate(predicate, row) for predicate in self._on_header
        ):
            return None
        if self._on_http or not {*_HTTP_COLUMNS, "payload"}.isdisjoint(
            self._schema.names
        ):
            status, http_headers = record.read_http_header()
            row |= {
                "http_status": status,
                "http_content_type": http_headers.get("content-type"),
            }
            if not all(
                _evaluate_predicate(predicate, row) for predicate in self._on_http
            ):
                return None
        return row | {
            "payload": record.read_rest() if "payload" in self._schema.names else b""
        }

    def _rows(self, paths: Sequence[str]) -> Iterator[dict]:
        file_system, _ = _resolve_path(self._path)
        for path in paths:
            with io.BufferedReader(
                file_system.open_input_file(path), _BUFFER_BYTES
            ) as file:
                try:
                    yield from filter(
                        None, (self._row(path, record) for record in scan_records(file))
                    )
                except WarcFormatError as error:
                    raise WarcFormatError(f"{path}: {error}") from error

    def read(self, partition: api.InputPartition) -> Iterator[pa.RecordBatch]:
        schema = to_arrow_schema(self._schema)
        rows = []
        batch_bytes = 0
        for row in self._rows(partition.value):
            rows.append(row)
            batch_bytes += len(row["payload"])
            if batch_bytes >= _BATCH_BYTES or len(rows) >= _BATCH_ROWS:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, batch_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)


@dataclass
class _WarcCommitMessage(api.WriterCommitMessage):
    names: list[str]


def _serialize_row(row: Mapping) -> bytes:
    headers = {field: row.get(column) for column, field in HEADER_FIELDS.items()}
    block = row.get("payload") or b""
    if (status := row.get("http_status")) is not None:
        headers["Content-Type"] = "application/http; msgtype=response"
        lines = [f"HTTP/1.1 {status} {responses.get(status, '')}"]
        if row.get("http_content_type"):
            lines.append(f"Content-Type: {' '.join(row['http_content_type'].split())}")
        block = "\r\n".join([*lines, "", ""]).encode() + block
    reserved_names = {
        "content-length",
        *(name.lower() for name, value in headers.items() if value is not None),
    }
    extra_headers = {
        name: value
        for name, value in row.get("headers") or ()
        if name.lower() not in reserved_names
    }
    return format_record(headers | extra_headers, block)


class WarcWriter(api.DataSourceArrowWriter):
    """Writes hidden temporary files and renames them on commit, so task retries do not produce duplicates."""

    def __init__(self, options: Mapping[str, str]):
        self._path = options["path"]
        self._compression = options.get("compression", "gzip")
        self._file_bytes = int(options.get("file_bytes", _FILE_BYTES))
        if self._compression not in _SUFFIXES:
            raise ValueError(
                f"Unknown compression {self._compression!r}; choose from {', '.join(_SUFFIXES)}."
            )

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _WarcCommitMessage:
        file_system, output_dir = _resolve_path(self._path)
        file_system.create_dir(output_dir)
        records = (
            _serialize_row(row) for batch in iterator for row in batch.to_pylist()
        )
        if self._compression == "gzip":
            records = map(gzip_member, records)
        attempt_id, file_names = uuid.uuid4().hex, []
        for first_record in records:
            file_names.append(
                f"{attempt_id}-{len(file_names):05d}{_SUFFIXES[self._compression]}"
            )
            with file_system.open_output_stream(
                f"{output_dir}/_{file_names[-1]}", None, _BUFFER_BYTES
            ) as file:
                bytes_written = 0
                for record in chain([first_record], records):
                    bytes_written += file.write(record)
                    if bytes_written >= self._file_bytes:
                        break
        return _WarcCommitMessage(file_names)

    def commit(self, messages: list[_WarcCommitMessage]) -> None:
        file_system, output_dir = _resolve_path(self._path)
        file_system.create_dir(output_dir)
        for name in chain.from_iterable(message.names for message in messages):
            file_system.move(f"{output_dir}/_{name}", f"{output_dir}/{name}")

    def abort(self, messages: list[_WarcCommitMessage | None]) -> None:
        file_system, output_dir = _resolve_path(self._path)
        for name in chain.from_iterable(
            message.names for message in messages if message
        ):
            file_system.delete_file(f"{output_dir}/_{name}")


class WarcDataSource(api.DataSource):
    """Data source with one row per WARC record. The schema is ``COLUMNS`` or any subset of it.

    Read options are ``partition_bytes`` and ``min_partitions``. Write options are ``compression`` (``gzip`` or
    ``none``) and ``file_bytes``. Writes are append-only.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return build_schema_ddl(COLUMNS)

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self.options, schema)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError(
                "Archives are never overwritten; append to the folder or choose a new one."
            )
        if missing := {"record_type", "record_id", "date"}.difference(schema.names):
            raise ValueError(f"Records need the columns {', '.join(sorted(missing))}.")
        return WarcWriter(self.options)
