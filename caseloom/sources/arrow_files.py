"""Executor-side reader that conforms a Parquet file with any schema to a target schema.

Arrow supports types that Spark rejects, such as nanosecond timestamps and times of day, and
uses random access to read only the required data instead of loading the whole file into memory.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs
import pyarrow.parquet as pq
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BATCH_ROWS = 10_000
_BUFFER_BYTES = 1024 * 1024


def is_reachable(uri: str) -> bool:
    """Return whether Arrow can locate the file with the available filesystems and credentials."""
    try:
        filesystem, path = _resolve_filesystem(uri)
        return filesystem.get_file_info(path).is_file
    except (pa.ArrowException, OSError):
        return False


def open_files(
    file_batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, pa.NativeFile]]:
    """Yield each `source_file` with a stream opened from `content` if present, else from `uri`."""
    for batch in file_batches:
        for file in batch.to_pylist():
            if "content" in file:
                yield file["source_file"], pa.BufferReader(file["content"])
                continue
            filesystem, path = _resolve_filesystem(file["uri"])
            with filesystem.open_input_file(path) as stream:
                yield file["source_file"], stream


def count_rows(stream: pa.NativeFile, checked_columns: list[str]) -> int | None:
    """Return the footer row count, or None if the footer or a `checked_columns` page is corrupt."""
    try:
        file = pq.ParquetFile(stream, buffer_size=_BUFFER_BYTES)
        footer_count = file.metadata.num_rows
        decoded_count = (
            sum(map(len, _iter_batches(file, checked_columns)))
            if checked_columns
            else footer_count
        )
    except (pa.ArrowInvalid, OSError) as error:
        if getattr(error, "errno", None):
            raise
        return None
    return footer_count if decoded_count == footer_count else None


def read_columns(stream: pa.NativeFile, schema: pa.Schema) -> Iterator[list[pa.Array]]:
    """Yield batches with two arrays per `schema` field: typed values and strings still to parse."""
    for batch in _iter_batches(
        pq.ParquetFile(stream, buffer_size=_BUFFER_BYTES), schema.names
    ):
        columns = dict(zip(batch.column_names, batch.columns))
        nulls = pa.nulls(len(batch))
        yield [
            array
            for f in schema
            for array in _convert_array(columns.get(f.name, nulls), f.type)
        ]


def _resolve_filesystem(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    return pyarrow.fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def _iter_batches(file: pq.ParquetFile, columns: list[str]) -> Iterator[pa.RecordBatch]:
    existing_columns = [name for name in file.schema_arrow.names if name in columns]
    return file.iter_batches(_BATCH_ROWS, columns=existing_columns, use_threads=False)


def _convert_array(
    values: pa.Array, target_type: pa.DataType
) -> tuple[pa.Array, pa.Array]:
    null_values = pa.nulls(len(values), target_type)
    null_strings = pa.nulls(len(values), pa.string())
    if values.type == target_type:
        return values, null_strings
    values = _normalize_array(values)
    is_string = values.type in (pa.string(), pa.large_string(), pa.string_view())
    if not (is_string and pa.types.is_temporal(target_type)) and (
        converted := _try_cast(values, target_type)
    ):
        return converted, null_strings
    return null_values, _try_cast(values, pa.string()) or null_strings


def _normalize_array(values: pa.Array) -> pa.Array:
    """Convert timestamps to UTC microseconds, times of day to whole seconds, and NaN to null."""
    if pa.types.is_dictionary(values.type):
        values = values.dictionary_decode()
    if pa.types.is_timestamp(values.type):
        return values.cast(pa.timestamp("us"), safe=False)
    if pa.types.is_time(values.type):
        return values.cast(pa.time32("s"), safe=False)
    if pa.types.is_floating(values.type):
        return pc.if_else(pc.is_nan(values), None, values)
    return values


def _try_cast(values: pa.Array, target_type: pa.DataType) -> pa.Array | None:
    try:
        return values.cast(target_type)
    except (pa.ArrowInvalid, pa.ArrowNotImplementedError, pa.ArrowTypeError):
        return None
