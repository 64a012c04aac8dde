"""Decoders for file formats that Spark cannot read from a binary column. This code runs on executors.

The decoders only split files into rows. Header handling, typing and cleaning are left to Spark.
"""

from __future__ import annotations

import csv
import gzip
import hashlib
import io
import json
import sys
import zipfile
from collections.abc import Callable, Iterator
from typing import Any, BinaryIO
from xml.etree import ElementTree

import pyarrow as pa
import pyarrow.parquet
from pyspark import cloudpickle

from tillflow.storage import file_io

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BATCH_BYTES = 8 << 20
MAX_SHEET_COLUMNS = 16_384
CONTAINER_SCHEMA = pa.schema(
    dict.fromkeys(["copy", "layout", "avro_schema", "codec"], pa.string())
    | {"records": pa.int64()}
)


def unpack_files(
    unpack: Callable[[str, bytes], pa.Table],
    schema: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Replace each file's `content` with `rows`, the list of rows decoded by `unpack` (null if the file is corrupt)."""
    rows_type = pa.list_(pa.struct(schema))
    for batch in batches:
        buffer, buffered_bytes = [], 0
        for index in range(batch.num_rows):
            try:
                table = unpack(
                    batch["path"][index].as_py(), batch["content"][index].as_py()
                ).cast(schema)
                rows = pa.StructArray.from_arrays(
                    [column.combine_chunks() for column in table.columns], fields=schema
                )
                buffer.append(pa.ListArray.from_arrays([0, len(rows)], rows, rows_type))
            except MemoryError:
                raise
            except Exception:
                # Corrupt input can raise any exception. Parsing happens in memory, so failures are never transient.
                buffer.append(pa.nulls(1, rows_type))
            buffered_bytes += buffer[-1].nbytes
            if buffered_bytes >= BATCH_BYTES or index == batch.num_rows - 1:
                file_metadata = batch.drop_columns("content").slice(
                    index + 1 - len(buffer), len(buffer)
                )
                yield file_metadata.append_column("rows", pa.concat_arrays(buffer))
                buffer, buffered_bytes = [], 0


def gzip_lines(_: str, content: bytes) -> pa.Table:
    if not content:
        raise EOFError("The file has no bytes")
    lines = gzip.decompress(content).decode("utf-8", "replace").split("\n")
    return pa.table({"line": pa.array([line for line in lines if line], pa.string())})


def sheet_cells(
    latin1_headers: tuple[bytes, ...], path: str, content: bytes
) -> pa.Table:
    """Read the `header` and data `rows` of a CSV file, or of each non-empty sheet in a workbook.

    Each row is a list of strings, with null for empty cells.
    """
    if path.endswith(".xlsx"):
        sheets = _read_workbook_sheets(content)
    else:
        csv.field_size_limit(max(csv.field_size_limit(), len(content)))
        text = content.decode(
            "iso-8859-1" if content.startswith(latin1_headers) else "utf-8-sig"
        )
        sheets = [csv.reader(io.StringIO(text, newline=""))]
    sheets = [
        rows
        for sheet in sheets
        if any(rows := [[cell or None for cell in row] for row in sheet])
    ]
    row_type = pa.list_(pa.string())
    headers = [rows[0] for rows in sheets]
    data_rows = [rows[1:] for rows in sheets]
    return pa.table(
        {
            "header": pa.array(headers, row_type),
            "rows": pa.array(data_rows, pa.list_(row_type)),
        }
    )


def _read_workbook_sheets(content: bytes) -> Iterator[Iterator[list[str | None]]]:
    with zipfile.ZipFile(io.BytesIO(content)) as workbook:
        parts = sorted(workbook.namelist(), key=lambda part: (len(part), part))
        has_shared_strings = "xl/sharedStrings.xml" in parts
        shared_strings = (
            list(
                map(
                    _extract_text,
                    ElementTree.fromstring(workbook.read("xl/sharedStrings.xml")),
                )
            )
            if has_shared_strings
            else []
        )
        for part in parts:
            if part.startswith("xl/worksheets/s"):
                yield _read_sheet_rows(
                    ElementTree.fromstring(workbook.read(part)), shared_strings
                )


def _extract_text(element: ElementTree.Element) -> str:
    return "".join(
        run.text or "" for run in element.findall("{*}t") + element.findall("{*}r/{*}t")
    )


def _read_sheet_rows(
    sheet: ElementTree.Element, shared_strings: list[str]
) -> Iterator[list[str | None]]:
    for row in sheet.iterfind("{*}sheetData/{*}row"):
        cells = []
        for cell in row.iterfind("{*}c"):
            column_letters = cell.get("r", "").rstrip("0123456789")
            column_no = sum(
                (ord(letter) - 64) * 26**position
                for position, letter in enumerate(reversed(column_letters))
            )
            if column_no > MAX_SHEET_COLUMNS:
                raise ValueError(f"There is no column {column_letters}")
            cells += [None] * (column_no - 1 - len(cells))
            inline_string = cell.find("{*}is")
            value = cell.findtext("{*}v")
            if inline_string is not None:
                value = _extract_text(inline_string)
            elif value and cell.get("t") == "s":
                value = shared_strings[int(value)]
            cells.append(value)
        while cells and not cells[-1]:
            cells.pop()
        yield cells


def parquet_columns(_: str, content: bytes) -> pa.Table:
    return pa.table(
        {
            "name": pa.array(
                pyarrow.parquet.read_schema(pa.BufferReader(content)).names, pa.string()
            )
        }
    )


def parquet_rows(
    schema: pa.Schema, source_names: list[list[str]], _: str, content: bytes
) -> pa.Table:
    """Read a Parquet file, mapping each field in `schema` to the first of its source column names that exists."""
    table = pyarrow.parquet.ParquetFile(pa.BufferReader(content)).read(
        use_threads=False
    )
    columns = []
    for field, names in zip(schema, source_names):
        matches = [table[name] for name in names if name in table.column_names]
        columns.append(
            _try_cast_column(matches[0], field.type)
            if matches
            else pa.nulls(len(table), field.type)
        )
    return pa.table(columns, schema=schema)


def _try_cast_column(
    values: pa.ChunkedArray, target_type: pa.DataType
) -> pa.ChunkedArray | pa.Array:
    """Cast a column, setting only the values that fail to null. Casts to string fall back to JSON encoding instead."""
    try:
        return values.cast(target_type)
    except (pa.ArrowInvalid, pa.ArrowNotImplementedError):
        if target_type != pa.string():
            return pa.array(
                [_try_cast_value(value, target_type) for value in values], target_type
            )
        encode_json = json.JSONEncoder(
            ensure_ascii=False, separators=(",", ":"), default=str
        ).encode
        return pa.array(
            [
                None if value is None else encode_json(value)
                for value in values.to_pylist()
            ],
            target_type,
        )


def _try_cast_value(value: pa.Scalar, target_type: pa.DataType) -> Any:
    try:
        return value.cast(target_type).as_py()
    except (pa.ArrowInvalid, pa.ArrowNotImplementedError):
        return None


def sort_containers(
    folder_url: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Stage each Avro file with valid framing at `<folder_url>/<layout>/<copy>`; `layout` is its schema fingerprint.

    Replace `content` with the `CONTAINER_SCHEMA` columns. For corrupt files, only `copy` (the staged name) is set.
    """
    filesystem = file_io.open_filesystem(folder_url)
    for batch in batches:
        containers = []
        for file in batch.to_pylist():
            staged_name = _fingerprint(f"{file['path']} {file['modified_at']}")
            try:
                container = _scan_avro_container(file["content"])
            except (EOFError, KeyError, ValueError):
                container = {}
            else:
                file_io.write_file(
                    filesystem, f"{container['layout']}/{staged_name}", file["content"]
                )
            containers.append(container | {"copy": staged_name})
        file_metadata = batch.drop_columns("content")
        container_metadata = pa.RecordBatch.from_pylist(containers, CONTAINER_SCHEMA)
        yield pa.RecordBatch.from_arrays(
            file_metadata.columns + container_metadata.columns,
            file_metadata.schema.names + container_metadata.schema.names,
        )


def _scan_avro_container(content: bytes) -> dict[str, Any]:
    """Parse a container's header, validate its block framing and count its records without decoding them."""
    stream = io.BytesIO(content)
    header = {b"avro.codec": b"null"}
    total_records = 0
    if _read_exact(stream, 4) != b"Obj\x01":
        raise ValueError("This is no Avro container")
    while entry_count := _read_avro_long(stream):
        if entry_count < 0:
            _read_avro_long(stream)
        header.update(
            (_read_avro_bytes(stream), _read_avro_bytes(stream))
            for _ in range(abs(entry_count))
        )
    sync_marker = _read_exact(stream, 16)
    while stream.tell() < len(content):
        record_count, _ = _read_avro_long(stream), _read_avro_bytes(stream)
        if _read_exact(stream, 16) != sync_marker or record_count not in range(1 << 31):
            raise ValueError("A block is damaged")
        total_records += record_count
    schema = header[b"avro.schema"].decode()
    codec = header[b"avro.codec"].decode()
    return {
        "layout": _fingerprint(schema),
        "avro_schema": schema,
        "codec": codec,
        "records": total_records,
    }


def _fingerprint(text: str) -> str:
    return hashlib.md5(text.encode()).hexdigest()


def _read_avro_long(stream: BinaryIO) -> int:
    zigzag = shift = 0
    while (byte := _read_exact(stream, 1)[0]) & 0x80:
        zigzag = zigzag | (byte & 0x7F) << shift
        shift = shift + 7
    zigzag |= byte << shift
    return (zigzag >> 1) ^ -(zigzag & 1)


def _read_avro_bytes(stream: BinaryIO) -> bytes:
    return _read_exact(stream, _read_avro_long(stream))


def _read_exact(stream: BinaryIO, size: int) -> bytes:
    data = stream.read(size) if 0 <= size <= sys.maxsize else None
    if data is None or len(data) < size:
        raise EOFError("The file is cut off")
    return data
