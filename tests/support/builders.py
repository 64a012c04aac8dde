"""Builders for small test tables and input files."""

import io
import json
import os
import zipfile
from datetime import UTC, datetime
from pathlib import Path
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tillflow.sources.feeds import Feed
from tillflow.sources.tables import SCHEMAS, schema_of

SHEET_NAMESPACE = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"


def make_timestamp(text: str) -> datetime:
    """Build a UTC timestamp in 2026 from `MM-DD` or `MM-DD HH:MM[:SS]`."""
    return datetime.fromisoformat(f"2026-{text}").replace(tzinfo=UTC)


def write_tables(folder: Path, tables: dict[str, list[dict]]) -> str:
    """Write all shop tables as Parquet. Omitted tables are empty, and omitted columns are null."""
    for name in SCHEMAS:
        table = pa.Table.from_pylist(
            tables.get(name, []), to_arrow_schema(schema_of(name))
        )
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def write_files(folder: Path, files: list[dict]) -> str:
    """Write staging table rows to disk as files, preserving their modification times."""
    for file in files:
        path = folder / file["path"]
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(file["content"])
        os.utime(path, (file["modified_at"].timestamp(),) * 2)
    return str(folder)


def make_envelope(feed: Feed, records: list | None, count: int | None = None) -> bytes:
    elements = (
        [{"node": record} for record in records]
        if records and feed.is_graphql
        else records
    )
    return json.dumps(
        {
            feed.count_field: len(records or []) if count is None else count,
            feed.array: elements,
        }
    ).encode()


def make_staged_file(
    feed: Feed,
    content: bytes | list,
    day: str = "03-10",
    name: str = "1.json",
    modified: str | None = None,
) -> dict:
    """Build a staging table row. A list of records is wrapped in a JSON envelope."""
    prefix = f"{feed.name}_" if feed.array else ""
    return {
        "path": f"{feed.folder}/{make_timestamp(day):%Y/%m/%d}/{prefix}{name}",
        "feed": feed.name,
        "modified_at": make_timestamp(modified or day),
        "content": (
            make_envelope(feed, content) if isinstance(content, list) else content
        ),
    }


def make_message(
    message_no: int, received_at: str, topic: str, value: dict | str | None
) -> dict:
    payload = json.dumps(value) if isinstance(value, dict) else value
    return {
        "message_no": message_no,
        "received_at": make_timestamp(received_at),
        "topic": topic,
        "msg_value": payload,
    }


def make_invoice_xml(invoices: list[dict]) -> bytes:
    declaration = '<?xml version="1.0" encoding="UTF-8"?>\n'
    blocks = (
        "".join(
            f"<{tag}>{'' if value is None else value}</{tag}>\n"
            for tag, value in invoice.items()
        )
        for invoice in invoices
    )
    body = "".join(f"{declaration}<Invoice>\n{block}</Invoice>\n" for block in blocks)
    return f"{declaration}<Invoices>\n{body}</Invoices>".encode()


def make_workbook(
    rows: list[list], shared_strings: bool, further_sheets: tuple[list[list], ...] = ()
) -> bytes:
    """Build an XLSX workbook with `rows` on its first sheet. Omit None cells, as spreadsheet programs do."""
    strings = []

    def render_cell(value, cell_ref: str) -> str:
        if not isinstance(value, str):
            return "" if value is None else f'<c r="{cell_ref}"><v>{value}</v></c>'
        if not shared_strings:
            return (
                f'<c r="{cell_ref}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'
            )
        strings.append(
            f"<si><r><t>{escape(value[:1])}</t></r><r><t>{escape(value[1:])}</t></r></si>"
        )
        return f'<c r="{cell_ref}" t="s"><v>{len(strings) - 1}</v></c>'

    def render_row(row_no: int, row: list) -> str:
        cells = "".join(
            render_cell(value, f"{letter}{row_no}")
            for letter, value in zip("ABCDEFG", row)
        )
        return f'<row r="{row_no}">{cells}</row>'

    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as workbook:
        for sheet_no, sheet in enumerate([rows, *further_sheets], start=1):
            data = "".join(
                render_row(row_no, row) for row_no, row in enumerate(sheet, start=1)
            )
            workbook.writestr(
                f"xl/worksheets/sheet{sheet_no}.xml",
                f'<worksheet xmlns="{SHEET_NAMESPACE}"><sheetData>{data}</sheetData></worksheet>',
            )
        if shared_strings:
            workbook.writestr(
                "xl/sharedStrings.xml",
                f'<sst xmlns="{SHEET_NAMESPACE}">{"".join(strings)}</sst>',
            )
    return buffer.getvalue()


def make_parquet_file(rows: list[dict]) -> bytes:
    buffer = io.BytesIO()
    pq.write_table(pa.Table.from_pylist(rows), buffer)
    return buffer.getvalue()


def make_avro_file(
    spark, types: dict[str, str | dict], rows: list[dict], codec: str = "null"
) -> bytes:
    """Build an Avro container file with nullable fields and one block per row, using Spark's bundled Avro library."""
    avro = spark._jvm.org.apache.avro
    java = spark._jvm.java
    fields = [{"name": name, "type": ["null", dtype]} for name, dtype in types.items()]
    schema = avro.Schema.Parser().parse(
        json.dumps({"type": "record", "name": "Sale", "fields": fields})
    )
    buffer = java.io.ByteArrayOutputStream()
    writer = avro.file.DataFileWriter(avro.generic.GenericDatumWriter(schema))
    writer.setCodec(avro.file.CodecFactory.fromString(codec)).create(schema, buffer)
    type_names = {
        name: dtype if isinstance(dtype, str) else dtype.get("name", dtype["type"])
        for name, dtype in types.items()
    }
    for row in rows:
        union_values = {
            name: None if row.get(name) is None else {type_names[name]: row[name]}
            for name in types
        }
        decoder = avro.io.DecoderFactory.get().jsonDecoder(
            schema, json.dumps(union_values)
        )
        writer.append(avro.generic.GenericDatumReader(schema).read(None, decoder))
        writer.sync()
    writer.close()
    return bytes(buffer.toByteArray())
