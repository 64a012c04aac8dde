"""Pure Python reference implementations for jobs whose results cannot be expressed in SQL."""

import csv
import gzip
import io
import json
import re
import zipfile
from collections import defaultdict
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from html import unescape

import pyarrow as pa
import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError

from tests.support.comparison import run_sql
from tillflow.plans.shared_sql import DATA_FILES

FIRST_HEADER_CELLS = {
    "SKU",
    "sku_code",
    "Item Code",
    "product_id",
    "PART_NO",
    "Product Code",
}


def data_files(data_dir: str, feed: str) -> list[dict]:
    """Return a feed's data files, each with the number of the first load that picks it up."""
    query = f"SELECT *, if(modified_at > '2026-04-01', 2, 1) AS load_no FROM {DATA_FILES} WHERE feed = '{feed}'"
    return run_sql(query, data_dir).to_pylist()


def find_connected_components(groups) -> list[tuple]:
    """Return (node, minimum node in its component, component size) tuples for groups of linked nodes."""
    neighbours = defaultdict(set)
    for group in groups:
        for node in group:
            neighbours[node].update(group)
    rows, unvisited = [], set(neighbours)
    while unvisited:
        component, frontier = set(), {unvisited.pop()}
        while frontier:
            component |= frontier
            frontier = set().union(*(neighbours[node] for node in frontier)) - component
        unvisited -= component
        min_node = min(component)
        rows += [(node, min_node, len(component)) for node in component]
    return rows


def supplier_rows(file: dict) -> list[list]:
    """Return the cells of each row after the header, or an empty list for a malformed file."""
    if file["path"].endswith(".csv"):
        text = file["content"].decode(
            "latin-1" if file["content"].startswith(b"PART_NO") else "utf-8"
        )
        rows = list(csv.reader(io.StringIO(text, newline="")))
    elif zipfile.is_zipfile(io.BytesIO(file["content"])):
        rows = _read_sheet_rows(zipfile.ZipFile(io.BytesIO(file["content"])))
    else:
        rows = []
    return (
        [[cell or None for cell in row] for row in rows[1:]]
        if rows and rows[0][0] in FIRST_HEADER_CELLS
        else []
    )


def _read_sheet_rows(workbook: zipfile.ZipFile) -> list[list]:
    def strip_tags(xml: str) -> str:
        return unescape(re.sub("<[^>]*>", "", xml))

    parts = {name: workbook.read(name).decode() for name in workbook.namelist()}
    shared_strings = list(
        map(
            strip_tags,
            re.findall("(?s)<si>(.*?)</si>", parts.get("xl/sharedStrings.xml", "")),
        )
    )
    rows = []
    for row in parts["xl/worksheets/sheet1.xml"].split("<row")[1:]:
        cells = dict.fromkeys("ABCDEFG")
        for letter, attributes, body in re.findall(
            r'(?s)<c r="([A-G])\d+"([^>/]*)>(.*?)</c>', row
        ):
            cells[letter] = (
                shared_strings[int(strip_tags(body))]
                if 't="s"' in attributes
                else strip_tags(body)
            )
        rows.append(list(cells.values()))
    return rows


def parse_supplier_rows(file: dict) -> list[tuple]:
    """Parse each row into (supplier, date, SKU, cost, stock, lead days, rejection reason)."""

    def extract_match(pattern: str, cell: str | None) -> str | None:
        match = re.fullmatch(pattern, (cell or "").strip(" ").upper(), re.ASCII)
        return match and match[1]

    path_match = re.fullmatch(r".*/([^/]+)_(\d{8})_catalog\.\w+", file["path"])
    origin = (
        (path_match[1], datetime.strptime(path_match[2], "%Y%m%d").date())
        if path_match
        else (None, None)
    )
    is_csv = file["path"].endswith(".csv")
    rows = supplier_rows(file)
    parsed_rows = []
    for index, row in enumerate(rows):
        cells = row + [None] * 7
        sku = extract_match(r"(SKU-\d{5})(?:_OLD)?", cells[0])
        cost = (
            int(
                Decimal(
                    extract_match(
                        r"£?(\d{1,15}(?:\.\d\d?)?)", cells[2 if is_csv else 3]
                    )
                    or 0
                )
                * 100
            )
            or None
        )
        stock, lead_days = (
            extract_match(r"(\d{1,18})", cell)
            for cell in (cells[3:5] if is_csv else [cells[4], None])
        )
        violations = {
            "blank_row": not any(row),
            "short_row": len(row) < 6,
            "repeated_row": row in rows[:index],
            "bad_sku": not sku,
            "bad_cost": not cost,
            "bad_stock": not stock,
        }
        reason = next((name for name, violated in violations.items() if violated), None)
        parsed_rows.append(
            (
                *origin,
                sku,
                cost,
                stock and int(stock),
                lead_days and int(lead_days),
                reason,
            )
        )
    return parsed_rows


def read_partner_rows(spark, file: dict) -> list[dict]:
    """Read a partner file's rows. Avro is read with the Java library that ships with Spark."""
    try:
        if file["path"].endswith(".parquet"):
            return pq.read_table(pa.BufferReader(file["content"])).to_pylist()
        avro = spark._jvm.org.apache.avro
        stream = spark._jvm.java.io.ByteArrayInputStream(file["content"])
        reader = avro.file.DataFileStream(stream, avro.generic.GenericDatumReader())
        rows = []
        while reader.hasNext():
            rows.append(json.loads(reader.next().toString()))
    except (pa.ArrowInvalid, Py4JJavaError):
        return []
    # The Java reader stops silently on truncation, so check that the file ends with the sync marker from its header.
    return rows if file["content"].count(file["content"][-16:]) > 1 else []


def log_rows(file: dict) -> list[tuple]:
    """Parse each line of a gzipped log into (format, timestamp, level, source, message)."""
    try:
        lines = gzip.decompress(file["content"]).decode().split("\n")
    except (EOFError, OSError):
        return []
    return [_parse_log_line(line) for line in lines if line]


def _parse_log_line(line: str) -> tuple:
    try:
        if isinstance(entry := json.loads(line), dict):
            millis = entry.get("timestamp_ms")
            timestamp = (
                datetime(1970, 1, 1) + timedelta(milliseconds=millis)
                if isinstance(millis, int)
                else None
            )
            return (
                "json",
                timestamp,
                entry.get("log_level"),
                entry.get("source"),
                entry.get("message"),
            )
    except ValueError:
        parts = line.split(" ", 3)
        is_plain = (
            len(parts) == 4
            and parts[1] in ("DEBUG", "INFO", "WARN", "ERROR")
            and parts[2]
        )
        if is_plain and re.fullmatch(
            r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?", parts[0]
        ):
            timestamp = datetime.fromisoformat(parts[0])
            return (
                "plain",
                timestamp.replace(tzinfo=timestamp.tzinfo or UTC),
                *parts[1:],
            )
    return "other", None, None, None, line
