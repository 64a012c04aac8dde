"""Decode files, given as rows of `path`, `modified_at` and `content`, into flattened feed records.

Decoding does not clean the data, and only Avro needs a shuffle. Each file produces a status row with `record_no` 0,
whose `finding` reports any file-level issue, followed by its records numbered from 1. Corrupt files have no records.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_size,
    coalesce,
    col,
    concat,
    explode,
    flatten,
    get,
    lit,
    posexplode,
    regexp_extract,
    size,
    split,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from tillflow.functions.columns import first_matching_label, alias_columns, zero_if_null
from tillflow.functions.json_values import (
    flatten_record,
    integers,
    parse_json,
    build_record_schema,
    string_fields,
    to_json_text,
)
from tillflow.functions.paths import file_format
from tillflow.functions.times import from_epoch, parse_timestamp
from tillflow.operators.dedup import keep_last
from tillflow.operators.schemas import NESTED_TYPES, union_all
from tillflow.sources import codecs
from tillflow.sources.avro import decode_avro
from tillflow.sources.envelopes import (
    build_envelope_schema,
    parse_envelope,
    extract_records,
    extract_xml_blocks,
    extract_xml_field,
)
from tillflow.sources.feeds import (
    FILE_ORDER,
    INVOICES,
    LOG_BATCHES,
    PARTNER_DROPS,
    SUPPLIER_CATALOGS,
    Feed,
)

# Known supplier headers. All CSV layouts have the same six fields in the same order.
LATIN1_CSV_HEADER = "PART_NO,PART_DESC,UNIT_PRICE,QTY_OH,LEAD_TIME,BARCODE"
CSV_HEADERS = (
    "SKU,Product Name,Unit Cost GBP,Stock QTY,Lead Days,EAN",
    "sku_code,description,cost_price,available_qty,delivery_days,barcode",
    "Item Code,Item Description,Price (GBP),Qty Available,Lead Time,EAN Code",
    "product_id,product_name,wholesale_price,stock_level,days_to_ship,ean",
    LATIN1_CSV_HEADER,
)
CSV_COLUMNS = (
    "product_sku",
    "product_name",
    "unit_cost_gbp",
    "stock_qty",
    "lead_days",
    "ean",
)
WORKBOOK_HEADERS = (
    "Product Code,Description,RRP GBP,Cost Price GBP,Stock,Warehouse,Updated Date",
)
WORKBOOK_COLUMNS = (
    "product_sku",
    "product_name",
    "rrp_gbp",
    "unit_cost_gbp",
    "stock_qty",
    "warehouse",
    "updated_date",
)

# Capture groups: timestamp, level, source and message.
PLAIN_LOG_PATTERN = r"(?s)\A([^ ]+) (DEBUG|INFO|WARN|ERROR) ([^ ]+) (.*)\z"

# Column names reserved by the loaders. New partner columns must not collide with them.
RESERVED_COLUMNS = {
    *FILE_ORDER,
    *(
        "finding",
        "load_no",
        "folder_date",
        "delivery_day",
        "reason",
        "payload",
        "rejected_at",
        "section",
        "batch_no",
    ),
}


def decode(files: DataFrame, feed: Feed) -> DataFrame:
    """Decode a feed's data files into file status rows and records."""
    decoders = {
        INVOICES.name: _decode_invoices,
        SUPPLIER_CATALOGS.name: _decode_supplier_sheets,
        PARTNER_DROPS.name: _decode_partner_files,
        LOG_BATCHES.name: _decode_log_batches,
    }
    return decoders.get(feed.name, _decode_json)(
        files.select("path", "modified_at", "content"), feed
    )


def filter_records(decoded_df: DataFrame) -> DataFrame:
    """Drop the file status rows and return all records, including duplicates."""
    return decoded_df.where(col("record_no") > 0).drop("finding")


def get_latest_records(records_df: DataFrame, feed: Feed) -> DataFrame:
    """Return the latest record per key in file order. Records with a null key are dropped unless the key is composite."""
    keyed_df = (
        records_df.where(col(feed.key[0]).isNotNull())
        if len(feed.key) == 1
        else records_df
    )
    return keep_last(keyed_df, feed.key, FILE_ORDER)


def _unpack_files(
    files: DataFrame, unpack: Callable, row_schema: StructType
) -> DataFrame:
    """Replace each file's `content` with a decoded `rows` array, which is null for a corrupt file."""
    schema = StructType(
        [*files.drop("content").schema, StructField("rows", ArrayType(row_schema))]
    )
    return files.mapInArrow(
        partial(codecs.unpack_files, unpack, to_arrow_schema(row_schema)), schema
    )


def _explode_rows(files: DataFrame, finding: Column) -> DataFrame:
    """Explode the `rows` array into a file status row followed by one `row` per element."""
    rows_with_status = concat(array(lit(None)), coalesce("rows", array()))
    files = files.withColumn("finding", finding)
    rows_df = files.select(
        "path",
        "modified_at",
        "finding",
        posexplode(rows_with_status).alias("record_no", "row"),
    )
    return rows_df.select(
        *FILE_ORDER, when(col("record_no") == 0, col("finding")).alias("finding"), "row"
    )


def _flag_corrupt_file() -> Column:
    return when(col("rows").isNull(), concat(lit("broken_"), file_format("path")))


def _decode_json(files: DataFrame, feed: Feed) -> DataFrame:
    files = files.withColumn(
        "envelope",
        parse_envelope(build_envelope_schema(feed, build_record_schema(feed.fields))),
    )
    has_count_mismatch = ~col(f"envelope.{feed.count_field}").eqNullSafe(
        zero_if_null(array_size("rows"))
    )
    finding = first_matching_label(
        {"broken_json": col("envelope").isNull(), "count_mismatch": has_count_mismatch}
    )
    rows_df = _explode_rows(
        files.withColumn("rows", extract_records("envelope", feed)), finding
    )
    return rows_df.select(*FILE_ORDER, "finding", *flatten_record("row", feed.fields))


def _decode_invoices(files: DataFrame, feed: Feed) -> DataFrame:
    is_xml = col("path").endswith(".xml")
    blocks_df = _explode_rows(
        files.where(is_xml).withColumn("rows", extract_xml_blocks()),
        _flag_corrupt_file(),
    )
    xml_df = blocks_df.select(
        *FILE_ORDER,
        "finding",
        *(extract_xml_field("row", f).alias(f.name) for f in feed.fields),
    )
    return _decode_json(files.where(~is_xml), feed).unionByName(xml_df)


def _decode_supplier_sheets(files: DataFrame, feed: Feed) -> DataFrame:
    read_cells = partial(codecs.sheet_cells, (LATIN1_CSV_HEADER.encode(),))
    sheets_df = _unpack_files(
        files,
        read_cells,
        StructType.fromDDL("header array<string>, rows array<array<string>>"),
    )
    is_csv = col("path").endswith(".csv")

    def split_headers(headers: tuple[str, ...]) -> Column:
        return array(*(split(lit(header), ",") for header in headers))

    def get_cell(name: str, columns: tuple[str, ...]) -> Column:
        return get("row", columns.index(name)) if name in columns else lit(None)

    known_headers = when(is_csv, split_headers(CSV_HEADERS)).otherwise(
        split_headers(WORKBOOK_HEADERS)
    )
    valid_sheets = F.filter(
        "rows", lambda sheet: array_contains(known_headers, sheet["header"])
    )
    header_checks = {
        "unknown_header": size(valid_sheets) == 0,
        "unknown_sheet": size(valid_sheets) < size("rows"),
    }
    finding = coalesce(_flag_corrupt_file(), first_matching_label(header_checks))
    sheets_df = sheets_df.withColumns(
        {"finding": finding, "rows": flatten(valid_sheets["rows"])}
    )
    columns = {
        name: when(is_csv, get_cell(name, CSV_COLUMNS)).otherwise(
            get_cell(name, WORKBOOK_COLUMNS)
        )
        for name in CSV_COLUMNS + WORKBOOK_COLUMNS
    }
    columns["file_format"] = file_format("path")
    columns["cells"] = col("row")
    columns["is_short"] = is_csv & (array_size("row") < len(CSV_COLUMNS))
    rows_df = _explode_rows(sheets_df, col("finding"))
    return rows_df.select(
        *FILE_ORDER,
        "finding",
        *(columns[field.name].alias(field.name) for field in feed.fields),
    )


def _decode_partner_files(files: DataFrame, feed: Feed) -> DataFrame:
    """Decode Parquet and Avro files, casting declared columns to their types and any extra columns to strings."""
    column_types = {field.name: field.type for field in feed.fields}

    def build_avro_projection(schema: StructType) -> list[Column]:
        def to_string(source_name: str) -> Column:
            is_nested = isinstance(schema[source_name].dataType, NESTED_TYPES)
            return (
                to_json_text(source_name)
                if is_nested
                else col(source_name).cast("string")
            )

        column_mapping = _resolve_source_columns(schema.names, feed)
        return [
            to_string(aliases[0]).try_cast(column_types.get(name, "string")).alias(name)
            for name, aliases in column_mapping.items()
            if aliases
        ]

    is_avro = col("path").endswith(".avro")
    headers_df = _unpack_files(
        files.where(~is_avro), codecs.parquet_columns, StructType.fromDDL("name string")
    )
    column_mapping = _resolve_source_columns(
        (
            row[0]
            for row in headers_df.select(explode("rows.name")).distinct().collect()
        ),
        feed,
    )
    schema = StructType(
        [
            StructField(name, column_types.get(name, StringType()))
            for name in column_mapping
        ]
    )
    read_rows = partial(
        codecs.parquet_rows, to_arrow_schema(schema), list(column_mapping.values())
    )
    parquet_df = _explode_rows(
        _unpack_files(files.where(~is_avro), read_rows, schema), _flag_corrupt_file()
    )
    return union_all(
        [
            parquet_df.select(*FILE_ORDER, "finding", "row.*"),
            decode_avro(files.where(is_avro), build_avro_projection),
        ]
    )


def _resolve_source_columns(
    source_names: Iterable[str], feed: Feed
) -> dict[str, list[str]]:
    """Map each declared or new column to its names in the source files, listing an exact match first."""
    column_mapping = {field.name: [] for field in feed.fields}
    for source_name in sorted(
        source_names, key=lambda name: (name not in column_mapping, name)
    ):
        name = re.sub(r"\W", "_", source_name.lower())
        column_mapping.setdefault(
            f"partner_{name}" if name in RESERVED_COLUMNS else name, []
        ).append(source_name)
    return column_mapping


def _decode_log_batches(files: DataFrame, _: Feed) -> DataFrame:
    lines_df = _explode_rows(
        _unpack_files(files, codecs.gzip_lines, StructType.fromDDL("line string")),
        _flag_corrupt_file(),
    )
    line = col("row.line")
    entry_schema = build_record_schema(
        [*string_fields("log_level", "source", "message"), *integers("timestamp_ms")]
    )
    lines_df = lines_df.withColumn(
        "entry", when(line.contains("{"), parse_json("row.line", entry_schema))
    )
    is_json = col("entry").isNotNull()
    lines_df = lines_df.withColumn(
        "plain_time",
        when(~is_json, parse_timestamp(regexp_extract(line, PLAIN_LOG_PATTERN, 1))),
    )
    is_plain = col("plain_time").isNotNull()

    def extract_log_field(field_name: str, group_index: int) -> Column:
        return when(is_json, col(f"entry.{field_name}")).when(
            is_plain, regexp_extract(line, PLAIN_LOG_PATTERN, group_index)
        )

    columns = {
        "line_format": first_matching_label(
            {"json": is_json, "plain": is_plain, "other": line.isNotNull()}
        ),
        "logged_at": coalesce(from_epoch("entry.timestamp_ms", "millis"), "plain_time"),
        "log_level": extract_log_field("log_level", 2),
        "source": extract_log_field("source", 3),
        "message": extract_log_field("message", 4).otherwise(line),
    }
    return lines_df.select(*FILE_ORDER, "finding", *alias_columns(columns))
