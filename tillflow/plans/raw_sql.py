"""DuckDB SQL reference queries for the raw-zone jobs."""

from tillflow.plans.shared_sql import (
    DATA_FILES,
    DATABASE_KEYS,
    FOLDER_DATE,
    IS_DATA_FILE,
    count_if,
    delivery_no,
    parse_timestamp,
    records,
    total,
    to_utc,
)

EXTRACT_ORDER_DATABASE = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, {run_no} AS run_no, {count_if(f"delivery = {run_no}")} AS rows_written,
        strftime(min(cursor_at) FILTER (delivery = {run_no}), '%Y%m%d') AS data_start,
        strftime(max(cursor_at) FILTER (delivery = {run_no}), '%Y%m%d') AS data_end,
        max(cursor_at) FILTER (delivery <= {run_no}) AS cursor_after
    FROM (SELECT {to_utc("created_at" if table == "order_items" else "updated_at")} AS cursor_at,
            {delivery_no("cursor_at")} AS delivery
          FROM shop_{table})""" for table in DATABASE_KEYS for run_no in (1, 2, 3))

LAND_SOURCE_FILES = rf"""
SELECT path, feed,
    folder || if(row_number() OVER (PARTITION BY folder, name ORDER BY run_no, path) > 1, md5(path) || '_', '') || name
        AS raw_key,
    size_bytes, md5, run_no
FROM (SELECT path, feed, parts[-1] AS name,
    'source=' || parts[1] || '/'
        || if(dated, 'year=' || parts[2] || '/month=' || parts[3] || '/day=' || parts[4] || '/', '')
        || if(dated AND parts[1] IN ('charges', 'images', 'emails', 'logs'),
              'hour=' || if(len(parts) = 6, parts[5], '00') || '/', '') AS folder,
    octet_length(content) AS size_bytes, md5(content) AS md5, {delivery_no("modified_at")} AS run_no
FROM (SELECT *, string_split(path, '/') AS parts,
        regexp_full_match(path, '[^/]+/\d{{4}}/\d\d/\d\d/(\d\d/)?[^/]+') AS dated
      FROM {DATA_FILES}))"""

LAND_CHARGE_FILES = f"""
WITH times AS (
    SELECT path, CASE WHEN created_at <> '' THEN {parse_timestamp("created_at")}
        WHEN created <> 0 AND created BETWEEN -62135596800 AND 253402300799
        THEN make_timestamp(created * 1000000) END AS charged_at
    FROM {records("charges", "created_at created#")}),
ranges AS (SELECT path, min(charged_at) AS earliest, max(charged_at) AS latest, count(*) AS n FROM times GROUP BY path)
SELECT path,
    strftime(coalesce(earliest, fetched, DATE '2026-05-01'), '%Y%m%d') AS data_start,
    strftime(coalesce(latest, fetched, DATE '2026-05-01'), '%Y%m%d') AS data_end,
    CASE WHEN earliest IS NOT NULL THEN 'records'
        WHEN fetched IS NOT NULL THEN 'path' ELSE 'run_date' END AS range_from,
    coalesce(n, 0) AS charges
FROM (SELECT path, {FOLDER_DATE} AS fetched FROM {DATA_FILES} WHERE feed = 'charges') LEFT JOIN ranges USING (path)"""

# Assumes the lake has no manifest yet.
PLAN_LANDING_DRY_RUN = f"""
SELECT feed, count(*) AS files_seen, {count_if("NOT is_data")} AS files_stray, 0 AS files_known,
    {count_if("is_data")} AS files_new, {total("octet_length(content)", "is_data")} AS bytes_new
FROM (SELECT *, {IS_DATA_FILE} AS is_data FROM drop_files) GROUP BY feed"""

VERIFY_RAW_ZONE = f"""
SELECT feed, 'ok' AS verdict, count(*) AS files, {total("octet_length(content)")} AS bytes
FROM {DATA_FILES} GROUP BY feed"""

EXPORT_HOURLY_ENVELOPES = f"""
SELECT hour, page_no, count(*) AS declared_count, count(*) AS record_count,
    min(message_no) AS first_message_no, max(message_no) AS last_message_no
FROM (SELECT *, ((row_number() OVER (PARTITION BY hour ORDER BY message_no) + 99) // 100)::INT AS page_no
      FROM (SELECT DISTINCT message_no, date_trunc('hour', {to_utc("received_at")}) AS hour FROM clickstream))
GROUP BY hour, page_no"""
