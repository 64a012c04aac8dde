"""DuckDB SQL equivalents of the streaming jobs' final output, after all input has been processed."""

from tillflow.plans.shared_sql import (
    DATABASE_KEYS,
    IS_OVER_LIMIT,
    IS_SENSOR_FAULT,
    select_changes,
    count_if,
    decoded,
    field,
    fields,
    deduplicate_messages,
    parse_timestamp,
    to_utc,
    select_latest_changes,
)

STREAM_LAND_CLICKSTREAM = f"""
SELECT event_type, date_trunc('hour', {to_utc("received_at")}) AS hour, count(*) AS rows_landed,
    count(DISTINCT message_no) AS messages, min(message_no) AS first_message_no, max(message_no) AS last_message_no
FROM clickstream GROUP BY ALL"""

STREAM_LAND_CHANGES = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, received_at::DATE AS day, kind, count(*) AS rows_landed,
        min(lsn) FILTER (kind <> 'malformed') AS min_lsn, max(lsn) FILTER (kind <> 'malformed') AS max_lsn
    FROM {select_changes(table, key)} GROUP BY ALL"""
    for table, key in DATABASE_KEYS.items()
)

_ORDER_EVENTS = decoded(
    "order.events",
    """message_id event_type event_ts order_id# customer_id# order_status amount_pence# currency channel
    tracking_number carrier refund_amount_pence# refund_reason""",
)

STREAM_ORDER_EVENTS = f"""
SELECT message_id, message_no, event_type, {parse_timestamp("event_ts")} AS event_time, order_id, customer_id, order_status,
    amount_pence, currency, channel, tracking_number, carrier, refund_amount_pence, refund_reason
FROM {deduplicate_messages(_ORDER_EVENTS, "message_id")}"""

STREAM_SYNC_ORDERS = f"""
WITH winners AS {select_latest_changes("orders", "order_id")}
SELECT order_id, customer_id, order_status, channel, total_amount_pence, currency, notes,
    {to_utc("updated_at")} AS updated_at, NULL AS lsn
FROM shop_orders WHERE order_id NOT IN (SELECT row_id FROM winners)
UNION ALL
SELECT {fields("after", "order_id# customer_id# order_status channel total_amount_pence# currency notes")},
    {parse_timestamp(field("after", "updated_at"))}, lsn
FROM winners WHERE op <> 'd'"""

_ON_TIME_CLICKS = f"""(
    SELECT * FROM (
        SELECT * REPLACE ({to_utc("received_at")} AS received_at), {parse_timestamp("event_ts")} AS event_time FROM clickstream)
    WHERE event_time BETWEEN received_at - INTERVAL 24 HOUR AND received_at + INTERVAL 5 MINUTE)"""

STREAM_DEDUP_CLICKS = f"""
SELECT event_id, event_time, message_no, received_at, event_type, session_id, user_id, product_sku, order_id
FROM {deduplicate_messages(_ON_TIME_CLICKS, "event_id, event_time")} WHERE event_id IS NOT NULL"""

STREAM_CLICK_SESSIONS = f"""
WITH events AS (SELECT DISTINCT user_id, event_id, event_type, event_time FROM {_ON_TIME_CLICKS}
    WHERE user_id IS NOT NULL),
gaps AS (SELECT *, event_time - lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time) AS gap FROM events),
numbered AS (
    SELECT *, {count_if("gap > INTERVAL 30 MINUTE")} OVER (PARTITION BY user_id ORDER BY event_time) AS session_no
    FROM gaps)
SELECT user_id, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS events,
    {count_if("event_type = 'purchase'")} AS purchases
FROM numbered GROUP BY user_id, session_no"""

STREAM_SENSOR_ALERTS = f"""
WITH alerting AS (SELECT * FROM sensor_readings WHERE event_id IS NOT NULL AND {IS_OVER_LIMIT})
SELECT event_id, sensor_id, warehouse_id, 'HIGH_' || upper(sensor_type) AS alert_type, reading,
    make_timestamp(ts_ms * 1000) AS read_at
FROM {deduplicate_messages("alerting", "event_id")}"""

STREAM_SENSOR_WINDOWS = f"""
WITH timely AS (
    SELECT *, if({IS_SENSOR_FAULT}, NULL, reading) AS measurement FROM sensor_readings
    WHERE event_id IS NOT NULL AND sensor_id IS NOT NULL
        AND abs(ts_ms::HUGEINT * 1000 - epoch_us(received_at)) <= 60000000)
SELECT sensor_id, date_trunc('minute', make_timestamp(ts_ms * 1000)) AS window_start, count(*) AS readings,
    {count_if("measurement IS NULL")} AS faults, min(measurement) AS min_reading, avg(measurement) AS mean_reading,
    max(measurement) AS max_reading, {count_if(IS_OVER_LIMIT)} AS alerts
FROM {deduplicate_messages("timely", "event_id, ts_ms")} GROUP BY ALL"""

STREAM_SERVICE_ERRORS = f"""
WITH timely AS (
    SELECT * FROM {decoded("app.logs", "log_id timestamp_ms# log_level source")}
    WHERE abs(timestamp_ms::HUGEINT * 1000 - epoch_us(received_at)) <= 600000000)
SELECT source AS service, make_timestamp((timestamp_ms // 60000 - minutes_back) * 60000000) AS window_start,
    count(*) AS entries, {count_if("log_level = 'ERROR'")} AS errors, errors / entries AS error_rate
FROM (SELECT *, unnest(range(5)) AS minutes_back FROM {deduplicate_messages("timely", "log_id, timestamp_ms")})
GROUP BY service, window_start"""
