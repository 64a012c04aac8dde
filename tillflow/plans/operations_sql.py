"""Expected results of the carrier, service and sensor reports, expressed in DuckDB SQL."""

from tillflow.plans.shared_sql import (
    IS_OVER_LIMIT,
    IS_SENSOR_FAULT,
    count_if,
    decoded,
    deduplicate_messages,
    parse_timestamp,
    latest,
    parse_valid_timestamp,
    parse_valid_epoch,
)

CARRIER_PERFORMANCE = f"""
WITH parcels AS (
    SELECT carrier, service, status, {parse_valid_timestamp("shipped_at")} AS sent, {parse_valid_timestamp("delivered_at")} AS arrived,
        {parse_timestamp("estimated_delivery")} AS promised,
        CASE WHEN status = 'delivered' AND arrived >= sent
            THEN (epoch_us(arrived) - epoch_us(sent)) / 3600e6 END AS hours
    FROM {latest("shipments", "shipment_id carrier service status shipped_at delivered_at estimated_delivery")})
SELECT carrier, service, count(*) AS shipments, {count_if("status = 'exception'")} / count(*) AS exception_rate,
    count(hours) AS timed, avg(hours) AS mean_transit_hours, quantile_cont(hours, 0.9) AS p90_transit_hours,
    avg((arrived <= promised)::INT) FILTER (hours IS NOT NULL) AS on_time_rate
FROM parcels GROUP BY ALL"""

_LOG_MESSAGES = decoded(
    "app.logs", "log_id timestamp_ms# source log_level message http_status# latency_ms#"
)
_LOG_ENTRIES = f"""(
    SELECT *, {parse_valid_epoch("timestamp_ms", 1000)} AS logged_at FROM {deduplicate_messages(_LOG_MESSAGES, "log_id")}
    WHERE logged_at IS NOT NULL)"""

SERVICE_HEALTH = f"""
SELECT source AS service, date_trunc('hour', logged_at) AS hour, count(*) AS entries,
    {count_if("log_level = 'ERROR'")} AS errors, errors / entries AS error_rate,
    {count_if("http_status BETWEEN 500 AND 599")} AS server_errors, count(latency) AS timed,
    quantile_cont(latency, 0.5) AS p50_ms, quantile_cont(latency, 0.95) AS p95_ms,
    quantile_cont(latency, 0.99) AS p99_ms
FROM (SELECT *, if(latency_ms >= 0, latency_ms::DOUBLE, NULL) AS latency FROM {_LOG_ENTRIES}) GROUP BY service, hour"""

# Sorted latencies per endpoint, used as the baseline for the approximate percentiles.
ENDPOINT_LATENCIES = f"""
SELECT parts[1] AS method, split_part(parts[2], '?', 1) AS endpoint,
    {count_if("starts_with(parts[3], '5')")} AS server_errors, list_sort(list(parts[4][:-3]::BIGINT)) AS latencies
FROM (SELECT string_split(message, ' ') AS parts FROM {_LOG_ENTRIES}
      WHERE regexp_full_match(message, '[A-Z]+ /[^ ]* [0-9]{{3}} [0-9]{{1,18}}ms'))
GROUP BY ALL"""

SENSOR_ANOMALY_RATE = f"""
SELECT warehouse_id, sensor_type, date_trunc('hour', read_at) AS hour, count(*) AS readings,
    {count_if(IS_SENSOR_FAULT)} AS faults, {count_if(IS_OVER_LIMIT)} AS anomalies,
    anomalies / nullif(readings - faults, 0) AS anomaly_rate
FROM (SELECT *, {parse_valid_epoch("ts_ms", 1000)} AS read_at FROM {deduplicate_messages("sensor_readings", "event_id")})
WHERE event_id IS NOT NULL AND read_at IS NOT NULL GROUP BY warehouse_id, sensor_type, hour"""
