"""Expected results of the web, identity and email reports, expressed in DuckDB SQL."""

from tillflow.plans.shared_sql import (
    WEB_EVENTS,
    count_if,
    latest,
    parse_valid_timestamp,
    total,
    to_utc,
)

_VISITOR_EVENTS = f"(SELECT * FROM {WEB_EVENTS} WHERE user_pseudo_id IS NOT NULL AND event_time IS NOT NULL)"
_SESSION_EVENTS = f"""(
    SELECT *, 1 + {count_if("gap > INTERVAL 30 MINUTE")}
        OVER (PARTITION BY user_pseudo_id ORDER BY event_time) AS session_no
    FROM (SELECT *, event_time - lag(event_time) OVER (PARTITION BY user_pseudo_id ORDER BY event_time) AS gap
          FROM {_VISITOR_EVENTS}))"""
_EVENT_ORDER = (
    "event_time, event_bundle_sequence_id NULLS FIRST, event_name NULLS FIRST"
)

WEB_SESSIONS = f"""
SELECT user_pseudo_id, session_no::INT AS session_no, min(event_time) AS session_start, max(event_time) AS session_end,
    count(*) AS events, {count_if("event_name = 'page_view'")} AS page_views,
    {count_if("event_name = 'purchase'")} > 0 AS purchased,
    first(medium ORDER BY {_EVENT_ORDER}) AS medium, first(source ORDER BY {_EVENT_ORDER}) AS source
FROM {_SESSION_EVENTS} GROUP BY ALL"""

PURCHASE_FUNNEL = f"""
WITH RECURSIVE steps (step_no, step_name) AS (
    VALUES (1, 'view_item'), (2, 'add_to_cart'), (3, 'view_cart'), (4, 'begin_checkout'), (5, 'add_payment_info'),
        (6, 'purchase')),
taken AS MATERIALIZED (
    SELECT user_pseudo_id, session_no, step_no, event_time FROM {_SESSION_EVENTS} JOIN steps ON event_name = step_name),
reached AS (
    SELECT user_pseudo_id, session_no, step_no, min(event_time) AS reached_at FROM taken WHERE step_no = 1 GROUP BY ALL
    UNION ALL
    SELECT user_pseudo_id, session_no, taken.step_no, min(event_time)
    FROM reached JOIN taken USING (user_pseudo_id, session_no)
    WHERE taken.step_no = reached.step_no + 1 AND event_time > reached_at GROUP BY ALL)
SELECT *, sessions / nullif(lag(sessions) OVER (ORDER BY step_no), 0) AS share_of_previous,
    sessions / nullif(first(sessions) OVER (ORDER BY step_no), 0) AS share_of_first
FROM (SELECT step_no, step_name, count(reached_at) AS sessions
    FROM steps LEFT JOIN reached USING (step_no) GROUP BY ALL)"""

ATTRIBUTE_REVENUE = f"""
WITH web AS MATERIALIZED {_VISITOR_EVENTS},
purchases AS (
    SELECT order_id, user_pseudo_id, event_time FROM web WHERE event_name = 'purchase'
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY event_time, user_pseudo_id) = 1),
touches AS (
    SELECT user_pseudo_id, event_time, coalesce(medium, 'unknown') || '/' || coalesce(source, 'unknown') AS channel
    FROM web WHERE event_name = 'session_start'),
pairs AS (
    SELECT total_amount_pence, coalesce(t.channel, 'unattributed') AS channel,
        count(*) OVER (PARTITION BY order_id) AS n,
        row_number() OVER (PARTITION BY order_id ORDER BY t.event_time, t.channel) AS touch_no
    FROM shop_orders LEFT JOIN purchases p USING (order_id)
    LEFT JOIN touches t ON t.user_pseudo_id = p.user_pseudo_id
        AND t.event_time BETWEEN p.event_time - INTERVAL 7 DAY AND p.event_time
    WHERE total_amount_pence BETWEEN 1 AND 10000000)
SELECT model, channel, fsum(fraction) AS orders, fsum(fraction * total_amount_pence) AS revenue_pence
FROM (
    SELECT *, 'linear' AS model, 1 / n AS fraction FROM pairs
    UNION ALL SELECT *, 'first_touch', 1 FROM pairs WHERE touch_no = 1
    UNION ALL SELECT *, 'last_touch', 1 FROM pairs WHERE touch_no = n)
GROUP BY ALL"""

TRAFFIC_PROFILE = f"""
WITH web AS MATERIALIZED (
    SELECT user_pseudo_id, event_time::DATE AS day, isodow(event_time)::INT AS weekday, hour(event_time)::INT AS hour
    FROM {WEB_EVENTS} WHERE event_time IS NOT NULL),
days AS (SELECT day, weekday, count(*) AS n FROM web GROUP BY ALL)
SELECT weekday, hour, count(*) AS events, count(DISTINCT user_pseudo_id) AS visitors,
    count(*) / (SELECT count(*) FROM days WHERE weekday = web.weekday) AS events_per_date,
    (SELECT avg(n) FILTER (weekday > 5) / avg(n) FILTER (weekday <= 5) - 1 FROM days) AS weekend_uplift
FROM web GROUP BY weekday, hour"""

LINK_WEB_PURCHASES = f"""
WITH web AS MATERIALIZED {WEB_EVENTS},
    seen AS (SELECT DISTINCT user_pseudo_id, unnest(item_skus) AS product_sku FROM web)
SELECT user_pseudo_id, event_timestamp, event_bundle_sequence_id, p.order_id,
    CASE WHEN p.order_id IS NULL THEN 'no_transaction' WHEN o.order_id IS NULL THEN 'unknown_order' ELSE 'linked' END
        AS verdict,
    try_cast(round(event_value * 100) AS BIGINT) AS event_pence, total_amount_pence AS order_pence,
    CASE WHEN verdict = 'linked' THEN (
        SELECT count(DISTINCT product_sku) FROM shop_order_items WHERE order_id = p.order_id) END AS ordered_skus,
    CASE WHEN verdict = 'linked' THEN (
        SELECT count(DISTINCT product_sku) FROM shop_order_items JOIN seen USING (product_sku)
        WHERE order_id = p.order_id AND user_pseudo_id = p.user_pseudo_id) END AS seen_skus
FROM web p LEFT JOIN shop_orders o ON p.order_id = o.order_id WHERE event_name = 'purchase'"""

RECONCILE_IDENTITIES = f"""
SELECT user_pseudo_id, session_id, count(DISTINCT order_id) AS shared_orders,
    count(*) OVER (PARTITION BY user_pseudo_id) AS candidate_sessions
FROM {WEB_EVENTS} JOIN clickstream USING (order_id)
WHERE event_name = 'purchase' AND event_type = 'purchase' AND user_pseudo_id IS NOT NULL AND session_id IS NOT NULL
GROUP BY user_pseudo_id, session_id
QUALIFY row_number() OVER (PARTITION BY user_pseudo_id ORDER BY shared_orders DESC, session_id) = 1"""

_EMAILS = latest(
    "email_events",
    """message_id event_type customer_id# sent_at delivered_at delivery_status bounce.bounce_type engagement.opened?
    engagement.clicked? engagement.unsubscribed?""",
)
_IS_TRACKED = "event_type IN ('marketing_weekly', 'marketing_promo') AND delivery_status = 'delivered'"

EMAIL_ENGAGEMENT = f"""
SELECT event_type, date_trunc('week', sent_time)::DATE AS week_start, count(*) AS sent,
    {count_if("delivery_status = 'delivered'")} / sent AS delivery_rate,
    {count_if("delivery_status = 'complained'")} / sent AS complaint_rate,
    {count_if("delivery_status = 'bounced' AND bounce_type = 'Permanent'")} / sent AS hard_bounce_rate,
    {count_if("delivery_status = 'bounced' AND bounce_type = 'Transient'")} / sent AS soft_bounce_rate,
    {count_if(_IS_TRACKED)} AS tracked, avg(opened::INT) FILTER ({_IS_TRACKED}) AS open_rate,
    avg(clicked::INT) FILTER ({_IS_TRACKED}) AS click_rate,
    avg(unsubscribed::INT) FILTER ({_IS_TRACKED}) AS unsubscribe_rate
FROM (SELECT *, {parse_valid_timestamp("sent_at")} AS sent_time FROM {_EMAILS}) WHERE sent_time IS NOT NULL
GROUP BY event_type, week_start"""

CAMPAIGN_REVENUE = f"""
WITH mailed AS (
    SELECT message_id, event_type, customer_id, {parse_valid_timestamp("delivered_at")} AS arrived FROM {_EMAILS}
    WHERE {_IS_TRACKED} AND customer_id IS NOT NULL AND arrived IS NOT NULL),
credited AS (
    SELECT message_id, order_id, total_amount_pence FROM shop_orders JOIN mailed USING (customer_id)
    WHERE total_amount_pence BETWEEN 1 AND 10000000
        AND arrived BETWEEN {to_utc("created_at")} - INTERVAL 7 DAY AND {to_utc("created_at")}
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY arrived DESC, message_id) = 1)
SELECT event_type, arrived::DATE AS day, count(DISTINCT message_id) AS emails,
    count(DISTINCT message_id) FILTER (order_id IS NOT NULL) AS converting_emails, count(order_id) AS orders,
    {total("total_amount_pence")} AS revenue_pence
FROM mailed LEFT JOIN credited USING (message_id) GROUP BY ALL"""

# Exact distinct counts, used as the baseline for the approximate audience counts.
EXACT_AUDIENCE = f"""
SELECT grain, date_trunc(grain, event_time)::DATE AS period_start, traffic_source,
    count(DISTINCT anonymous_id) AS devices, count(DISTINCT user_id) AS users, count(DISTINCT session_id) AS sessions
FROM (SELECT *, {parse_valid_timestamp("event_ts")} AS event_time, unnest(['day', 'week']) AS grain FROM clickstream)
WHERE event_time IS NOT NULL GROUP BY ALL"""
