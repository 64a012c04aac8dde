"""DuckDB SQL fragments for parsing the shop's values and files. They share no code with the Spark jobs.

All timestamps are timezone-naive UTC. In a JSON field spec, the suffix `#` marks an integer, `%` any number, `?` a
boolean and `*` raw JSON; fields without a suffix are strings. `name=path` aliases a field.
"""

AS_OF = "TIMESTAMP '2026-05-01'"
FIRST_CUTOFF = "TIMESTAMP '2026-04-01'"
TIMESTAMP_PATTERN = (
    r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?"
)
LATEST_FILE_FIRST = "modified_at DESC, path DESC, record_no DESC"
ORDER_STATUSES = "('pending', 'confirmed', 'processing', 'shipped', 'delivered', 'cancelled', 'refunded', 'failed')"
PAYMENT_STATUSES = "('pending', 'processing', 'succeeded', 'failed', 'refunded', 'partially_refunded', 'disputed')"
RECORD_ARRAYS = {
    "charges": "charges",
    "shipments": "items",
    "store_products": "edges",
    "discounts": "edges",
    "invoices": "invoices",
    "reviews": "records",
    "tickets": "records",
    "image_events": "events",
    "competitor_prices": "records",
    "web_events": "events",
    "email_events": "events",
}


def to_utc(column: str) -> str:
    return f"make_timestamp(epoch_us({column}))"


def parse_timestamp(text: str) -> str:
    matches_format = f"regexp_full_match({text}, '{TIMESTAMP_PATTERN}')"
    with_timezone = (
        rf"{text} || if(regexp_matches({text}, '(Z|[+-]\d\d:\d\d)$'), '', 'Z')"
    )
    return f"(CASE WHEN {matches_format} THEN {to_utc(f'try_cast({with_timezone} AS TIMESTAMPTZ)')} END)"


def parse_valid_timestamp(text: str) -> str:
    return f"(CASE WHEN {parse_timestamp(text)} BETWEEN TIMESTAMP '1970-01-01' AND {AS_OF} THEN {parse_timestamp(text)} END)"


def parse_valid_epoch(epoch: str, micros_per_unit: int) -> str:
    in_range = f"{epoch} BETWEEN 0 AND epoch_us({AS_OF}) // {micros_per_unit}"
    return (
        f"(CASE WHEN {in_range} THEN make_timestamp({epoch} * {micros_per_unit}) END)"
    )


def delivery_no(timestamp: str) -> str:
    return f"(CASE WHEN {timestamp} > {FIRST_CUTOFF} THEN 2 ELSE 1 END)"


def parse_digits(text: str) -> str:
    return f"(CASE WHEN regexp_full_match({text}, '[0-9]{{1,18}}') THEN try_cast({text} AS BIGINT) END)"


def parse_pounds_to_pence(text: str) -> str:
    is_pounds = (
        rf"regexp_full_match(trim({text}, ' '), '£?[0-9]{{1,15}}(\.[0-9]{{1,2}})?')"
    )
    return f"(CASE WHEN {is_pounds} THEN (try_cast(trim({text}, ' £') AS DECIMAL(30, 2)) * 100)::BIGINT END)"


def normalize_sku(text: str) -> str:
    normalized = f"regexp_replace(upper(trim({text}, ' ')), '_OLD$', '')"
    return f"(CASE WHEN regexp_full_match({normalized}, 'SKU-[0-9]{{5}}') THEN {normalized} END)"


def is_valid_email(text: str) -> str:
    return f"coalesce(regexp_full_match({text}, '[^@[:space:]]+@[^@[:space:]]+[.][^@[:space:]]+'), false)"


def is_valid_postcode(text: str) -> str:
    return f"regexp_full_match(upper(trim({text}, ' ')), '[A-Z]{{1,2}}[0-9][A-Z0-9]? ?[0-9][A-Z]{{2}}')"


def count_if(condition: str) -> str:
    return f"count(*) FILTER ({condition})"


def total(value: str, condition: str = "true") -> str:
    return f"coalesce(sum({value}) FILTER ({condition}), 0)::BIGINT"


def try_parse_json(text: str, expected_type: str = "OBJECT") -> str:
    return f"(CASE WHEN json_type(try_cast({text} AS JSON)) = '{expected_type}' THEN try_cast({text} AS JSON) END)"


def field(document: str, typed_path: str) -> str:
    """Return SQL that extracts a JSON field, or null if its type does not match the path's type suffix."""
    path = typed_path.rstrip("#%?*")
    if typed_path.endswith("*"):
        return f"json_extract({document}, '$.{path}')"
    json_types, sql_type = {
        "#": ("'BIGINT', 'UBIGINT'", "BIGINT"),
        "%": ("'BIGINT', 'UBIGINT', 'DOUBLE'", "DOUBLE"),
        "?": ("'BOOLEAN'", "BOOLEAN"),
        "": ("'VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE'", "VARCHAR"),
    }[typed_path[len(path) :]]
    value = f"try_cast(json_extract_string({document}, '$.{path}') AS {sql_type})"
    return f"(CASE WHEN json_type({document}, '$.{path}') IN ({json_types}) THEN {value} END)"


def fields(document: str, field_specs: str) -> str:
    columns = []
    for entry in field_specs.split():
        alias, _, path = entry.rpartition("=")
        columns.append(
            f'{field(document, path)} AS "{alias or path.rstrip("#%?*").split(".")[-1]}"'
        )
    return ", ".join(columns)


IS_DATA_FILE = """(
    NOT contains(path, 'quarantine') AND NOT contains(path, '_metadata') AND CASE feed
        WHEN 'invoices' THEN ends_with(path, '.json') OR ends_with(path, '.xml')
        WHEN 'partner_drops' THEN ends_with(path, '.parquet') OR ends_with(path, '.avro')
        WHEN 'supplier_catalogs' THEN ends_with(path, '.csv') OR ends_with(path, '.xlsx')
        WHEN 'log_batches' THEN ends_with(path, '.gz')
        ELSE ends_with(path, '.json') END)"""
DATA_FILES = f"(SELECT path, feed, {to_utc('modified_at')} AS modified_at, content FROM drop_files WHERE {IS_DATA_FILE})"
FILE_TEXT = "try(decode(content))"
ENVELOPE = try_parse_json(FILE_TEXT)
XML_BLOCKS = f"""(CASE WHEN ends_with({FILE_TEXT}, '</Invoices>')
    THEN regexp_extract_all({FILE_TEXT}, '(?s)<Invoice>(.*?)</Invoice>', 1) END)"""
FOLDER_DATE = r"try_strptime(regexp_extract(path, '^[^/]*/(\d{4}/\d\d/\d\d)/', 1), '%Y/%m/%d')::DATE"


def raw_records(feed: str) -> str:
    """Return a subquery of a feed's JSON records as `record`, with their source file and position."""
    return f"""(
        SELECT path, modified_at, generate_subscripts(elements, 1)::INT AS record_no, unnest(elements) AS record
        FROM (SELECT *, json_extract({ENVELOPE}, '$.{RECORD_ARRAYS[feed]}[*]') AS elements
              FROM {DATA_FILES} WHERE feed = '{feed}' AND ends_with(path, '.json')))"""


def records(feed: str, field_specs: str) -> str:
    record = (
        "json_extract(record, '$.node')" if RECORD_ARRAYS[feed] == "edges" else "record"
    )
    return f"(SELECT path, modified_at, record_no, {fields(record, field_specs)} FROM {raw_records(feed)})"


def select_latest_versions(relation: str, key: str) -> str:
    return f"""(SELECT * FROM {relation} WHERE {key} IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {LATEST_FILE_FIRST}) = 1)"""


def latest(feed: str, field_specs: str) -> str:
    """Return a subquery of the latest version of each record, keyed by the first field in `field_specs`."""
    return select_latest_versions(
        records(feed, field_specs), field_specs.split()[0].split("=")[0]
    )


def deduplicate_messages(messages: str, key: str) -> str:
    return f"""(SELECT * FROM {messages}
        QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY received_at, message_no) = 1)"""


def decoded(topic: str, field_specs: str) -> str:
    """Return a subquery of a topic's parsed messages where the first field in `field_specs` is not null."""
    return f"""(
        SELECT * FROM (
            SELECT message_no, {to_utc("received_at")} AS received_at, {fields("document", field_specs)}
            FROM (SELECT *, {try_parse_json("msg_value")} AS document FROM topic_messages WHERE topic = '{topic}'))
        WHERE {field_specs.split()[0]} IS NOT NULL)"""


def select_changes(table: str, key: str) -> str:
    """Return a subquery of all CDC messages for a table, with their `kind`, `lsn`, `row_id` and `after` image."""
    return f"""(
        SELECT *, CASE WHEN msg_value IS NULL THEN 'tombstone'
            WHEN op IN ('c', 'u', 'd', 'r') AND lsn IS NOT NULL AND row_id IS NOT NULL THEN op
            ELSE 'malformed' END AS kind
        FROM (SELECT *, if(op = 'd', old_id, new_id) AS row_id FROM (
            SELECT message_no, {to_utc("received_at")} AS received_at, msg_value,
                {fields(try_parse_json("msg_value"), f"op source.lsn# old_id=before.{key}# new_id=after.{key}# after*")}
            FROM topic_messages WHERE topic = 'postgres.public.{table}')))"""


def select_latest_changes(table: str, key: str) -> str:
    return f"""(SELECT * FROM {select_changes(table, key)} WHERE kind IN ('c', 'u', 'd', 'r')
        QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY lsn DESC, received_at DESC, message_no DESC) = 1)"""


def _extract_xml_field(entry: str) -> str:
    tag = entry.rstrip("#")
    text = f"nullif(regexp_extract(block, '(?s)<{tag}>(.*?)</{tag}>', 1), '')"
    number = f"CASE WHEN regexp_full_match({text}, '-?[0-9]+') THEN try_cast({text} AS BIGINT) END"
    return f"{number if entry.endswith('#') else text} AS {tag}"


INVOICE_FIELDS = """invoice_number order_id# invoice_date due_date status currency subtotal_pence# tax_pence#
    total_pence# cost_centre gl_account payment_terms vendor_id vendor_name _source _format"""
INVOICE_RECORDS = f"""(
    SELECT * FROM {records("invoices", INVOICE_FIELDS)}
    UNION ALL
    SELECT path, modified_at, record_no, {", ".join(map(_extract_xml_field, INVOICE_FIELDS.split()))}
    FROM (SELECT path, modified_at, generate_subscripts(blocks, 1) AS record_no, unnest(blocks) AS block
          FROM (SELECT *, {XML_BLOCKS} AS blocks FROM {DATA_FILES} WHERE ends_with(path, '.xml'))))"""
LATEST_INVOICES = select_latest_versions(INVOICE_RECORDS, "invoice_number")

DATABASE_KEYS = {
    "customers": "customer_id",
    "orders": "order_id",
    "order_items": "item_id",
    "payments": "payment_id",
    "inventory": "inventory_id",
}

CATALOG_ENTRIES = f"""(
    SELECT *, nullif({parse_digits("base_price_pence")}, 0) AS list_price_pence FROM catalog_products
    QUALIFY row_number() OVER (PARTITION BY product_sku ORDER BY doc_id) = 1)"""

CLICK_MESSAGES = f"""(
    SELECT * REPLACE ({to_utc("received_at")} AS received_at), {parse_timestamp("event_ts")} AS event_time,
        event_id IS NOT NULL AND row_number() OVER (PARTITION BY event_id ORDER BY received_at, message_no) > 1
            AS is_duplicate
    FROM (SELECT DISTINCT * FROM clickstream))"""

SCRAPED_FIELDS = """record_id competitor_id product_sku price_pence availability scraped_at currency promo_active?
    our_price_pence#"""
SCRAPED_PRICES = f"""(
    SELECT * REPLACE (
        nullif(if(contains(price_pence, '£'), {parse_pounds_to_pence("price_pence")}, {parse_digits("trim(price_pence, ' ')")}), 0)
            AS price_pence,
        {parse_valid_timestamp("scraped_at")} AS scraped_at)
    FROM {latest("competitor_prices", SCRAPED_FIELDS)})"""

IS_SENSOR_FAULT = """(reading IS NULL OR NOT isfinite(reading) OR reading IN (-999, 9999)
    OR coalesce(reading = 0 AND sensor_type IN ('temperature', 'humidity'), false))"""
IS_OVER_LIMIT = f"""(NOT {IS_SENSOR_FAULT}
    AND (sensor_type = 'temperature' AND reading > 25 OR sensor_type = 'humidity' AND reading > 70))"""


def _extract_event_parameter(key: str, value_field: str) -> str:
    return field(
        f"list_filter(parameters, lambda entry: {field('entry', 'key')} = '{key}')[1]",
        f"value.{value_field}",
    )


WEB_EVENT_ID = "user_pseudo_id, event_timestamp, event_name, event_bundle_sequence_id"
WEB_FIELDS = """user_pseudo_id event_timestamp# event_name event_bundle_sequence_id# traffic_source.medium
    traffic_source.source event_params*"""
WEB_EVENTS = f"""(
    SELECT * EXCLUDE (items), coalesce(list_filter(
        list_transform(json_extract({try_parse_json("items", "ARRAY")}, '$[*]'), lambda item: {field("item", "item_id")}),
        lambda sku: sku IS NOT NULL), []) AS item_skus
    FROM (
        SELECT {WEB_EVENT_ID}, medium, source, {parse_valid_epoch("event_timestamp", 1)} AS event_time,
            {_extract_event_parameter("page_location", "string_value")} AS page_location,
            {_extract_event_parameter("search_term", "string_value")} AS search_term,
            {_extract_event_parameter("engagement_time_msec", "int_value#")} AS engagement_time_msec,
            coalesce({_extract_event_parameter("value", "float_value%")}, {_extract_event_parameter("value", "int_value#")}) AS event_value,
            coalesce({parse_digits(_extract_event_parameter("transaction_id", "string_value"))},
                {_extract_event_parameter("transaction_id", "int_value#")}) AS order_id,
            {_extract_event_parameter("items", "string_value")} AS items
        FROM (SELECT *, json_extract(event_params, '$[*]') AS parameters FROM {records("web_events", WEB_FIELDS)}
              QUALIFY row_number() OVER (PARTITION BY {WEB_EVENT_ID} ORDER BY {LATEST_FILE_FIRST}) = 1)))"""
