"""A small random shop dataset made up mostly of edge cases. All values, including garbled text, are synthetic.

Values are sampled from short lists to produce key collisions, timestamp ties and exact boundary values.
"""

import json
import random
from datetime import timedelta

from tests.support.builders import make_timestamp
from tillflow.sources.feeds import FEEDS, INVOICES
from tillflow.sources.tables import CLICK_TYPES

TICK = timedelta(microseconds=1)
SKUS = ["SKU-00001"] * 4 + [
    "SKU-00002",
    "SKU-00003",
    "SKU-00004",
    " sku-00002_old",
    "SKU-00001_OLD_OLD",
    "",
    "UNKNOWN",
]
AMOUNTS = [1, 5, 999, 1000, 1200, 200, 10_000_000, 10_000_001, 0, -7]
EMAILS = [
    "a@b.example",
    " A@B.Example ",
    "user@",
    "@b.example",
    "a@b",
    "a@.b",
    "a@b..",
    "a b@c.example",
    "É@b.example",
    "",
]
POSTCODES = [
    "AB1 2CD",
    " ab12cd",
    "A1A 1AA",
    "AB1  2CD",
    "AB1 2CD\n",
    "12345",
    "X" * 21,
]
PRICES = [
    "1000",
    "999",
    " 1000",
    "0",
    "-5",
    "POA",
    "£12.9",
    "12.50",
    " £3 ",
    "£0.00",
    "€1.10",
    "£1.234",
    "1" * 19,
]
BODIES = [
    *(
        "Great, GREAT but poor",
        "<b>superb</b> &amp;lt; 1 < 2",
        "broken\x00\tand\x7f faulty",
        "not lovely 😀",
        "<p",
    ),
    *("It was ...???", "???", " &nbsp; ", "", "[see note]", "true"),
]
STEPS = [
    "view_item",
    "add_to_cart",
    "view_cart",
    "begin_checkout",
    "add_payment_info",
    "purchase",
]
CHOICES = {
    "product_sku": SKUS,
    "currency": ["GBP"] * 4 + ["gbp", "EUR", "USD", "POUND"],
    "order_status": [
        "shipped",
        "delivered",
        "delivered",
        " Shipped",
        "pending",
        "UNKNOWN",
    ],
    "payment_status": ["succeeded", "FAILED", "UNKNOWN"],
    "payment_method": ["card", "Card"],
    "account_status": ["active", "active", "Active ", "closed", "gone"],
    "status": [
        "succeeded",
        "succeeded",
        "failed",
        "disputed",
        "delivered",
        "delivered",
        "exception",
        "ACTIVE",
        "active",
    ],
    "quantity": [1, 2, 998, 999, 0, -1],
    "rating": [1, 2, 3, 4, 5],
    "email": EMAILS,
    "customer_email": [*EMAILS, "1a@b.example"],
    "recipient": EMAILS,
    "postcode": POSTCODES,
    "shipping_postcode": POSTCODES,
    "base_price_pence": ["1000", "1000", *PRICES],
    "body": BODIES,
    "label_url": [
        "https://x.example/1",
        "http://",
        "https://x.example/a b",
        "ftp://x.example",
        "https://é.example",
    ],
    "handle": ["sku_00001", "sku_00002", "sku_00009", "SKU_00001", "sku_1"],
    "image_format": ["jpg", "webp", "JPG", "exe"],
    "width_px": [799, 800, 800, 0],
    "height_px": [800, 4000, 1, -1],
    "s3_size_bytes": [0, 1, 1_000_000_000, 1_000_000_001],
    "delivery_status": ["delivered"] * 3 + ["bounced", "complained", "Bounced"],
    "bounce_type": ["Permanent", "Transient", "permanent"],
    "event_name": [*STEPS, "purchase", "session_start", "session_start", "page_view"],
    "sale_status": ["refunded", "cancelled", "completed", "pending", "Pending", "lost"],
    "sale_amount_gbp": [
        12.99,
        0.004,
        100000.0,
        100000.01,
        -1.0,
        float("nan"),
        float("inf"),
        1e300,
    ],
    "change_type": ["price", "stock", "status", "Price"],
    "attributes": [
        '{"b": true, "a": -1.5, "é": null, "c": "x 7"}',
        "{}",
        "[1]",
        '{"a": 1',
        '{"a": 1} x',
    ],
    "sensor_type": ["temperature", "humidity", "weight", "Temperature"],
    "reading": [
        25.0,
        25.5,
        70.0,
        70.5,
        0.0,
        -0.0,
        -999.0,
        9999.0,
        float("nan"),
        float("inf"),
        18.25,
    ],
    "log_level": ["INFO", "ERROR", "error"],
    "http_status": [200, 499, 500, 599, 600],
    "message": [
        "GET /a?x=1 200 12ms",
        "GET /a 503 7ms",
        "POST / 200 0ms",
        "get /a 200 1ms",
        "GET /a 200 1ms\n",
    ],
}
EVENT_TYPES = {
    "clickstream": [*CLICK_TYPES, *["purchase"] * 4, "Purchase", "", "a/b=c"],
    "email_events": [
        "marketing_weekly",
        "marketing_promo",
        "marketing_promo",
        "password_reset",
        "order_confirmation",
    ],
    "order.events": [
        f"order.{step}"
        for step in "placed confirmed shipped delivered cancelled refunded lost".split()
    ],
}
RECORD_IDS = {feed.key[0] for feed in FEEDS.values() if len(feed.key) == 1} | {
    "log_id",
    "sale_id",
    "session_id",
}
NON_NULL_COLUMNS = """customer_id order_id email account_status order_status payment_status currency total_amount_pence
    amount_pence unit_price_pence product_sku warehouse_id created_at updated_at quantity quantity_available
    quantity_reserved quantity_on_order reorder_threshold reorder_quantity""".split()
MISTYPED_VALUES = [True, {"a": 1}, [1], "word", 12, None]
