"""Declarative definitions of the file feeds: their source folders and flattened record columns."""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from tillflow.functions.json_values import (
    Field,
    declare_fields,
    boolean_fields,
    integers,
    double_fields,
    string_fields,
)

# Sort columns that define delivery order. The last record for each key is its current version.
FILE_ORDER = ("modified_at", "path", "record_no")
DEFAULT_SUFFIXES = (".json",)


@dataclass(frozen=True)
class Feed:
    """Configuration and schema for a file feed.

    `standard` lists the columns of the feed's standard Bronze view. `further` lists additional columns stored for
    downstream layers. `array` names the JSON envelope's record array, and `count_field` its declared record count.
    """

    name: str
    folder: str
    standard: list[Field]
    further: list[Field] = field(default_factory=list)
    key: tuple[str, ...] = ()
    suffixes: tuple[str, ...] = DEFAULT_SUFFIXES
    hourly: bool = False
    array: str | None = None
    count_field: str = "count"

    @property
    def fields(self) -> list[Field]:
        return self.standard + self.further

    @property
    def is_graphql(self) -> bool:
        """Whether the feed uses the GraphQL layout: an `edges` array with each record wrapped in a `node`."""
        return self.array == "edges"

    def narrowed(self, *columns: str) -> Feed:
        """Return a copy pruned to the key and the given columns, so decoding skips all other fields."""
        fields_by_name = {field.name: field for field in self.fields}
        return replace(
            self,
            standard=[
                fields_by_name[name] for name in dict.fromkeys([*self.key, *columns])
            ],
            further=[],
        )


def _build_struct(**field_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in field_types.items()]
    )


TEXT = StringType()
INTEGER = LongType()
NUMBER = DoubleType()
REFUND = _build_struct(
    id=TEXT, amount=INTEGER, status=TEXT, reason=TEXT, created=INTEGER
)
VARIANT_EDGE = _build_struct(
    node=_build_struct(
        id=TEXT, sku=TEXT, price=TEXT, inventoryQuantity=INTEGER, barcode=TEXT
    )
)
COLLECTION_EDGE = _build_struct(node=_build_struct(title=TEXT))
EVENT_PARAMETER = _build_struct(
    key=TEXT,
    value=_build_struct(string_value=TEXT, int_value=INTEGER, float_value=NUMBER),
)

CHARGES = Feed(
    name="charges",
    folder="charges",
    hourly=True,
    array="charges",
    key=("charge_id",),
    standard=[
        *string_fields("payment_intent_id"),
        *integers("amount", "amount_captured", "amount_refunded"),
        *string_fields("currency", "status"),
        *boolean_fields("captured"),
        *string_fields("description"),
        *integers("created"),
        *string_fields(
            "created_at",
            customer_id="metadata.customer_id",
            order_id="metadata.order_id",
        ),
        *string_fields("failure_code", "failure_message"),
        *boolean_fields("livemode", "paid"),
        *string_fields(
            billing_email="billing_details.email",
            billing_name="billing_details.name",
            billing_city="billing_details.address.city",
            billing_country="billing_details.address.country",
            billing_postcode="billing_details.address.postal_code",
            dispute_id="dispute.id",
        ),
        *integers(dispute_amount="dispute.amount"),
        *string_fields(dispute_reason="dispute.reason"),
    ],
    further=[
        *string_fields(
            "object",
            "receipt_url",
            "source",
            charge_id="id",
            dispute_status="dispute.status",
        ),
        *string_fields(
            billing_line1="billing_details.address.line1",
            method="payment_method_details.type",
            card_brand="payment_method_details.card.brand",
            card_last4="payment_method_details.card.last4",
            card_country="payment_method_details.card.country",
            card_funding="payment_method_details.card.funding",
            card_cvc_check="payment_method_details.card.cvc_check",
        ),
        *integers(
            card_exp_month="payment_method_details.card.exp_month",
            card_exp_year="payment_method_details.card.exp_year",
        ),
        *declare_fields(ArrayType(REFUND), "refunds"),
    ],
)

SHIPMENTS = Feed(
    name="shipments",
    folder="shipments",
    array="items",
    key=("shipment_id",),
    standard=[
        *string_fields("shipment_id"),
        *integers("order_id"),
        *string_fields("carrier", "service", source="_source"),
        *string_fields(
            "created_at",
            "shipped_at",
            "delivered_at",
            "estimated_delivery",
            "label_url",
        ),
        *string_fields(
            shipping_city="shipping_address.city",
            shipping_country="shipping_address.country",
        ),
    ],
    further=[
        *string_fields("tracking_number", "status"),
        *string_fields(
            shipping_line1="shipping_address.line1",
            shipping_postcode="shipping_address.postcode",
        ),
        *integers("weight_grams"),
    ],
)

STORE_PRODUCTS = Feed(
    name="store_products",
    folder="storefront",
    array="edges",
    key=("shopify_id",),
    standard=[
        *string_fields(shopify_id="id"),
        *string_fields("handle", product_type="productType"),
        *string_fields("status", source="_source"),
    ],
    further=[
        *string_fields(
            "title", "vendor", created_at="createdAt", updated_at="updatedAt"
        ),
        *declare_fields(ArrayType(TEXT), "tags"),
        *declare_fields(ArrayType(VARIANT_EDGE), variants="variants.edges"),
        *declare_fields(ArrayType(COLLECTION_EDGE), collections="collections.edges"),
    ],
)

DISCOUNTS = Feed(
    name="discounts",
    folder="storefront",
    array="edges",
    key=("shopify_id",),
    standard=[
        *string_fields(shopify_id="id"),
        *string_fields("title", "code", "status"),
        *double_fields("percentage_off"),
        *integers("usage_count"),
        *boolean_fields("applies_once_per_customer"),
        *string_fields("created_at", source="_source"),
    ],
    further=string_fields("ends_at"),
)

INVOICES = Feed(
    name="invoices",
    folder="invoices",
    suffixes=(".json", ".xml"),
    array="invoices",
    key=("invoice_number",),
    standard=[
        *string_fields("invoice_number"),
        *integers("order_id"),
        *string_fields("invoice_date", "due_date", "status", "currency"),
        *integers("subtotal_pence", "tax_pence", "total_pence"),
        *string_fields(
            "cost_centre", "gl_account", "payment_terms", "vendor_id", "vendor_name"
        ),
        *string_fields(source="_source", format="_format"),
    ],
)

REVIEWS = Feed(
    name="reviews",
    folder="feedback",
    array="records",
    key=("record_id",),
    standard=[
        *string_fields(record_id="review_id"),
        *integers("order_id"),
        *string_fields("product_sku"),
        *integers("customer_id", "rating"),
        *string_fields("title", "body"),
        *integers("helpful_votes"),
        *boolean_fields("verified_purchase"),
        *string_fields("created_at", "record_type", source="_source"),
    ],
)

TICKETS = Feed(
    name="tickets",
    folder="feedback",
    array="records",
    key=("record_id",),
    standard=[
        *string_fields(record_id="ticket_id"),
        *integers("order_id", "customer_id"),
        *string_fields(title="subject"),
        *string_fields(
            "body",
            "status",
            "priority",
            "category",
            "channel",
            "agent_id",
            "created_at",
            "resolved_at",
        ),
        *string_fields("record_type", source="_source"),
    ],
)

IMAGE_EVENTS = Feed(
    name="image_events",
    folder="images",
    hourly=True,
    array="events",
    key=("event_id",),
    standard=[
        *string_fields(
            "event_id",
            "event_type",
            "event_source",
            "event_time",
            "product_sku",
            "image_format",
        ),
        *string_fields("image_position", "colour_space"),
        *integers("dpi", "height_px", "width_px"),
        *double_fields("compression_ratio"),
        *boolean_fields(
            "has_alpha", "has_white_background", "is_valid_format", "meets_min_size"
        ),
    ],
    further=[
        *string_fields(
            "s3_bucket",
            "s3_key",
            "s3_etag",
            "s3_content_type",
            "upload_source",
            "uploaded_by",
        ),
        *string_fields("thumbnail_key", "processing_status", "processing_error"),
        *integers("s3_size_bytes"),
    ],
)

COMPETITOR_PRICES = Feed(
    name="competitor_prices",
    folder="competitors",
    array="records",
    key=("record_id",),
    standard=[
        *string_fields("product_sku", "product_title"),
        *integers("our_price_pence"),
        *string_fields(
            "competitor_id",
            "competitor_name",
            "competitor_domain",
            "competitor_sku",
            "price_pence",
        ),
        *double_fields("price_difference_pct"),
        *string_fields("currency", "availability"),
        *boolean_fields("promo_active"),
        *string_fields(source="_source"),
    ],
    further=[
        *string_fields("record_id", "scraped_at", "url", "promo_text"),
        *double_fields("rating"),
        *integers("review_count"),
    ],
)

WEB_EVENTS = Feed(
    name="web_events",
    folder="web",
    array="events",
    count_field="event_count",
    key=("user_pseudo_id", "event_timestamp", "event_name", "event_bundle_sequence_id"),
    standard=[
        *string_fields("event_name", "event_date"),
        *integers("event_timestamp"),
        *double_fields("event_value_in_usd"),
        *integers("event_bundle_sequence_id"),
        *string_fields("platform", "stream_id", "user_id", "user_pseudo_id"),
        *string_fields(
            device_browser="device.browser",
            device_category="device.category",
            device_language="device.language",
            device_os="device.operating_system",
            geo_city="geo.city",
            geo_country="geo.country",
            traffic_medium="traffic_source.medium",
            traffic_source="traffic_source.source",
        ),
        *double_fields(user_ltv_revenue="user_ltv.revenue"),
        *string_fields(user_ltv_currency="user_ltv.currency"),
        *declare_fields(ArrayType(EVENT_PARAMETER), "event_params"),
    ],
)

EMAIL_EVENTS = Feed(
    name="email_events",
    folder="emails",
    hourly=True,
    array="events",
    key=("message_id",),
    standard=[
        *string_fields(
            "message_id", "event_type", "sent_at", "delivered_at", "delivery_status"
        ),
        *integers("customer_id", "order_id"),
        *string_fields(
            "recipient",
            "sender",
            "subject",
            "ses_message_id",
            "ses_region",
            "sending_account_id",
        ),
        *string_fields(
            "configuration_set",
            bounce_type="bounce.bounce_type",
            bounce_subtype="bounce.bounce_subtype",
            bounced_at="bounce.bounced_at",
            bounce_status="bounce.status",
            complaint_type="complaint.complaint_type",
            complained_at="complaint.complained_at",
            complaint_feedback_id="complaint.feedback_id",
        ),
        *boolean_fields(
            clicked="engagement.clicked",
            opened="engagement.opened",
            unsubscribed="engagement.unsubscribed",
        ),
    ],
)

SUPPLIER_CATALOGS = Feed(
    name="supplier_catalogs",
    folder="suppliers",
    suffixes=(".csv", ".xlsx"),
    standard=[
        *string_fields(
            "product_sku",
            "product_name",
            "unit_cost_gbp",
            "stock_qty",
            "lead_days",
            "ean",
        ),
        *string_fields("rrp_gbp", "warehouse", "updated_date", "file_format"),
    ],
    further=[*declare_fields(ArrayType(TEXT), "cells"), *boolean_fields("is_short")],
)

PARTNER_DROPS = Feed(
    name="partner_drops",
    folder="partners",
    suffixes=(".parquet", ".avro"),
    key=("sale_id",),
    standard=[
        *string_fields(
            "partner_id", "partner_name", "partner_type", "sale_id", "product_sku"
        ),
        *double_fields("sale_amount_gbp", "commission_gbp"),
        *string_fields(
            "currency",
            "sale_status",
            "channel",
            "customer_email",
            "sale_date",
            "created_at",
            "updated_at",
        ),
        *string_fields("click_id", "campaign_id"),
        *boolean_fields("is_first_purchase"),
    ],
)

LOG_BATCHES = Feed(
    name="log_batches",
    folder="logs",
    hourly=True,
    suffixes=(".gz",),
    standard=[
        *string_fields("line_format"),
        *declare_fields(TimestampType(), "logged_at"),
        *string_fields("log_level", "source", "message"),
    ],
)

FEEDBACK = {"review": REVIEWS, "ticket": TICKETS}

FEEDS = {
    feed.name: feed
    for feed in (
        CHARGES,
        SHIPMENTS,
        STORE_PRODUCTS,
        DISCOUNTS,
        INVOICES,
        REVIEWS,
        TICKETS,
        IMAGE_EVENTS,
        COMPETITOR_PRICES,
        WEB_EVENTS,
        EMAIL_EVENTS,
        SUPPLIER_CATALOGS,
        PARTNER_DROPS,
        LOG_BATCHES,
    )
}
