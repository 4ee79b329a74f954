"""Build orders and order lines from order-creating payment events."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    get,
    lit,
    posexplode_outer,
    regexp_extract,
    split,
    struct,
    when,
)

from haberdash.catalog.tables import resolve_products
from haberdash.functions import json_values as js
from haberdash.functions.values import first_match, to_euros, translate
from haberdash.payments.events import CHECKOUT, is_kind
from haberdash.payments.state import (
    PAYMENT_STATUS_BY_EVENT,
    STATE_FIELDS,
    ORDER_STATUS_BY_EVENT,
)
from haberdash.vocabulary import STOCK_PRECEDENCE

DEFAULT_PAYMENT_METHOD = "card"

# Event fields used to populate a new order.
ORDER_FIELDS = (
    *STATE_FIELDS,
    "object_id",
    "name",
    "phone",
    "address",
    "shipping_rate",
    "shipping_method",
    "payment_method",
)


def orders_from_events(
    creation_events: DataFrame, users: DataFrame | None = None
) -> DataFrame:
    """Build one order per creation event, with the event's seq and session_id but no order id.

    The buyer is the event's user_id. If `users` is provided, events without a user_id are matched
    to an account by email.
    """
    if users is not None:
        accounts = users.select("email", col("id").alias("account_id"))
        matched = creation_events.join(accounts, "email", "left")
        creation_events = matched.withColumn(
            "user_id", coalesce("user_id", "account_id")
        )

    address = col("address")
    name_parts = split(coalesce("name", lit("")), " ", 2)
    has_address = concat(
        address["line1"], address["city"], address["postal_code"]
    ).isNotNull()
    delivery_type = coalesce("shipping_rate", "shipping_method").alias("delivery_type")
    shipping_info = struct(
        name_parts[0].alias("first_name"),
        coalesce(get(name_parts, 1), lit("")).alias("last_name"),
        "email",
        "phone",
        address["line1"].alias("address"),
        address["line2"].alias("address_line2"),
        *(address[field].alias(field) for field in ("city", "postal_code", "country")),
        has_address.alias("has_address"),
        lit("shipping").alias("address_type"),
        has_address.alias("is_valid"),
        delivery_type,
    )
    payment_data = struct(
        col("intent").alias("payment_intent_id"),
        col("email").alias("customer_email"),
        address.alias("customer_address"),
        coalesce("payment_method", lit(DEFAULT_PAYMENT_METHOD)).alias("payment_method"),
        delivery_type,
    )
    return creation_events.select(
        "order_number",
        "seq",
        when(is_kind(CHECKOUT), col("object_id")).alias("session_id"),
        "user_id",
        to_euros("amount").alias("total_amount"),
        translate("kind", ORDER_STATUS_BY_EVENT).alias("status"),
        translate("kind", PAYMENT_STATUS_BY_EVENT).alias("payment_status"),
        shipping_info.alias("shipping_info"),
        payment_data.alias("payment_data"),
        struct("email", "address").alias("customer_info"),
        "shipping_method",
        col("received_at").alias("created_at"),
    )


def items_from_events(creation_events: DataFrame, products: DataFrame) -> DataFrame:
    """Explode each order-creating checkout's item list into rows priced from the catalog.

    An item's id starts with its product id, as in '72-M-Noir'. Its variant is a JSON object or a
    JSON-encoded string. `problem` is null for valid items; an unparseable list yields a single row.
    """
    checkouts = creation_events.filter(is_kind(CHECKOUT) & col("items").isNotNull())
    item = col("item")
    raw_variant = js.member(item, "variant")
    leading_digits = regexp_extract(js.as_label(js.member(item, "id")), r"\A[0-9]+", 0)
    items = (
        checkouts.select(
            "seq", "order_number", js.elements(js.parse("items")).alias("list")
        )
        .select(
            "seq",
            "order_number",
            col("list").isNull().alias("unreadable"),
            posexplode_outer("list").alias("pos", "item"),
        )
        .filter(col("unreadable") | col("pos").isNotNull())
        .withColumn(
            "variant", coalesce(js.parse(js.as_string(raw_variant)), raw_variant)
        )
        .select(
            "seq",
            "order_number",
            "pos",
            leading_digits.try_cast("bigint").alias("product_id"),
            js.as_int(js.member(item, "quantity")).alias("quantity"),
            js.as_string(js.member(col("variant"), "size")).alias("size"),
            js.as_string(js.member(col("variant"), "color")).alias("color"),
        )
    )
    item_error = first_match(
        (col("pos").isNull(), "unreadable_list"),
        (col("product_id").isNull(), "bad_id"),
        (col("source_table").isNull(), "no_product"),
        (col("quantity").isNull(), "bad_quantity"),
    )
    resolved = resolve_products(items, products, STOCK_PRECEDENCE, ["name", "price"])
    return resolved.withColumnRenamed("name", "product_name").withColumn(
        "problem", item_error
    )
