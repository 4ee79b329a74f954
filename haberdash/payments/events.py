"""Parse raw webhook deliveries.

A delivery is valid if its body is a JSON object with a non-empty id and type. The provider may
deliver an event many times: the delivery with the lowest seq is kept, and the others are replays.
A field that is missing, null, empty or malformed is parsed as null.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    nullif,
    regexp_extract,
    struct,
    timestamp_seconds,
    to_json,
    when,
)

from haberdash.functions import json_values as js
from haberdash.functions.values import (
    TOTAL_TYPE,
    compute_once,
    non_empty,
    or_zero,
    to_euros,
    translate,
    utc_hour,
)
from haberdash.operators.joins import with_first_seq
from haberdash.operators.paging import top_k_rows

CHECKOUT = "checkout"
SUCCESS = "success"
FAILURE = "failure"

# Maps the provider's order-related event types to event kinds.
EVENT_KINDS = {
    "checkout.session.completed": CHECKOUT,
    "payment_intent.succeeded": SUCCESS,
    "payment_intent.payment_failed": FAILURE,
}
ADDRESS_FIELDS = ("line1", "line2", "city", "postal_code", "country")
AMOUNT_DIGITS = 10
EPOCH_DIGITS = 11

# JSON paths of the string fields to extract, relative to the event's `data.object`.
_STRING_JSON_PATHS = (
    "id",
    "payment_intent",
    "customer_email",
    "receipt_email",
    "payment_method_types[0]",
    "shipping_rate.display_name",
    "last_payment_error.message",
    *(f"customer_details.{key}" for key in ("email", "name", "phone")),
    *(f"metadata.{key}" for key in ("order_number", "shipping_method", "items")),
    *(f"metadata.{key}" for key in ("user_id", "user_name", "account_email")),
    *(f"shipping_details.address.{field}" for field in ADDRESS_FIELDS),
)


def is_kind(*kinds: str) -> Column:
    return col("kind").isin(*kinds)


def parse_deliveries(raw_df: DataFrame) -> DataFrame:
    """Add the parsed event fields to each delivery. Stateless, so it also works on a stream.

    `kind` is checkout, success, failure, ignored or invalid. `amount` is in cents, `intent` is
    the event's payment intent, and `email` is the address for the confirmation.
    """
    document = col("document")
    data_object = col("subject")
    column_by_path = {path: f"_text_{i}" for i, path in enumerate(_STRING_JSON_PATHS)}

    def get_string(path: str) -> Column:
        return col(column_by_path[path])

    def parse_cents(path: str) -> Column:
        return js.as_whole_number(js.member(data_object, path), AMOUNT_DIGITS)

    is_valid = col("event_id").isNotNull() & col("event_type").isNotNull()
    created_epoch = js.as_whole_number(js.member(document, "created"), EPOCH_DIGITS)
    event_kind = coalesce(translate("event_type", EVENT_KINDS), lit("ignored"))
    documents = raw_df.withColumn("document", compute_once(js.parse("body")))
    envelopes = _extract_string_fields(
        documents, document, {"id": "event_id", "type": "event_type"}
    ).select(
        *raw_df.columns,
        when(is_valid, col("event_id")).alias("event_id"),
        when(is_valid, col("event_type")).alias("event_type"),
        when(is_valid, timestamp_seconds(created_epoch)).alias("event_time"),
        when(is_valid, event_kind).otherwise("invalid").alias("kind"),
        when(is_valid, js.member(document, "data.object")).alias("subject"),
    )

    is_checkout = is_kind(CHECKOUT)
    buyer_email = coalesce(
        nullif(get_string("metadata.account_email"), lit("null")),
        get_string("customer_details.email"),
        get_string("customer_email"),
    )
    address_cols = (
        get_string(f"shipping_details.address.{field}").alias(field)
        for field in ADDRESS_FIELDS
    )
    fields = {
        "object_id": get_string("id"),
        "intent": when(is_checkout, get_string("payment_intent")).otherwise(
            get_string("id")
        ),
        "amount": when(is_checkout, parse_cents("amount_total")).otherwise(
            parse_cents("amount")
        ),
        "order_number": get_string("metadata.order_number"),
        "user_id": regexp_extract(
            get_string("metadata.user_id"), r"\A[0-9]+\z", 0
        ).try_cast("bigint"),
        "email": when(is_checkout, buyer_email).otherwise(get_string("receipt_email")),
        "name": coalesce(
            get_string("metadata.user_name"), get_string("customer_details.name")
        ),
        "phone": get_string("customer_details.phone"),
        "address": struct(*address_cols),
        "shipping_rate": get_string("shipping_rate.display_name"),
        "shipping_method": get_string("metadata.shipping_method"),
        "payment_method": get_string("payment_method_types[0]"),
        "items": get_string("metadata.items"),
        "error": get_string("last_payment_error.message"),
        "metadata": to_json(js.member(data_object, "metadata")),
    }
    parsed = _extract_string_fields(envelopes, data_object, column_by_path).withColumns(
        fields
    )
    return parsed.drop("subject", *column_by_path.values())


def _extract_string_fields(
    df: DataFrame, json_col: Column, column_by_path: Mapping[str, str]
) -> DataFrame:
    """Extract the non-empty string at each JSON path into the column named in `column_by_path`.

    Spark repeats an expression in every branch that uses it, so each step is a separate projection.
    """
    return (
        df.withColumns(
            {name: js.member(json_col, path) for path, name in column_by_path.items()}
        )
        .withColumns(
            {name: js.as_string(col(name)) for name in column_by_path.values()}
        )
        .withColumns({name: non_empty(name) for name in column_by_path.values()})
    )


def deduplicate_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return one row per event id, keeping the delivery with the lowest seq."""
    return top_k_rows(
        deliveries.dropna(subset="event_id"), ["seq"], 1, ["event_id"]
    ).drop("position")


def get_order_events(deliveries: DataFrame) -> DataFrame:
    """Return the deduplicated checkout, success and failure events."""
    return deduplicate_deliveries(deliveries).filter(is_kind(*EVENT_KINDS.values()))


def route_deliveries(deliveries: DataFrame) -> DataFrame:
    """Add `route`: 'replay' if the event was delivered before, otherwise the delivery's kind."""
    route = when(col("first_seq") < col("seq"), "replay").otherwise(col("kind"))
    ranked = with_first_seq(deliveries, col("event_id").isNotNull(), "event_id")
    return ranked.withColumn("route", route).drop("first_seq")


def hourly_totals(events: DataFrame, weight: Column | int = 1) -> DataFrame:
    """Aggregate event counts by kind, and captured revenue, per UTC hour of event time.

    Each event is counted `weight` times, so a weight of -1 retracts it.
    """

    def weighted_sum(kind: str, value: Column) -> Column:
        return or_zero(F.sum(when(is_kind(kind), value * weight)))

    amount_cents = col("amount").cast("decimal(10,0)")
    return (
        events.dropna(subset="event_time")
        .groupBy(utc_hour("event_time").alias("hour_start"))
        .agg(
            weighted_sum(CHECKOUT, lit(1)).alias("checkouts"),
            weighted_sum(SUCCESS, lit(1)).alias("successes"),
            weighted_sum(FAILURE, lit(1)).alias("failures"),
            to_euros(weighted_sum(SUCCESS, amount_cents), TOTAL_TYPE).alias("captured"),
        )
    )
