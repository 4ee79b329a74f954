"""Reconcile expected order totals with the amounts captured by the payment provider."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, min_by, struct, when

from haberdash.functions.values import TOTAL_TYPE, first_match, or_zero, to_euros
from haberdash.operators.joins import lookup_join, union_all
from haberdash.payments.events import (
    CHECKOUT,
    SUCCESS,
    is_kind,
    get_order_events,
    parse_deliveries,
)
from haberdash.payments.state import get_referenced_orders
from haberdash.sources.shop import Shop
from haberdash.sources.storage import materialize


def reconcile_payments(events: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the expected amount, distinct payments and verdict per order number in the events.

    A success without an order number counts toward every order that was stored or checked out with
    its intent, regardless of arrival order. Failures do not reverse captured payments.
    """
    numbered_events = events.dropna(subset="order_number")
    stored_orders = get_referenced_orders(orders, numbered_events)
    first_charge = F.min(struct("seq", "amount")).alias("charge")
    charges = (
        events.filter(is_kind(SUCCESS))
        .dropna(subset=["intent", "amount"])
        .groupBy("order_number", "intent")
        .agg(first_charge)
    )
    checkouts = numbered_events.filter(is_kind(CHECKOUT))
    order_intents = union_all([stored_orders, checkouts]).select(
        "order_number", "intent"
    )
    unnumbered_charges = charges.filter(col("order_number").isNull()).drop(
        "order_number"
    )
    payments = (
        union_all(
            [
                charges.dropna(),
                lookup_join(order_intents, unnumbered_charges, "intent", "inner"),
            ]
        )
        .groupBy("order_number", "intent")
        .agg(F.min("charge").alias("charge"))
        .groupBy("order_number")
        .agg(
            count("*").alias("payments"),
            F.sum(to_euros("charge.amount")).alias("captured"),
        )
    )
    checkout_seq = when(is_kind(CHECKOUT) & col("amount").isNotNull(), col("seq"))
    quotes = numbered_events.groupBy("order_number").agg(
        min_by("amount", checkout_seq).alias("quoted")
    )

    verdict = first_match(
        (col("expected").isNull(), "no_order"),
        (col("payments") == 0, "unpaid"),
        (col("payments") > 1, "charged_twice"),
        (col("captured") != col("expected"), "mismatch"),
        otherwise="ok",
    )
    return (
        quotes.join(stored_orders, "order_number", "left")
        .join(payments, "order_number", "left")
        .select(
            "order_number",
            coalesce("total_amount", to_euros("quoted")).alias("expected"),
            or_zero("payments").alias("payments"),
            or_zero("captured").cast(TOTAL_TYPE).alias("captured"),
        )
        .withColumn("verdict", verdict)
    )


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the orders in the webhook feed that are unpaid, mismatched or double-charged."""
    shop = Shop.open(spark, data_dir)
    events = get_order_events(parse_deliveries(shop.deliveries))
    payment_events = materialize(
        events.select("seq", "kind", "order_number", "intent", "amount")
    )
    return reconcile_payments(payment_events, shop.orders)
