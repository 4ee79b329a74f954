"""Point-in-time order lookups on a timeline where orders are created, updated and deleted."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, struct, when

from haberdash.functions.values import is_true, index_in, translate
from haberdash.operators.joins import (
    semi_join,
    lookup_join,
    union_with_label,
    union_all,
)
from haberdash.operators.running import (
    last_before,
    with_row_numbers,
    sum_before,
    with_running_aggregates,
)
from haberdash.orders.access import with_order
from haberdash.orders.status import TRACKING_FIELDS, status_outcome
from haberdash.payments.events import FAILURE, SUCCESS, is_kind
from haberdash.payments.state import ORDER_STATUS_BY_EVENT, assign_events
from haberdash.sources.storage import materialize


def merge_feeds(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Assign a 1-based `step` to the rows of all feeds, ordered by seq and then by feed order."""
    combined = union_with_label(
        {name: rows.select("seq", "kind") for name, rows in feeds.items()}, "feed"
    )
    numbered = with_row_numbers(
        combined, ["seq", index_in("feed", list(feeds))], name="step"
    )
    return numbered.select("step", "feed", "seq", "kind")


def find_events_affected_by_deletes(
    delete_candidates: DataFrame, events: DataFrame, orders: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the events that deleting these order numbers could affect, and their stored orders.

    A deletion affects events with its order number, and events without a number whose payment
    intent may belong to that order. Every other order number that may hold such an intent is also
    included, so each event gets the same assignment in this subset as in the full dataset.
    """
    stored_intents = orders.select(
        "order_number", col("payment_data.payment_intent_id").alias("intent")
    )
    order_intents = stored_intents.unionByName(
        events.select(stored_intents.columns)
    ).dropna()
    released_intents = semi_join(order_intents, delete_candidates, "order_number")
    intent_only_events = materialize(
        semi_join(events.filter(isnull("order_number")), released_intents, "intent")
    )
    related_orders = semi_join(order_intents, intent_only_events, "intent")
    order_numbers = materialize(
        union_all([delete_candidates, related_orders]).select("order_number")
    )
    return (
        materialize(
            semi_join(events, order_numbers, "order_number").unionByName(
                intent_only_events
            )
        ),
        materialize(semi_join(orders, order_numbers, "order_number")),
    )


def assign_between_deletions(
    events: DataFrame, orders: DataFrame, deletions: DataFrame
) -> DataFrame:
    """Run `assign_events`, allowing reuse of a number after each (order_number, seq) deletion.

    Each generation (`life`) of an order number is treated as a separate key. A deletion is modeled
    as a failure event without a payment intent, which clears the deleted order's intent.
    """

    def versioned_key(generation: Column) -> Column:
        key = struct("order_number", generation.cast("bigint").alias("life"))
        return when(col("order_number").isNotNull(), key)

    tombstones = deletions.withColumns({"kind": lit(FAILURE), "ends": lit(1)})
    versioned_events = with_running_aggregates(
        union_all([events, tombstones]),
        ["seq"],
        ["order_number"],
        life=sum_before("ends"),
    )
    assigned = assign_events(
        versioned_events.withColumn("order_number", versioned_key(col("life"))),
        orders.withColumn("order_number", versioned_key(lit(0))),
    )
    unversioned_columns = {
        "order_number": col("order_number.order_number"),
        "order": col("order").withField(
            "order_number", col("order.order_number.order_number")
        ),
    }
    return (
        assigned.filter(col("ends").isNull())
        .withColumns(unversioned_columns)
        .drop("ends", "life")
    )


def with_point_in_time_order(
    requests: DataFrame, orders: DataFrame, users: DataFrame, payments: DataFrame
) -> DataFrame:
    """Apply `with_order`, using the order's owner and status as of each request."""
    enriched = with_order(requests, orders, users, *TRACKING_FIELDS, "created_seq")
    return _with_point_in_time_status(
        _with_point_in_time_owner(enriched, payments), payments
    )


def nullify_deleted_orders(requests: DataFrame, cancelled: DataFrame) -> DataFrame:
    """Set `order` to null in requests that come after the order's cancellation."""
    is_deleted = is_true(col("cancelled_seq") < col("seq"))
    return (
        lookup_join(
            requests, cancelled.withColumnRenamed("seq", "cancelled_seq"), "order_id"
        )
        .withColumn("order", when(~is_deleted, col("order")))
        .drop("cancelled_seq")
    )


def _with_point_in_time_owner(requests: DataFrame, payments: DataFrame) -> DataFrame:
    """Null out orders that do not exist yet, and authorize the user who paid for a guest order."""
    payers = (
        payments.filter(is_kind(SUCCESS) & col("user_id").isNotNull())
        .groupBy(col("order.id").alias("order_id"))
        .agg(F.min(struct("seq", "user_id")).alias("payer"))
    )
    has_paid = (col("payer.seq") < col("seq")) & (
        col("payer.user_id") == col("user_id")
    )
    as_of_columns = {
        "authorized": col("authorized")
        | is_true(col("order.user_id").isNull() & has_paid),
        "order": when(~is_true(col("order.created_seq") > col("seq")), col("order")),
    }
    return (
        lookup_join(requests, payers, "order_id")
        .withColumns(as_of_columns)
        .drop("payer")
    )


def _with_point_in_time_status(requests: DataFrame, payments: DataFrame) -> DataFrame:
    """Replace the stored `order.status` with the status in effect just before each request."""
    is_applied = is_kind("status") & (status_outcome() == "applied")
    request_updates = requests.withColumn(
        "new_status", when(is_applied, col("args.status"))
    )
    payment_updates = payments.select(
        "seq",
        col("order.id").alias("order_id"),
        translate("kind", ORDER_STATUS_BY_EVENT).alias("new_status"),
    )
    status_history = with_running_aggregates(
        union_all([request_updates, payment_updates.dropna()]),
        ["seq"],
        ["order_id"],
        met=last_before("new_status"),
    )
    order = col("order").withField("status", coalesce("met", "order.status"))
    request_rows = status_history.dropna(subset="kind")
    return request_rows.withColumn("order", order).select(requests.columns)
