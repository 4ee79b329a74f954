"""Derive order state from payment events using set-based operations.

In seq order, a checkout or a success with an amount creates an order if its number is not yet
known. A success marks its order paid, a failure cancels it, and each sets the payment intent that
the order holds. A success without an order number goes to the order holding its intent at that seq.

Such a success never changes which order holds which intent. The intervals during which each order
holds an intent can therefore be derived from the events with an order number alone, and the
remaining successes are matched against those intervals afterwards.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    desc_nulls_last,
    from_json,
    lit,
    min_by,
    struct,
    when,
)

from haberdash.functions.values import first_match, is_true, to_euros, translate
from haberdash.operators.changes import update_from
from haberdash.operators.joins import anti_join, semi_join, lookup_join, union_all
from haberdash.operators.paging import top_k_rows
from haberdash.operators.ranges import min_over_covering_ranges
from haberdash.operators.running import last_before, with_running_aggregates
from haberdash.payments.events import CHECKOUT, FAILURE, SUCCESS, is_kind
from haberdash.sources.schemas import PAYMENT_DATA
from haberdash.sources.storage import materialize

# Event columns that `assign_events` requires in addition to seq, kind, order_number and amount.
STATE_FIELDS = ("intent", "user_id", "email")

ORDER_STATUS_BY_EVENT = {
    CHECKOUT: "pending",
    SUCCESS: "processing",
    FAILURE: "cancelled",
}
PAYMENT_STATUS_BY_EVENT = {CHECKOUT: "authorized", SUCCESS: "paid", FAILURE: "failed"}


def get_candidate_order_numbers(events: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the events' order numbers, plus those stored with an unnumbered event's intent."""
    order_intents = orders.select(
        "order_number", col("payment_data.payment_intent_id").alias("intent")
    )
    matched_by_intent = semi_join(
        order_intents, events.filter(col("order_number").isNull()), "intent"
    )
    return union_all([events, matched_by_intent]).select("order_number")


def get_referenced_orders(orders: DataFrame, events: DataFrame) -> DataFrame:
    """Return the stored orders that the events reference, keeping the lowest id per order number."""
    referenced = semi_join(orders, events, "order_number").select(
        "order_number",
        "id",
        "user_id",
        "total_amount",
        col("payment_data.payment_intent_id").alias("intent"),
        "shipping_info.email",
    )
    return top_k_rows(referenced, ["id"], 1, ["order_number"]).drop("position")


def get_creation_events(events: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the first event that can create each order number that is not already stored."""
    candidates = events.filter(is_kind(CHECKOUT, SUCCESS)).dropna(
        subset=["order_number", "amount"]
    )
    first_events = top_k_rows(candidates, ["seq"], 1, ["order_number"]).drop("position")
    return anti_join(
        first_events, semi_join(orders, candidates, "order_number"), "order_number"
    )


def assign_events(events: DataFrame, orders: DataFrame) -> DataFrame:
    """Annotate each event with either the `order` that it applies to or a rejection `reason`.

    `order` is a struct of the order as stored or as created: order_number, id (null unless
    stored), created_seq (null if stored), user_id, total_amount, intent and email.
    """
    created_orders = get_creation_events(events, orders).select(
        "order_number",
        col("seq").alias("created_seq"),
        "user_id",
        to_euros("amount").alias("total_amount"),
        "intent",
        "email",
    )
    is_unnumbered = col("order_number").isNull()
    stored_orders = get_referenced_orders(
        orders, get_candidate_order_numbers(events, orders)
    )
    initial_orders = materialize(union_all([stored_orders, created_orders]))
    holders = _match_orders_by_intent(events, initial_orders)
    order_lookup = initial_orders.select(
        col("order_number").alias("target"), struct("*").alias("order")
    )
    keyed_events = events.join(holders, "seq", "left").withColumn(
        "target", coalesce("order_number", "holder")
    )

    order_exists = col("order").isNotNull() & ~is_true(
        col("order.created_seq") >= col("seq")
    )
    reason = first_match(
        (is_unnumbered & ~is_kind(SUCCESS), "no_number"),
        (is_unnumbered & ~order_exists, "unknown_intent"),
        (is_kind(CHECKOUT) & order_exists, "duplicate"),
        (is_kind(FAILURE) & ~order_exists, "unknown_order"),
        (~order_exists & col("amount").isNull(), "no_amount"),
    )
    return (
        keyed_events.join(order_lookup, "target", "left")
        .withColumns({"reason": reason, "order": when(reason.isNull(), col("order"))})
        .drop("target", "holder")
    )


def is_creation_event() -> Column:
    """Return whether an event from `assign_events` is the one that created its order."""
    return col("order.created_seq") == col("seq")


def compute_order_states(assigned_events: DataFrame) -> DataFrame:
    """Return the final state and last applied seq of every order that an event applied to."""
    payer_seq = when(is_kind(SUCCESS) & col("user_id").isNotNull(), col("seq"))
    return (
        assigned_events.dropna(subset="order")
        .groupBy("order")
        .agg(
            F.max(struct("seq", "kind", "intent")).alias("last"),
            min_by("user_id", payer_seq).alias("payer_id"),
        )
        .select(
            "order.id",
            "order.created_seq",
            "order.order_number",
            coalesce("order.user_id", "payer_id").alias("user_id"),
            "order.total_amount",
            *state_after_last_event(),
        )
    )


def state_after_last_event() -> list[Column]:
    """Derive an order's status, payment_status, intent and last_seq from its `last` event."""
    return [
        translate("last.kind", ORDER_STATUS_BY_EVENT).alias("status"),
        translate("last.kind", PAYMENT_STATUS_BY_EVENT).alias("payment_status"),
        col("last.intent"),
        col("last.seq").alias("last_seq"),
    ]


def merge_states(orders: DataFrame, states: DataFrame, key: str) -> DataFrame:
    """Update orders with the output of `compute_order_states`, joining on id or order_number."""
    change = col("change")
    payment_data = coalesce("payment_data", from_json(lit("{}"), PAYMENT_DATA))
    state_cols = ("user_id", "status", "payment_status", "last_seq")
    updates: dict[str, Column] = {
        name: change[name] for name in state_cols if name in orders.columns
    }
    updates["payment_data"] = payment_data.withField(
        "payment_intent_id", change["intent"]
    )
    return update_from(orders, states.dropna(subset=key), key, updates)


def dead_letters(assigned_events: DataFrame) -> DataFrame:
    """Return the rejected events, with the fields needed to recover them manually."""
    return assigned_events.dropna(subset="reason").select(
        "seq",
        "event_id",
        "reason",
        "object_id",
        "order_number",
        to_euros("amount").alias("amount"),
        col("received_at").alias("time"),
        when(is_kind(CHECKOUT), col("object_id")).alias("session_id"),
        "email",
        concat_ws(": ", "reason", "error").alias("error"),
        "metadata",
    )


def payment_notices(events: DataFrame) -> DataFrame:
    """Build a confirmation for each checkout or success applied to an order with a `recipient`."""
    notifiable_events = events.filter(
        is_kind(CHECKOUT, SUCCESS) & (col("recipient") != "")
    )
    return notifiable_events.select(
        "seq", "order_number", "recipient", to_euros("amount").alias("amount")
    )


def _match_orders_by_intent(events: DataFrame, initial_orders: DataFrame) -> DataFrame:
    """Match each unnumbered success to the lowest order number holding its intent at that seq."""
    payments = events.filter(is_kind(SUCCESS, FAILURE)).select(
        "order_number", "seq", "intent"
    )
    creation_seqs = initial_orders.select("order_number", "created_seq")
    later_payments = lookup_join(
        payments, creation_seqs, "order_number", "inner"
    ).filter(~is_true(col("created_seq") >= col("seq")))
    intent_changes = later_payments.drop("created_seq").unionByName(
        initial_orders.select("order_number", col("created_seq").alias("seq"), "intent")
    )
    intervals = with_running_aggregates(
        intent_changes,
        [desc_nulls_last("seq")],
        ["order_number"],
        until=last_before("seq"),
    ).withColumnsRenamed({"seq": "after", "order_number": "holder"})
    unnumbered_successes = events.filter(
        is_kind(SUCCESS) & col("order_number").isNull()
    )
    return min_over_covering_ranges(
        unnumbered_successes, intervals, ["intent"], "seq", "holder"
    ).drop("intent")
