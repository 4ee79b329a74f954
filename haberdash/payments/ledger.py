"""State machines that process payment events incrementally.

They apply the rules of `payments.state` in three stages, each with its own grouping key:

1. By order number: find which event creates the order, which events apply, and the interval
   during which the order holds each payment intent.
2. By intent: match each success without an order number to an order. This never changes which
   order holds which intent.
3. By order number again: compute the order's state after all events that apply to it.

Each stage has a `step_through_*` function that processes one key's entries in seq order, and an
equivalent DataFrame implementation for keys that are too large for one task.
"""

from collections.abc import Iterator
from math import inf
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, min_by, struct, when

from haberdash.functions.values import first_match, is_true
from haberdash.operators.joins import lookup_join, union_all
from haberdash.operators.ranges import min_over_covering_ranges
from haberdash.operators.running import last_before, with_running_aggregates
from haberdash.payments.events import CHECKOUT, FAILURE, SUCCESS, is_kind

# Non-event entry kinds: a stored order, an interval of holding an intent, and a new order's id.
STORED, HOLD, NEW_ID = "stored", "hold", "new_id"

# Base seq for stored orders. The shop version is subtracted, so a later version takes precedence.
_MIN_SEQ = -(2**62)

_DECISION_FIELDS = {
    "reason": "string",
    "is_origin": "boolean",
    "recipient": "string",
    "until": "bigint",
}
_LAST_EVENT_SCHEMA = "struct<seq:bigint, kind:string, intent:string>"


def init_ledger(
    events: DataFrame, stored_orders: DataFrame, shop_version: int
) -> DataFrame:
    """Build the stage 1 entries from events and the related orders from `get_referenced_orders`."""
    stored_entries = stored_orders.drop("total_amount").withColumns(
        {"kind": lit(STORED), "seq": lit(_MIN_SEQ - shop_version)}
    )
    decision_cols = {
        name: lit(None).cast(data_type) for name, data_type in _DECISION_FIELDS.items()
    }
    decision_cols["reason"] = when(
        col("order_number").isNull() & ~is_kind(SUCCESS), "no_number"
    )
    return union_all([events, stored_entries]).withColumns(decision_cols)


def step_through_order(entries: list[dict]) -> list[dict]:
    """Annotate each entry with a rejection `reason` or, if it applies, the order's `recipient`.

    The first applied entry is flagged `is_origin`. Each applied entry holds its intent up to
    `until`, the seq of the next applied entry.
    """
    rejected, applied = [], []
    for entry in entries:
        kind = entry["kind"]
        if applied and kind in (CHECKOUT, STORED):
            rejected.append(entry | {"reason": "duplicate"})
        elif not applied and kind == FAILURE:
            rejected.append(entry | {"reason": "unknown_order"})
        elif not applied and kind != STORED and "amount" not in entry:
            rejected.append(entry | {"reason": "no_amount"})
        elif not applied:
            applied.append(entry | {"is_origin": True, "recipient": entry.get("email")})
        else:
            applied[-1]["until"] = entry["seq"]
            applied.append(
                entry | {"is_origin": False, "recipient": applied[0]["recipient"]}
            )
    return rejected + applied


def judge_orders(entries: DataFrame) -> DataFrame:
    """Apply the `step_through_order` rules to a DataFrame."""
    can_create = is_kind(STORED) | (
        is_kind(CHECKOUT, SUCCESS) & col("amount").isNotNull()
    )
    origin = F.min(struct("seq", "email")).alias("origin")
    origins = entries.filter(can_create).groupBy("order_number").agg(origin)
    order_exists = is_true(col("origin.seq") < col("seq"))
    reason = first_match(
        (order_exists & is_kind(CHECKOUT, STORED), "duplicate"),
        (~order_exists & is_kind(FAILURE), "unknown_order"),
        (~order_exists & ~can_create, "no_amount"),
    )
    is_applied = col("reason").isNull()
    with_next_seq = with_running_aggregates(
        lookup_join(entries, origins, "order_number").withColumn("reason", reason),
        [desc("seq")],
        ["order_number"],
        next_seq=last_before(when(is_applied, col("seq"))),
    )
    decision_cols = {
        "is_origin": ~order_exists,
        "recipient": col("origin.email"),
        "until": col("next_seq"),
    }
    return with_next_seq.withColumns(
        {name: when(is_applied, value) for name, value in decision_cols.items()}
    )


def with_intent_holds(order_changes: DataFrame) -> DataFrame:
    """Build the stage 2 changes: the stage 1 changes plus a `HOLD` entry for each held intent."""
    holds = order_changes.dropna(subset=["is_origin", "intent"]).select(
        lit(HOLD).alias("kind"),
        "seq",
        "until",
        "intent",
        "order_number",
        "recipient",
        "weight",
    )
    no_intent_reason = when(
        _needs_order_lookup() & col("intent").isNull(), "unknown_intent"
    )
    return union_all(
        [
            order_changes.withColumn("reason", coalesce("reason", no_intent_reason)),
            holds,
        ]
    )


def contested_intent() -> Column:
    """Return the stage 2 grouping key, set only for holds and successes without an order number."""
    return when(is_kind(HOLD) | _needs_order_lookup(), col("intent"))


def step_through_intent(entries: list[dict]) -> Iterator[dict]:
    """Assign each success the lowest order number holding its intent at that seq, or a `reason`."""
    holds = []
    for entry in entries:
        if entry["kind"] == HOLD:
            holds.append(entry)
        elif holds := [hold for hold in holds if hold.get("until", inf) > entry["seq"]]:
            holder = min(holds, key=itemgetter("order_number"))
            yield entry | {
                name: holder.get(name) for name in ("order_number", "recipient")
            }
        else:
            yield entry | {"reason": "unknown_intent"}


def match_intents(entries: DataFrame) -> DataFrame:
    """Apply the `step_through_intent` rules to a DataFrame."""
    successes = entries.filter(is_kind(SUCCESS))
    intervals = entries.filter(is_kind(HOLD)).withColumns(
        {"after": col("seq"), "holder": struct("order_number", "recipient")}
    )
    holders = min_over_covering_ranges(
        successes, intervals, ["intent"], "seq", "holder"
    ).drop("intent")
    holder_cols = {name: col("holder")[name] for name in ("order_number", "recipient")}
    reason = when(col("holder").isNull(), "unknown_intent")
    return successes.join(holders, "seq", "left").withColumns(
        holder_cols | {"reason": reason}
    )


def get_applied_entries(matched: DataFrame, new_ids: DataFrame) -> DataFrame:
    """Build the stage 3 changes: the applied entries plus the ids assigned to order numbers."""
    applied = matched.filter(col("reason").isNull()).drop(
        "reason", "recipient", "until"
    )
    id_entries = new_ids.withColumns(
        {"kind": lit(NEW_ID), "seq": col("id"), "weight": lit(1)}
    )
    return union_all([applied, id_entries]).withColumn(
        "last", lit(None).cast(_LAST_EVENT_SCHEMA)
    )


def step_through_payments(entries: list[dict]) -> list[dict]:
    """Return the order's origin entry, if any, with its first `id`, user_id and `last` event."""
    order = None
    new_ids = [entry["id"] for entry in entries if entry["kind"] == NEW_ID]
    for entry in entries:
        if entry.get("is_origin"):
            order = {"id": min(new_ids, default=None)} | entry
        if entry["kind"] in (CHECKOUT, SUCCESS, FAILURE):
            order["last"] = {
                name: entry.get(name) for name in ("seq", "kind", "intent")
            }
        if entry["kind"] == SUCCESS and "user_id" in entry:
            order.setdefault("user_id", entry["user_id"])
    return [order] if order else []


def settle_orders(entries: DataFrame) -> DataFrame:
    """Apply the `step_through_payments` rules to a DataFrame."""
    payer_seq = when(is_kind(SUCCESS) & col("user_id").isNotNull(), col("seq"))
    event = when(is_kind(CHECKOUT, SUCCESS, FAILURE), struct("seq", "kind", "intent"))
    summaries = entries.groupBy("order_number").agg(
        F.min(when(is_kind(NEW_ID), col("id"))).alias("new_id"),
        min_by("user_id", payer_seq).alias("payer_id"),
        F.max(event).alias("last"),
    )
    resolved_ids = {
        "id": coalesce("id", "new_id"),
        "user_id": coalesce("user_id", "payer_id"),
    }
    origins = entries.filter("is_origin").drop("last")
    return origins.join(summaries, "order_number").withColumns(resolved_ids)


def _needs_order_lookup() -> Column:
    return is_kind(SUCCESS) & col("order_number").isNull()
