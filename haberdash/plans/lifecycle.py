"""Replay order and stock requests together with payment events on a single timeline.

The result is equivalent to sequential processing, but is computed with set-based operations. Most
dependencies are one-way, so each stage is resolved for the whole timeline before the next reads it:

    payments and status changes -> cancellations -> return requests -> decisions -> refunds, stock

Every 'order' request, checkout event and success event reserves an order id, plus a line id per
entry or valid item, whether or not it creates an order. The effects of later requests on each new
order can therefore be computed up front, and their restocks enter the allocation conditional on the
order being accepted. Only the requests for rejected orders need to be re-evaluated.

There is one circular dependency: a cancellation releases its order number and payment intent for
later events. Payments and cancellations are therefore resolved by fixed-point iteration, which
reads only the events that a cancellation could affect.

Checkouts do not deduct stock: the storefront reports their sales in 'deduct' requests.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from haberdash.inventory.stock import (
    match_stock_counts,
    match_deductions,
    set_stock_levels,
)
from haberdash.inventory.variant_tables import explode_variants
from haberdash.operators.changes import (
    conform_to_schema,
    patch_rows,
    update_from,
    assign_surrogate_ids,
)
from haberdash.operators.joins import (
    anti_join,
    have_same_rows,
    semi_join,
    lookup_join,
    union_with_label,
    union_all,
)
from haberdash.operators.requests import explode_entries, first_entry_error
from haberdash.orders.allocation import allocate_orders
from haberdash.orders.cancellation import cancel_orders, get_cancelled_orders
from haberdash.orders.placing import (
    to_order_rows,
    draft_orders,
    match_entries,
    build_order_lines,
)
from haberdash.orders.refunds import (
    apply_refunds_to_lines,
    refund_outcome,
    summarize_refunds,
)
from haberdash.orders.returns import (
    decide_returns,
    get_line_decisions,
    request_returns,
    get_restock_quantities,
)
from haberdash.orders.status import (
    TRACKING_FIELDS,
    get_final_statuses,
    compute_status_transitions,
)
from haberdash.payments.checkouts import items_from_events, orders_from_events
from haberdash.payments.events import (
    CHECKOUT,
    SUCCESS,
    is_kind,
    get_order_events,
    parse_deliveries,
)
from haberdash.payments.state import (
    STATE_FIELDS,
    assign_events,
    is_creation_event,
    merge_states,
    get_referenced_orders,
    compute_order_states,
    get_candidate_order_numbers,
)
from haberdash.plans.timeline import (
    assign_between_deletions,
    find_events_affected_by_deletes,
    nullify_deleted_orders,
    merge_feeds,
    with_point_in_time_order,
)
from haberdash.sources.journal import LATE, Journal, find_superseded_rows
from haberdash.sources.shop import Shop
from haberdash.sources.storage import materialize
from haberdash.vocabulary import PRODUCT_KEY, SERVICE_FEED, VARIANT_KEY

JOURNAL_TABLE = "order_lifecycle"
ORDER_KINDS = ("cancel", "status", "return", "decide", "refund")
STOCK_KINDS = ("order", "deduct", "set_stock")
SUCCESS_OUTCOMES = (
    "accepted",
    "applied",
    "cancelled",
    "counted",
    "created",
    "refunded",
    "updated",
)

STATE_SCHEMA = """
    entity string, id bigint, pos int, order_id bigint, user_id bigint, status string,
    payment_status string, amount decimal(20,2), quantity bigint, return_status string,
    is_refunded boolean
"""


@dataclass(frozen=True)
class ReplayResult:
    """The outcome of each step and the final state of the orders, lines and products tables."""

    outcomes: DataFrame
    orders: DataFrame
    lines: DataFrame
    products: DataFrame


@dataclass(frozen=True)
class _OrderEffects:
    """The effects of follow-up requests on their orders, including the quantities to restock."""

    outcomes: DataFrame
    cancelled: DataFrame
    statuses: DataFrame
    refunds: DataFrame
    lines: DataFrame
    restocked: DataFrame


def replay_lifecycle(shop: Shop, feeds: Mapping[str, DataFrame]) -> ReplayResult:
    """Apply the 'payment' event feed and the request feeds to orders, lines and stock."""
    timeline = merge_feeds(feeds)

    def resequence_feeds(*names: str) -> DataFrame:
        rows = union_with_label({name: feeds[name] for name in names}, "feed")
        with_steps = rows.join(timeline.drop("kind"), ["feed", "seq"]).drop(
            "feed", "seq"
        )
        return materialize(with_steps.withColumnRenamed("step", "seq"))

    requests = resequence_feeds(*(name for name in feeds if name != "payment"))
    order_requests = requests.filter(is_kind("order"))
    follow_ups = requests.filter(is_kind(*ORDER_KINDS))
    events = resequence_feeds("payment")
    purchase_events = events.filter(is_kind(CHECKOUT, SUCCESS))
    matched = materialize(match_entries(order_requests, shop.products))
    ids, reserved_lines = _reserve_ids(shop, order_requests, matched, purchase_events)
    new_ids = ids.toDF("created_seq", "new_id")
    line_requests = follow_ups.filter(~is_kind("status"))
    all_lines = shop.lines.unionByName(reserved_lines)
    target_lines = materialize(
        semi_join(all_lines, line_requests, "order_id")[all_lines.columns]
    )
    payments = _resolve_payment_events(shop, events, follow_ups, ids, target_lines)
    created_ids = payments.filter(is_creation_event()).select("seq", "order.id")
    creation_events = purchase_events.join(created_ids, "seq", "left_semi")
    event_orders = _build_new_orders(
        shop, orders_from_events(creation_events), created_ids
    )
    requested_orders = _build_new_orders(
        shop, draft_orders(order_requests, "completed"), ids
    )

    candidate_orders = _select_order_fields(
        union_all([shop.orders, event_orders, requested_orders]), "created_seq"
    )
    target_orders = materialize(
        semi_join(
            candidate_orders, follow_ups.select(col("order_id").alias("id")), "id"
        )
    )
    effects = _process_follow_up_requests(
        shop, target_orders, target_lines, follow_ups, payments
    )
    request_by_order = requested_orders.select("id", "created_seq").toDF(
        "order_id", "request"
    )
    dependencies = lookup_join(
        line_requests.select("seq", "order_id"), request_by_order, "order_id"
    )
    restocked = effects.restocked.join(dependencies, "seq")
    stock_outcomes, movements = _build_stock_updates(requests, shop.products, restocked)
    allocation = allocate_orders(
        order_requests, shop.products, movements, matched=matched
    )

    allocation_outcomes = materialize(
        allocation.outcomes.withColumnRenamed("seq", "created_seq").join(
            new_ids, "created_seq"
        )
    )
    is_accepted = col("outcome") == "accepted"
    totals = allocation_outcomes.filter(is_accepted).select(
        "created_seq", "total_amount"
    )
    new_orders = event_orders.unionByName(
        requested_orders.drop("total_amount").join(totals, "created_seq")
    )
    rejected_ids = allocation_outcomes.filter(~is_accepted).select(
        col("new_id").alias("order_id")
    )

    orders = union_all([shop.orders, new_orders.drop("created_seq")])
    orders = _merge_order_updates(
        orders, compute_order_states(payments), effects.statuses, effects.refunds
    )
    placed_ids = new_orders.select(col("id").alias("order_id"))
    lines = shop.lines.unionByName(semi_join(reserved_lines, placed_ids, "order_id"))
    target_ids = semi_join(
        target_orders.select(col("id").alias("order_id")), line_requests, "order_id"
    )
    affected_ids = materialize(anti_join(target_ids, rejected_ids, "order_id"))

    order_outcomes = allocation_outcomes.select(
        col("created_seq").alias("seq"),
        when(is_accepted, col("new_id")).alias("order_id"),
        "outcome",
    )
    payment_outcome = coalesce(
        "reason", when(is_creation_event(), "created").otherwise("applied")
    )
    outcomes = [
        anti_join(effects.outcomes, rejected_ids, "order_id"),
        payments.select(
            "seq", col("order.id").alias("order_id"), payment_outcome.alias("outcome")
        ),
        stock_outcomes,
        order_outcomes,
    ]
    # A rejected order is never created, so requests that reference it match nothing and are no-ops.
    orphans = materialize(semi_join(follow_ups, rejected_ids, "order_id"))
    if not orphans.isEmpty():
        orphan_effects = _process_follow_up_requests(
            shop, target_orders.limit(0), lines.limit(0), orphans, payments.limit(0)
        )
        outcomes.append(orphan_effects.outcomes)
    return ReplayResult(
        outcomes=timeline.join(
            union_all(outcomes).withColumnRenamed("seq", "step"), "step"
        ),
        orders=anti_join(orders, effects.cancelled.toDF("id", "seq"), "id"),
        lines=anti_join(lines, affected_ids, "order_id").unionByName(
            semi_join(effects.lines, affected_ids, "order_id")
        ),
        products=set_stock_levels(shop.products, allocation.stock),
    )


def order_lifecycle_replay(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay orders, cancellations, status changes, returns, refunds, stock updates and payments.

    Publishes the resulting orders, lines and stock together, and returns one row per order, line
    and variant. The `order_lifecycle` table records each request or event with its timeline step,
    order and outcome. A row is rejected as 'late' if it arrives after a newer one was applied to
    the same order or, for stock counts, to the same variant. This job replaces the jobs for the
    individual request kinds and does not read their journals.
    """
    shop = Shop.open(spark, data_dir)
    common_columns = [
        "seq",
        "received_at",
        "kind",
        "user_id",
        "order_id",
        "entries",
        "args",
    ]
    feeds = {
        "request": shop.requests(*ORDER_KINDS, *STOCK_KINDS).select(
            *common_columns, *PRODUCT_KEY
        ),
        "payment": materialize(
            get_order_events(parse_deliveries(shop.deliveries).drop("body", "metadata"))
        ),
        "service": shop.table_or_empty(SERVICE_FEED)
        .filter(is_kind(*ORDER_KINDS))
        .select(common_columns),
    }
    step_offset, late_rows = 0, []
    if JOURNAL_TABLE in shop:
        step_offset = shop.table(JOURNAL_TABLE).dropna(subset="step").count()
        late_rows.append(
            materialize(
                _find_late_rows(
                    shop, _drop_handled_rows(feeds, shop.table(JOURNAL_TABLE))
                )
            )
        )
        feeds = _drop_handled_rows(
            feeds, union_all([shop.table(JOURNAL_TABLE), *late_rows])
        )
    replay = replay_lifecycle(shop, feeds)
    steps = replay.outcomes.withColumn("step", col("step") + step_offset)
    entries = Journal(shop, JOURNAL_TABLE).entries(
        materialize(union_all([steps, *late_rows])), SUCCESS_OUTCOMES
    )
    tables = {
        "shop_orders": replay.orders,
        "order_items": replay.lines,
        "shop_products": replay.products,
    }
    return _build_state_rows(shop.publish(output_dir, tables, entries))


def _build_state_rows(shop: Shop) -> DataFrame:
    sales_by_entity = {
        "order": shop.orders.withColumnRenamed("total_amount", "amount"),
        "line": shop.lines.withColumnRenamed("price", "amount"),
    }
    variants = explode_variants(shop.products).withColumnsRenamed(
        {"source_table": "entity", "product_id": "id", "stock": "quantity"}
    )
    return conform_to_schema(
        union_all([union_with_label(sales_by_entity, "entity"), variants]), STATE_SCHEMA
    )


def _drop_handled_rows(
    feeds: Mapping[str, DataFrame], handled: DataFrame
) -> dict[str, DataFrame]:
    return {
        name: anti_join(rows, handled.filter(col("feed") == name), "seq")
        for name, rows in feeds.items()
    }


def _find_late_rows(shop: Shop, pending_feeds: Mapping[str, DataFrame]) -> DataFrame:
    rows = union_with_label(pending_feeds, "feed")
    applied = shop.table(JOURNAL_TABLE).filter(col("outcome").isin(*SUCCESS_OUTCOMES))
    order_numbers = shop.orders.select(col("id").alias("order_id"), "order_number")
    applied_counts = semi_join(
        shop.requests("set_stock"), applied.filter(is_kind("set_stock")), "seq"
    )
    variant = struct(*PRODUCT_KEY, "args.size", "args.color").alias("variant")
    pending_counts = rows.filter(is_kind("set_stock"))
    late_rows = [
        find_superseded_rows(rows.filter(is_kind(*ORDER_KINDS)), applied, "order_id"),
        find_superseded_rows(
            rows, applied.join(order_numbers, "order_id"), "order_number"
        ),
        find_superseded_rows(
            pending_counts.select("*", variant),
            applied_counts.select("seq", variant),
            "variant",
        ),
    ]
    return union_all(late_rows).select(
        "feed", "seq", "kind", "order_id", lit(LATE).alias("outcome")
    )


def _reserve_ids(
    shop: Shop,
    order_requests: DataFrame,
    matched: DataFrame,
    purchase_events: DataFrame,
) -> tuple[DataFrame, DataFrame]:
    """Return the reserved (seq, id) of every potential new order, and the lines of those orders."""
    ids = assign_surrogate_ids(
        union_all([order_requests, purchase_events]).select("seq"), shop.orders, ["seq"]
    )
    requested_entries = explode_entries(order_requests).select("seq", "entry_no")
    items = items_from_events(purchase_events, shop.products).withColumnRenamed(
        "pos", "entry_no"
    )
    entries = [
        requested_entries.join(matched, ["seq", "entry_no"], "left"),
        materialize(items.filter(col("problem").isNull())),
    ]
    return ids, build_order_lines(union_all(entries), ids, shop.lines)


def _build_new_orders(shop: Shop, drafts: DataFrame, ids: DataFrame) -> DataFrame:
    """Convert drafts to the orders schema, adding their reserved ids and `created_seq`."""
    schema_template = shop.orders.withColumn("created_seq", lit(None).cast("bigint"))
    drafts_with_ids = drafts.join(ids, "seq").withColumnRenamed("seq", "created_seq")
    return materialize(to_order_rows(drafts_with_ids, schema_template))


def _select_order_fields(orders: DataFrame, *kept: str) -> DataFrame:
    """Select the order fields needed to evaluate requests and events, plus the `kept` columns."""
    return orders.select(
        "id",
        "order_number",
        "user_id",
        "total_amount",
        "status",
        *TRACKING_FIELDS,
        struct("shipping_info.email").alias("shipping_info"),
        struct("payment_data.payment_intent_id").alias("payment_data"),
        *kept,
    )


def _resolve_payment_events(
    shop: Shop,
    events: DataFrame,
    follow_ups: DataFrame,
    ids: DataFrame,
    lines: DataFrame,
) -> DataFrame:
    """Assign payment events to their orders, taking all cancellations into account.

    The loop converges because a step depends only on earlier steps, so each iteration corrects the
    earliest incorrect deletion.
    """
    candidate_numbers = get_candidate_order_numbers(events, shop.orders)
    existing_orders = materialize(
        semi_join(_select_order_fields(shop.orders), candidate_numbers, "order_number")
    )
    candidates = [
        get_referenced_orders(existing_orders, existing_orders),
        events.select("seq", "order_number").join(ids, "seq"),
    ]
    cancel_target_ids = follow_ups.filter(is_kind("cancel")).select(
        col("order_id").alias("id")
    )
    cancel_targets = materialize(
        semi_join(
            union_all(candidates).select("id", "seq", "order_number"),
            cancel_target_ids,
            "id",
        )
    )
    affected_events, related_orders = find_events_affected_by_deletes(
        cancel_targets, events, existing_orders
    )
    existing_targets = materialize(semi_join(related_orders, cancel_targets, "id"))
    new_target_ids = cancel_targets.select("seq", "id").dropna()
    order_numbers = cancel_targets.select(col("id").alias("order_id"), "order_number")
    relevant_requests = materialize(
        semi_join(
            follow_ups.filter(is_kind("cancel", "status")), order_numbers, "order_id"
        )
    )
    lines = materialize(semi_join(lines, order_numbers, "order_id"))

    assigned = assign_events(affected_events, related_orders)
    deletions = events.select("order_number", "seq").limit(0)
    while True:
        payments = materialize(_with_order_ids(assigned, new_target_ids))
        drafts = orders_from_events(payments.filter(is_creation_event()))
        new_targets = _select_order_fields(
            _build_new_orders(shop, drafts, new_target_ids), "created_seq"
        )
        enriched = with_point_in_time_order(
            relevant_requests,
            union_all([existing_targets, new_targets]),
            shop.users,
            payments,
        )
        outcomes, _ = cancel_orders(
            enriched.filter(is_kind("cancel")), lines, shop.products
        )
        next_deletions = materialize(
            get_cancelled_orders(outcomes).join(order_numbers, "order_id")[
                deletions.columns
            ]
        )
        if have_same_rows(next_deletions, deletions):
            break
        assigned = assign_between_deletions(
            affected_events, related_orders, next_deletions
        )
        deletions = next_deletions

    projected_events = events.select(
        "seq", "kind", "order_number", "amount", *STATE_FIELDS
    )
    unaffected = anti_join(
        assign_events(projected_events, existing_orders), affected_events, "seq"
    )
    return materialize(
        _with_order_ids(
            unaffected.unionByName(payments.select(unaffected.columns)), ids
        )
    )


def _with_order_ids(assigned_events: DataFrame, ids: DataFrame) -> DataFrame:
    """Fill in each missing `order.id` with the id reserved by the order's creation event."""
    new_ids = ids.withColumnRenamed("seq", "created_seq")
    return (
        lookup_join(
            assigned_events.select("*", "order.created_seq"), new_ids, "created_seq"
        )
        .withColumn("order", col("order").withField("id", coalesce("order.id", "id")))
        .drop("created_seq", "id")
    )


def _process_follow_up_requests(
    shop: Shop,
    orders: DataFrame,
    lines: DataFrame,
    requests: DataFrame,
    payments: DataFrame,
) -> _OrderEffects:
    """Evaluate requests against the orders and lines they reference, independently per order."""
    follow_ups = with_point_in_time_order(requests, orders, shop.users, payments)
    cancellations, released_stock = cancel_orders(
        follow_ups.filter(is_kind("cancel")), lines, shop.products
    )
    cancelled = get_cancelled_orders(cancellations)
    follow_ups = materialize(nullify_deleted_orders(follow_ups, cancelled))

    transitions = compute_status_transitions(follow_ups.filter(is_kind("status")))
    refund_requests = follow_ups.filter(is_kind("refund"))
    refunds = summarize_refunds(refund_requests)
    return_outcomes, lines, decisions = _replay_returns(follow_ups, lines)

    outcomes = [
        cancellations,
        transitions,
        return_outcomes,
        refund_requests.withColumn("outcome", refund_outcome()),
    ]
    restocked = [
        released_stock.dropna(subset="pos"),
        get_restock_quantities(decisions, shop.products),
    ]
    return _OrderEffects(
        outcomes=union_all(
            rows.select("seq", "order_id", "outcome") for rows in outcomes
        ),
        cancelled=cancelled,
        statuses=get_final_statuses(transitions),
        refunds=refunds,
        lines=anti_join(
            apply_refunds_to_lines(lines, refunds), cancelled, "order_id"
        ).select(shop.lines.columns),
        restocked=union_all(
            rows.select("seq", *VARIANT_KEY, "stock", "quantity") for rows in restocked
        ),
    )


def _replay_returns(
    follow_ups: DataFrame, lines: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Apply return requests and decisions, yielding the outcomes, updated lines and decisions."""
    null_seq = lit(None).cast("bigint")
    lines = lines.withColumns({"requested_seq": null_seq, "decided_seq": null_seq})
    request_outcomes, requested_lines = request_returns(
        follow_ups.filter(is_kind("return")), lines
    )
    lines = update_from(
        lines, requested_lines.withColumnRenamed("seq", "requested_seq"), "id"
    )
    decision_outcomes, decisions = decide_returns(
        follow_ups.filter(is_kind("decide")), lines
    )
    decided_lines = get_line_decisions(decisions).withColumnRenamed(
        "seq", "decided_seq"
    )
    outcomes = union_all([request_outcomes, decision_outcomes])
    return outcomes, update_from(lines, decided_lines, "id"), decisions


def _merge_order_updates(
    orders: DataFrame,
    payment_states: DataFrame,
    statuses: DataFrame,
    refunds: DataFrame,
) -> DataFrame:
    """Merge each order's latest payment, status change and refund (last write wins per field)."""
    patches = [
        payment_states.select(
            "id", col("last_seq").alias("seq"), "status", "payment_status"
        ),
        statuses,
        refunds.select(
            col("order_id").alias("id"),
            col("refund_seq").alias("seq"),
            "payment_status",
            "refund_id",
        ),
    ]
    assignments = union_all(
        patch.withColumn("assigned", lit(patch.drop("id", "seq").columns))
        for patch in patches
    )
    fields = ["status", "payment_status", *TRACKING_FIELDS, "refund_id"]
    return patch_rows(
        merge_states(orders, payment_states, "id"), assignments, "id", fields, "assign"
    )


def _build_stock_updates(
    requests: DataFrame, products: DataFrame, restocked: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the deduction and stock count outcomes, and all stock movements except new orders."""
    deduct_requests = requests.filter(is_kind("deduct"))
    deductions = materialize(match_deductions(deduct_requests, products))
    counts = materialize(
        match_stock_counts(requests.filter(is_kind("set_stock")), products)
    )

    is_updated = col("outcome") == "updated"
    # Entries fail independently; a request reports its first failure, and the rest still apply.
    request_outcomes = (
        deductions.withColumn("problem", when(~is_updated, col("outcome")))
        .groupBy("seq")
        .agg(coalesce(first_entry_error(), lit("updated")).alias("outcome"))
    )
    deduction_outcomes = (
        deduct_requests.select("seq")
        .join(request_outcomes, "seq", "left")
        .fillna("invalid")
    )

    movement_key = ["seq", *VARIANT_KEY, "stock"]
    movements = [
        restocked.groupBy(*movement_key, "request").agg(
            F.sum("quantity").alias("change")
        ),
        deductions.filter(is_updated)
        .groupBy(movement_key)
        .agg((-F.sum("quantity")).alias("change"), lit(0).alias("floor")),
        counts.filter(col("outcome") == "counted")
        .withColumnRenamed("quantity", "counted")
        .select(*movement_key, "counted"),
    ]
    return deduction_outcomes.unionByName(counts.select("seq", "outcome")), union_all(
        movements
    )
