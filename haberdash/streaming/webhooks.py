"""Streaming jobs over the payment provider's webhook deliveries.

Every job first deduplicates rows by seq and detects replays by event id. It then runs as many
stages of the payment ledger as it needs.
"""

from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, struct

from haberdash.functions.products import line_key_columns, line_product_id
from haberdash.operators.changes import conform_to_schema
from haberdash.operators.joins import anti_join, semi_join, union_all
from haberdash.operators.running import with_row_numbers
from haberdash.payments import ledger
from haberdash.payments.checkouts import (
    ORDER_FIELDS,
    items_from_events,
    orders_from_events,
)
from haberdash.payments.events import (
    CHECKOUT,
    EVENT_KINDS,
    hourly_totals,
    is_kind,
    parse_deliveries,
)
from haberdash.payments.state import (
    STATE_FIELDS,
    state_after_last_event,
    dead_letters,
    merge_states,
    get_referenced_orders,
    payment_notices,
    get_candidate_order_numbers,
)
from haberdash.sources.storage import materialize
from haberdash.sources.text_files import as_json_lines
from haberdash.streaming.feed import (
    StepResult,
    MicroBatch,
    StreamOptions,
    StreamingStep,
    StreamingJob,
)
from haberdash.streaming.memory import NativeStateOperator, StateMachine
from haberdash.streaming.replays import EventDeduplicator
from haberdash.streaming.scopes import filter_to_scope
from haberdash.streaming.upserts import Upsert, read_current_rows

FEED = "payment_events"

LOG_FIELDS = ("event_type", "event_time", "body")
DEAD_LETTER_FIELDS = ("object_id", "error", "metadata")

_ORDER_NUMBER = partial(col, "order_number")
ORDER_STATE_MACHINE = StateMachine(
    _ORDER_NUMBER, ledger.step_through_order, ledger.judge_orders
)
INTENT_STATE_MACHINE = StateMachine(
    ledger.contested_intent, ledger.step_through_intent, ledger.match_intents
)
PAYMENT_STATE_MACHINE = StateMachine(
    _ORDER_NUMBER, ledger.step_through_payments, ledger.settle_orders
)

BatchHandler = Callable[[MicroBatch], StepResult]


def payment_event_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    progress_dir: str | None = None,
    pace: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Log each webhook event once, quarantine malformed payloads, and route every delivery."""
    steps = _build_event_steps(
        LOG_FIELDS, lambda batch: StepResult(tables=_build_log_upserts(batch))
    )
    job = StreamingJob("payment_event_ingest", FEED, steps)
    return read_current_rows(
        job.run(spark, data_dir, output_dir, progress_dir, pace), "delivery_routes"
    )


def live_payment_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    progress_dir: str | None = None,
    pace: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Maintain hourly totals of checkouts, payments, failures and captured revenue."""
    steps = [
        *_build_event_steps(
            ["event_time"], lambda batch: StepResult(_get_event_changes(batch))
        ),
        StreamingStep(
            "hours",
            NativeStateOperator(lambda df: hourly_totals(df, col("weight"))),
            _update_hourly_totals,
        ),
    ]
    job = StreamingJob("live_payment_totals", FEED, steps)
    return read_current_rows(
        job.run(spark, data_dir, output_dir, progress_dir, pace), "hourly_totals"
    )


def checkout_orders(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    progress_dir: str | None = None,
    pace: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Create a pending order, with customer, shipping and payment details, from each checkout."""
    steps = _build_order_steps(ORDER_FIELDS, _update_checkout_orders)
    job = StreamingJob("checkout_orders", FEED, steps)
    state = job.run(spark, data_dir, output_dir, progress_dir, pace)
    shipping_fields = (
        "email first_name last_name address city postal_code has_address delivery_type"
    )
    return read_current_rows(state, "checkout_orders").select(
        "order_number",
        "seq",
        "session_id",
        "user_id",
        "total_amount",
        *(f"shipping_info.{name}" for name in shipping_fields.split()),
    )


def checkout_items(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    progress_dir: str | None = None,
    pace: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Expand each order-creating checkout into priced line items. Stock is not updated."""
    job = StreamingJob(
        "checkout_items", FEED, _build_order_steps(["items"], _update_checkout_items)
    )
    state = job.run(spark, data_dir, output_dir, progress_dir, pace)
    return read_current_rows(state, "checkout_lines").select(
        "order_number",
        "pos",
        "source_table",
        line_product_id().alias("product_id"),
        "product_name",
        "price",
        "quantity",
        "variant_info.*",
    )


def payment_dead_letters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    progress_dir: str | None = None,
    pace: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Write payment events that apply to no order, with the reason, as JSON Lines dead letters."""
    steps = [
        *_build_order_steps(DEAD_LETTER_FIELDS, _forward_unapplied_events),
        StreamingStep(
            "intents",
            INTENT_STATE_MACHINE,
            lambda batch: StepResult(tables=_build_dead_letter_upserts(batch)),
        ),
    ]
    job = StreamingJob("payment_dead_letters", FEED, steps)
    state = job.run(spark, data_dir, output_dir, progress_dir, pace)
    return read_current_rows(state, "dead_letters").select(
        "seq", "event_id", "reason", "object_id", "order_number", "amount"
    )


def payment_notice_outbox(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    progress_dir: str | None = None,
    pace: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Queue one confirmation for each order-creating checkout and each applied payment."""
    job = StreamingJob(
        "payment_notice_outbox", FEED, _build_intent_steps([], _update_notifications)
    )
    return read_current_rows(
        job.run(spark, data_dir, output_dir, progress_dir, pace), "payment_notices"
    )


def payment_webhook_processing(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    progress_dir: str | None = None,
    pace: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Apply the webhook stream to the orders, and write an event log and dead letters.

    The `orders` table holds all existing and newly created orders. Returns those an event changed.
    """
    steps = [
        *_build_intent_steps(
            [*LOG_FIELDS, *DEAD_LETTER_FIELDS, *ORDER_FIELDS], _reserve_order_ids
        ),
        StreamingStep("payments", PAYMENT_STATE_MACHINE, _update_orders),
    ]
    job = StreamingJob("payment_webhook_processing", FEED, steps)
    state = job.run(spark, data_dir, output_dir, progress_dir, pace)
    return (
        read_current_rows(state, "orders")
        .dropna(subset="last_seq")
        .select(
            "order_number",
            "user_id",
            "total_amount",
            "status",
            "payment_status",
            col("payment_data.payment_intent_id").alias("intent"),
            "last_seq",
        )
    )


def _build_event_steps(
    fields: Sequence[str], handler: BatchHandler
) -> list[StreamingStep]:
    """Build steps that deduplicate, parse and route deliveries, keeping base columns and `fields`."""
    base_columns = ["seq", "received_at", "event_id", "kind", "order_number", "amount"]

    def deduplicate_and_parse(raw_df: DataFrame) -> DataFrame:
        parsed_df = parse_deliveries(raw_df.dropDuplicates(["seq"]))
        return parsed_df.select(*dict.fromkeys([*base_columns, *fields]))

    ingest_step = StreamingStep(
        "deliveries",
        NativeStateOperator(deduplicate_and_parse),
        lambda batch: StepResult(batch.rows),
    )
    return [ingest_step, StreamingStep("events", EventDeduplicator(), handler)]


def _build_order_steps(
    fields: Sequence[str], handler: BatchHandler
) -> list[StreamingStep]:
    return [
        *_build_event_steps([*STATE_FIELDS, *fields], _attach_stored_orders),
        StreamingStep("orders", ORDER_STATE_MACHINE, handler),
    ]


def _build_intent_steps(
    fields: Sequence[str], handler: BatchHandler
) -> list[StreamingStep]:
    order_steps = _build_order_steps(
        fields, lambda batch: StepResult(ledger.with_intent_holds(batch.rows))
    )
    return [*order_steps, StreamingStep("intents", INTENT_STATE_MACHINE, handler)]


def _get_event_changes(batch: MicroBatch) -> DataFrame:
    """Return new order events, plus retractions for those a late delivery turned into replays."""
    is_change = (col("route") != "replay") | (col("weight") < 0)
    return batch.rows.filter(is_kind(*EVENT_KINDS.values()) & is_change).drop("route")


def _build_log_upserts(batch: MicroBatch) -> dict[str, Upsert]:
    event_columns = ["seq", "event_id", "event_type", "event_time"]
    events = batch.rows.filter(~col("route").isin("invalid", "replay"))
    tables = {
        "delivery_routes": batch.rows.select(*event_columns, "route"),
        "event_log": events.select(*event_columns, col("body").alias("payload")),
        "quarantine": batch.rows.filter(is_kind("invalid")).select(
            "seq", "received_at", "body"
        ),
    }
    retracted_keys = batch.withdrawn.select("seq")
    return {name: batch.replace(df, retracted_keys) for name, df in tables.items()}


def _update_hourly_totals(batch: MicroBatch) -> StepResult:
    active_hours = batch.rows.filter(greatest("checkouts", "successes", "failures") > 0)
    return StepResult(
        tables={
            "hourly_totals": batch.replace(
                active_hours, batch.rows.select("hour_start")
            )
        }
    )


def _attach_stored_orders(batch: MicroBatch) -> StepResult:
    """Forward events with the stored orders they reference, by order number or else payment intent.

    If the batch includes the `body` column, also update the log tables.
    """
    events = _get_event_changes(batch).drop(*LOG_FIELDS)
    orders = batch.shop.orders
    order_numbers = get_candidate_order_numbers(events, orders)
    candidate_orders = filter_to_scope(
        orders, batch.scope(order_numbers, ["order_number"])
    )
    stored_orders = materialize(get_referenced_orders(candidate_orders, order_numbers))
    entries = ledger.init_ledger(
        events, stored_orders.withColumn("weight", lit(1)), batch.shop.version
    )
    return StepResult(
        entries, _build_log_upserts(batch) if "body" in batch.rows.columns else {}
    )


def _filter_origin_checkouts(entries: DataFrame) -> DataFrame:
    return entries.filter(is_kind(CHECKOUT) & col("is_origin")).drop("until")


def _update_checkout_orders(batch: MicroBatch) -> StepResult:
    checkouts_upsert = batch.upsert(_filter_origin_checkouts, ["order_number"])
    orders_upsert = replace(
        checkouts_upsert, rows=orders_from_events(checkouts_upsert.rows)
    )
    return StepResult(tables={"checkout_orders": orders_upsert})


def _update_checkout_items(batch: MicroBatch) -> StepResult:
    checkouts_upsert = batch.upsert(_filter_origin_checkouts, ["order_number"])
    items = materialize(items_from_events(checkouts_upsert.rows, batch.shop.products))
    lines = (
        items.filter(col("problem").isNull())
        .withColumns({**line_key_columns(), "variant_info": struct("size", "color")})
        .drop("problem", "size", "color")
    )
    skipped_items = items.dropna(subset="problem").select(
        "order_number", "pos", "seq", "problem"
    )
    # An item list that cannot be parsed is reported once, at position -1.
    tables = {"checkout_lines": lines, "skipped_items": skipped_items.fillna(-1, "pos")}
    return StepResult(
        tables={name: replace(checkouts_upsert, rows=df) for name, df in tables.items()}
    )


def _forward_unapplied_events(batch: MicroBatch) -> StepResult:
    """Forward unapplied events and intent holds. Events applied by order number aren't dead letters."""
    should_forward = col("reason").isNotNull() | ledger.contested_intent().isNotNull()
    return StepResult(ledger.with_intent_holds(batch.rows).filter(should_forward))


def _build_dead_letter_upserts(batch: MicroBatch) -> dict[str, Upsert]:
    upsert = batch.upsert(
        lambda df: dead_letters(df.filter(~is_kind(ledger.STORED))), ["seq"]
    )
    return {"dead_letters": replace(upsert, layout=as_json_lines)}


def _update_notifications(batch: MicroBatch) -> StepResult:
    return StepResult(
        tables={"payment_notices": batch.upsert(payment_notices, ["seq"])}
    )


def _reserve_order_ids(batch: MicroBatch) -> StepResult:
    """Assign sequential ids to new orders, reusing the ids of orders that are already published."""
    creates_order = col("is_origin") & ~is_kind(ledger.STORED)
    created_orders = batch.added.filter(creates_order).select("order_number", "seq")
    new_orders = anti_join(
        created_orders, batch.withdrawn.filter(creates_order), "order_number"
    )
    assigned_ids = []
    if batch.is_first and "orders" in batch.state:
        published_orders = read_current_rows(batch.state, "orders").select(
            "order_number", "id"
        )
        assigned_ids.append(semi_join(published_orders, new_orders, "order_number"))
        new_orders = anti_join(new_orders, published_orders, "order_number")

    last_id = batch.state.marks.get("last_order_id")
    if last_id is None:
        last_id = batch.shop.orders.agg(F.max("id")).first()[0] or 0
    numbered_orders = with_row_numbers(new_orders, ["seq"])
    assigned_ids.append(
        numbered_orders.select("order_number", (col("position") + last_id).alias("id"))
    )
    entries = ledger.get_applied_entries(
        batch.rows.drop("error", "metadata"), union_all(assigned_ids)
    )
    return StepResult(
        entries,
        _build_dead_letter_upserts(batch),
        {"last_order_id": last_id + numbered_orders.count()},
    )


def _update_orders(batch: MicroBatch) -> StepResult:
    order_ids = batch.rows.select("id").distinct()
    stored_orders = filter_to_scope(batch.shop.orders, batch.scope(order_ids, ["id"]))
    stored_orders = stored_orders.withColumn("last_seq", lit(None).cast("bigint"))
    origin_events = batch.added.filter(~is_kind(ledger.STORED))
    created_orders = orders_from_events(origin_events).join(
        origin_events.select("seq", "id"), "seq"
    )
    latest_states = batch.added.dropna(subset="last").select(
        "id", "user_id", *state_after_last_event()
    )
    orders = merge_states(
        stored_orders.unionByName(
            conform_to_schema(created_orders, stored_orders.schema)
        ),
        latest_states,
        "id",
    )
    return StepResult(tables={"orders": batch.replace(orders, order_ids)})
