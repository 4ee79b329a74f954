"""Allocate limited stock to orders in arrival order. Each order is accepted in full or rejected."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    lit,
    max_by,
    struct,
    when,
)

from haberdash.functions.products import line_value
from haberdash.functions.values import TOTAL_TYPE, or_zero
from haberdash.inventory.stock import set_stock_levels
from haberdash.operators.contention import (
    MAX_TASK_ROWS,
    allocate_in_order,
    with_running_balances,
)
from haberdash.operators.joins import flag_matching, union_all
from haberdash.operators.requests import first_entry_error
from haberdash.operators.running import last_before, with_running_aggregates
from haberdash.orders.notices import OUTBOX_TABLE, build_notifications
from haberdash.orders.placing import (
    to_order_rows,
    draft_orders,
    match_entries,
    assign_order_ids,
)
from haberdash.sources.journal import Journal
from haberdash.sources.shop import Shop
from haberdash.sources.storage import materialize
from haberdash.vocabulary import VARIANT_KEY


@dataclass(frozen=True)
class Allocation:
    """The outcome of each request, the matched entries, and the final stock of changed variants."""

    outcomes: DataFrame
    entries: DataFrame
    stock: DataFrame


def allocate_orders(
    requests: DataFrame,
    products: DataFrame,
    movements: DataFrame | None = None,
    max_task_rows: int = MAX_TASK_ROWS,
    matched: DataFrame | None = None,
) -> Allocation:
    """Allocate stock to 'order' requests as if they were processed sequentially by seq.

    `movements` are other stock changes in the same seq ordering. Each identifies a variant with its
    stored `stock`, and has either a `change`, optionally with a `floor`, or a `counted` level. A
    movement with a `request` applies only if the order with that seq is accepted. Pass `matched`
    to reuse an existing `match_entries` result for the requests.
    """
    if matched is None:
        matched = match_entries(requests, products)
    request_window = Window.partitionBy("seq")
    events = matched.withColumns(
        {
            "change": -col("quantity").cast("bigint"),
            "is_entry": lit(True),
            "undecided": lit(True),
            "request": col("seq"),
            "viable": count("problem").over(request_window) == 0,
        }
    )
    if movements is None:
        events, resource_key = (
            events.withColumn("opening", or_zero("stock")),
            VARIANT_KEY,
        )
    else:
        events, resource_key = _union_entries_and_movements(events, movements), [
            *VARIANT_KEY,
            "count_seq",
        ]
    events = materialize(events)

    passthrough_cols = [
        name for name in ("opening", "floor", "undecided") if name in events.columns
    ]
    grouped_events = events.filter("viable").groupBy(
        "seq", "request", *resource_key, *passthrough_cols
    )
    granted = allocate_in_order(
        grouped_events.agg(F.sum("change").alias("change")), resource_key, max_task_rows
    )

    is_applied = col("granted") | ~col("undecided")
    stock_history = with_running_balances(
        flag_matching(events, granted.toDF("request"), "request", "granted"),
        resource_key,
        ["seq", "entry_no"],
        {"level": when(is_applied, col("change")).otherwise(0)},
    )
    level_after = col("level") + col("change")
    if "floor" in events.columns:
        level_after = greatest(level_after, "floor")
    final_level = max_by(level_after, struct("seq", "entry_no")).alias("stock")
    return Allocation(
        outcomes=materialize(
            _derive_outcomes(requests, stock_history.filter("is_entry"))
        ),
        entries=events.filter("is_entry"),
        stock=stock_history.filter(is_applied).groupBy(VARIANT_KEY).agg(final_level),
    )


def draft_accepted_orders(requests: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Build draft orders from the accepted requests, with pending status and completed payment."""
    accepted = outcomes.filter(col("outcome") == "accepted").select(
        "seq", "total_amount"
    )
    request_details = requests.select("seq", "user_id", "received_at")
    return draft_orders(request_details.join(accepted, "seq"), "completed")


def order_allocation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Allocate variant stock to orders in arrival order, accepting each in full or rejecting it.

    The new orders, their lines, the remaining stock and a notification to each buyer's account
    email are published together.
    """
    shop = Shop.open(spark, data_dir)
    journal = Journal(shop, "order_allocation")
    requests = journal.pending("order")
    allocation = allocate_orders(requests, shop.products)
    orders = shop.table_or_empty("shop_orders")
    lines = shop.table_or_empty("order_items")
    drafts = draft_accepted_orders(requests, allocation.outcomes)
    new_orders, new_lines = assign_order_ids(drafts, allocation.entries, orders, lines)

    user_emails = shop.table_or_empty("shop_users").select(
        col("id").alias("user_id"), "email"
    )
    orders_with_email = new_orders.withColumnRenamed("id", "order_id").join(
        user_emails, "user_id"
    )
    appended_rows = {
        "shop_orders": to_order_rows(new_orders, orders),
        "order_items": new_lines,
        OUTBOX_TABLE: build_notifications(
            orders_with_email, "order_placed", recipient="email"
        ),
    }
    updated_tables = {
        "shop_products": set_stock_levels(shop.products, allocation.stock)
    }
    return journal.publish(
        output_dir, allocation.outcomes, ["accepted"], updated_tables, appended_rows
    )


def _union_entries_and_movements(entries: DataFrame, movements: DataFrame) -> DataFrame:
    """Union entries and movements. A stock count resets the variant's balance to the counted level."""
    movement_events = movements.withColumns(
        {
            "change": or_zero("change"),
            "is_entry": lit(False),
            "undecided": col("request").isNotNull(),
            "request": coalesce("request", "seq"),
            "viable": lit(True),
        }
    )
    stock_count = when(col("counted").isNotNull(), struct("seq", "counted"))
    events = with_running_aggregates(
        union_all([entries, movement_events]),
        ["seq", "entry_no"],
        VARIANT_KEY,
        last_count=last_before(stock_count),
    )
    latest_count = coalesce(stock_count, "last_count")
    return events.withColumns(
        {
            "count_seq": coalesce(latest_count["seq"].cast("string"), lit("stored")),
            "opening": coalesce(latest_count["counted"], or_zero("stock")),
        }
    ).drop("last_count")


def _derive_outcomes(requests: DataFrame, entries: DataFrame) -> DataFrame:
    """Derive each request's outcome from the stock `level` of its entries at arrival."""
    cumulative_window = Window.partitionBy("seq", *VARIANT_KEY).orderBy("entry_no")
    exceeds_stock = ~col("granted") & (
        F.sum("quantity").over(cumulative_window) > col("level")
    )
    outcomes = (
        entries.withColumn(
            "problem", coalesce("problem", when(exceeds_stock, "no_stock"))
        )
        .groupBy("seq")
        .agg(
            coalesce(first_entry_error(), lit("accepted")).alias("outcome"),
            F.min(when(col("problem").isNotNull(), col("entry_no"))).alias(
                "failed_entry"
            ),
            F.sum(when(col("granted"), line_value()))
            .cast(TOTAL_TYPE)
            .alias("total_amount"),
        )
    )
    return (
        requests.select("seq")
        .join(outcomes, "seq", "left")
        .fillna("invalid", "outcome")
    )
