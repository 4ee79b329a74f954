"""Streaming jobs that process the shop's API requests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit, struct, when

from haberdash.accounts.feedback import (
    FAVORITE_KEY,
    validate_favorite_requests,
    get_current_favorites,
    judge_favorites,
    step_through_favorite,
    get_favorites,
)
from haberdash.functions.values import non_empty
from haberdash.inventory.stock import match_stock_counts, aggregate_stock_counts
from haberdash.inventory.variant_tables import explode_variants
from haberdash.operators.joins import anti_join, union_all
from haberdash.orders.access import with_order
from haberdash.orders.notices import OUTBOX_TABLE, build_notifications
from haberdash.orders.refunds import refund_outcome
from haberdash.orders.status import (
    chain_statuses,
    build_status_notifications,
    status_outcome,
    step_through_statuses,
)
from haberdash.payments.events import is_kind
from haberdash.streaming.feed import (
    StepResult,
    MicroBatch,
    StreamOptions,
    StreamingStep,
    StreamingJob,
)
from haberdash.streaming.memory import NativeStateOperator, StateMachine
from haberdash.streaming.scopes import filter_to_scope
from haberdash.streaming.upserts import read_current_rows
from haberdash.vocabulary import CATALOG_KEY, PRODUCT_KEY, VARIANT_KEY

FEED = "shop_requests"


def stock_count_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    progress_dir: str | None = None,
    pace: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Upsert absolute stock counts into `variant_stock`, keeping each variant's latest valid count.

    Returns the variants that received a valid count.
    """
    steps = [
        StreamingStep(
            "requests", _deduplicate_requests("set_stock"), _match_stock_counts
        ),
        StreamingStep(
            "variants", NativeStateOperator(_apply_or_reject_counts), _update_stock
        ),
    ]
    job = StreamingJob("stock_count_upsert", FEED, steps)
    state = job.run(spark, data_dir, output_dir, progress_dir, pace)
    return (
        read_current_rows(state, "variant_stock")
        .dropna(subset="last_seq")
        .drop("size", "color")
    )


def favorite_intake(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    progress_dir: str | None = None,
    pace: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Apply favorite and unfavorite requests to the `favorites` table and return their outcomes."""
    state_machine = StateMachine(
        _pending_favorite_key, step_through_favorite, judge_favorites
    )
    steps = [
        StreamingStep(
            "requests",
            _deduplicate_requests("favorite", "unfavorite"),
            _validate_favorites,
        ),
        StreamingStep("pairs", state_machine, _update_favorites),
    ]
    job = StreamingJob("favorite_intake", FEED, steps)
    state = job.run(spark, data_dir, output_dir, progress_dir, pace)
    return read_current_rows(state, "favorite_outcomes")


def order_notice_outbox(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    progress_dir: str | None = None,
    pace: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Queue customer notifications for admin status changes, shipments and refunds."""
    state_machine = StateMachine(
        _status_order_key, step_through_statuses, chain_statuses
    )
    steps = [
        StreamingStep(
            "requests",
            _deduplicate_requests("status", "refund"),
            _accept_order_requests,
        ),
        StreamingStep("orders", state_machine, _update_notifications),
    ]
    job = StreamingJob("order_notice_outbox", FEED, steps)
    return read_current_rows(
        job.run(spark, data_dir, output_dir, progress_dir, pace), OUTBOX_TABLE
    )


def _deduplicate_requests(*kinds: str) -> NativeStateOperator:
    return NativeStateOperator(
        lambda df: df.filter(is_kind(*kinds)).dropDuplicates(["seq"])
    )


def _get_referenced_products(batch: MicroBatch) -> DataFrame:
    scope = batch.scope(batch.rows, PRODUCT_KEY)
    return filter_to_scope(batch.shop.products, scope and scope.named(*CATALOG_KEY))


def _match_stock_counts(batch: MicroBatch) -> StepResult:
    return StepResult(match_stock_counts(batch.rows, _get_referenced_products(batch)))


def _apply_or_reject_counts(counts: DataFrame) -> DataFrame:
    rejection = struct(
        "seq", *PRODUCT_KEY, "size", "color", "quantity", col("outcome").alias("reason")
    )
    rejected_df = counts.filter(col("outcome") != "counted").select(
        rejection.alias("refusal")
    )
    return union_all([aggregate_stock_counts(counts), rejected_df])


def _update_stock(batch: MicroBatch) -> StepResult:
    stock_df = counted_df = batch.rows.filter(col("refusal").isNull()).drop("refusal")
    if batch.is_first:
        uncounted_df = anti_join(
            explode_variants(batch.shop.products), counted_df, VARIANT_KEY
        )
        initial_cols = {
            "old_stock": col("stock"),
            "new_stock": col("stock"),
            "requests": lit(0),
        }
        stock_df = union_all(
            [counted_df, uncounted_df.withColumns(initial_cols).drop("stock")]
        )
    rejected_df = batch.rows.dropna(subset="refusal").select("refusal.*")
    tables = {
        "variant_stock": batch.replace(stock_df, counted_df.select(VARIANT_KEY)),
        "stock_counts_refused": batch.replace(
            rejected_df, rejected_df.select("seq").limit(0)
        ),
    }
    return StepResult(tables=tables)


def _validate_favorites(batch: MicroBatch) -> StepResult:
    existing_df = filter_to_scope(
        get_favorites(batch.shop.feedback), batch.scope(batch.rows, ["user_id"])
    )
    validated_df = validate_favorite_requests(
        batch.rows, batch.shop.users, _get_referenced_products(batch), existing_df
    )
    return StepResult(validated_df.withColumn("weight", lit(1)))


def _pending_favorite_key() -> Column:
    return when(col("outcome").isNull(), concat_ws(":", *FAVORITE_KEY))


def _update_favorites(batch: MicroBatch) -> StepResult:
    existing_df = get_favorites(batch.shop.feedback).filter(lit(batch.is_first))
    changes_df = batch.added.filter("is_last_change").select(
        "seq", "received_at", *FAVORITE_KEY, "outcome"
    )
    favorites_df = get_current_favorites(existing_df, changes_df)
    tables = {
        "favorites": batch.replace(favorites_df, changes_df.select(FAVORITE_KEY)),
        "favorite_outcomes": batch.upsert(
            lambda df: df.select("seq", "outcome"), ["seq"]
        ),
    }
    return StepResult(tables=tables)


def _accept_order_requests(batch: MicroBatch) -> StepResult:
    scope = batch.scope(batch.rows, ["order_id"])
    orders_df = filter_to_scope(batch.shop.orders, scope and scope.named("id"))
    outcome = when(is_kind("status"), status_outcome()).otherwise(refund_outcome())
    requests_df = with_order(batch.rows, orders_df, batch.shop.users)
    accepted_df = requests_df.filter(outcome.isin("applied", "refunded")).select(
        "seq",
        "kind",
        "order_id",
        "order.email",
        "args.status",
        col("order.status").alias("previous_status"),
        non_empty("args.tracking_number").alias("given_number"),
        lit(1).alias("weight"),
    )
    return StepResult(accepted_df)


def _status_order_key() -> Column:
    return when(is_kind("status"), col("order_id"))


def _update_notifications(batch: MicroBatch) -> StepResult:
    def build_outbox_rows(requests_df: DataFrame) -> DataFrame:
        refunds_df = build_notifications(
            requests_df.filter(is_kind("refund")), "refunded", recipient="email"
        )
        return build_status_notifications(
            requests_df.filter(is_kind("status"))
        ).unionByName(refunds_df)

    return StepResult(
        tables={OUTBOX_TABLE: batch.upsert(build_outbox_rows, ["seq", "notice"])}
    )
