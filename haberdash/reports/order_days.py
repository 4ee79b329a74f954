"""Daily order aggregates that roll up exactly into any longer period.

Distinct buyer counts are not additive, so each day stores its buyers as bitmaps, one per bucket of
account ids. Each day also stores a checksum (`digest`) of its orders. Comparing checksums detects
changed days, however old they are, so only those days are re-aggregated.
"""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitmap_bit_position,
    bitmap_bucket_number,
    bitmap_construct_agg,
    bitmap_count,
    bitmap_or_agg,
    col,
    count,
    date_add,
    explode,
    isnull,
    lit,
    sequence,
    when,
    xxhash64,
)

from haberdash.functions.values import or_zero, sum_money, utc_date
from haberdash.operators.joins import semi_join
from haberdash.sources.shop import Shop
from haberdash.sources.storage import materialize, new_scratch_path, scratch_scope
from haberdash.streaming.upserts import Upsert, read_current_rows, publish_upserts
from haberdash.vocabulary import DEFAULT_AS_OF

ORDER_DAYS = "order_days"


def summarize_days(orders: DataFrame) -> DataFrame:
    """Aggregate order_count, digest, revenue and `buyers` per UTC `day` and account `bucket`.

    Guest orders have a null bucket and no bitmap. Orders without `created_at` are dropped.
    """
    bucket = bitmap_bucket_number("user_id").alias("bucket")
    buyer_bitmap = bitmap_construct_agg(bitmap_bit_position(or_zero("user_id")))
    return (
        _with_order_day(orders)
        .groupBy("day", bucket)
        .agg(
            *_checksum_aggregates(),
            sum_money("total_amount").alias("revenue"),
            buyer_bitmap.alias("buyers"),
        )
        .withColumn("buyers", when(col("bucket").isNotNull(), col("buyers")))
    )


def roll_up_order_days(
    order_days: DataFrame, period_columns: Sequence[str]
) -> DataFrame:
    """Return order_count, revenue and exact distinct `buyers`, grouped by `period_columns`."""
    totals = [
        F.sum("order_count").alias("order_count"),
        sum_money("revenue").alias("revenue"),
    ]
    bucket_totals = order_days.groupBy(*period_columns, "bucket").agg(
        *totals, bitmap_count(bitmap_or_agg("buyers")).alias("buyers")
    )
    return bucket_totals.groupBy(*period_columns).agg(
        *totals, F.sum("buyers").alias("buyers")
    )


def refresh_order_days(
    output_shop: Shop, orders: DataFrame, since: datetime | None = None
) -> Shop:
    """Incrementally refresh the `ORDER_DAYS` table of `output_shop`.

    `since` must be a UTC midnight, or None to cover the full history. Only changed days are
    upserted. Read the table with `read_current_rows`.
    """
    if since:
        orders = orders.filter(col("created_at") >= since)
    if ORDER_DAYS not in output_shop:
        return publish_upserts(
            output_shop, {ORDER_DAYS: Upsert(summarize_days(orders), ["day"])}, {}
        )

    existing_days = read_current_rows(output_shop, ORDER_DAYS)
    if since:
        existing_days = existing_days.filter(col("day") >= since.date())
    negated_checksums = existing_days.select(
        "day", *((-col(name)).alias(name) for name in ("order_count", "digest"))
    )
    checksums_by_day = (
        _with_order_day(orders)
        .groupBy("day")
        .agg(*_checksum_aggregates())
        .unionByName(negated_checksums)
        .groupBy("day")
    )
    has_changed = (F.sum("order_count") != 0) | (F.sum("digest") != 0)
    with scratch_scope():
        change_flags = checksums_by_day.agg(has_changed.alias("differs"))
        changed_days = materialize(change_flags.filter("differs").select("day"))
        if changed_days.isEmpty():
            return output_shop
        recomputed_days = summarize_days(
            semi_join(_with_order_day(orders), changed_days, "day")
        )
        return publish_upserts(
            output_shop,
            {ORDER_DAYS: Upsert(recomputed_days, ["day"], changed_days)},
            {},
        )


def rolling_active_buyers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    run_date: date = DEFAULT_AS_OF.date(),
    window_days: int = 30,
) -> DataFrame:
    """Return trailing-window orders, revenue and exact distinct buyers per day up to `run_date`.

    Days whose window has no orders are omitted. A rerun re-aggregates only the changed days.
    """
    if window_days < 1:
        raise ValueError("window_days must be at least 1")
    output_shop = Shop.open(spark, output_dir or new_scratch_path(spark))
    order_days = read_current_rows(
        refresh_order_days(output_shop, Shop.open(spark, data_dir).orders), ORDER_DAYS
    )
    day_offset = explode(sequence(lit(0), lit(window_days - 1))).alias("later")
    window_rows = order_days.select("*", day_offset).withColumn(
        "day", date_add("day", "later")
    )
    return roll_up_order_days(window_rows.filter(col("day") <= run_date), ["day"])


def _with_order_day(orders: DataFrame) -> DataFrame:
    return orders.dropna(subset="created_at").withColumn("day", utc_date("created_at"))


def _checksum_aggregates() -> list[Column]:
    cents = (col("total_amount") * 100).cast("decimal(22,0)")
    row_hash = xxhash64(isnull("user_id"), "user_id", cents).cast("decimal(20,0)")
    return [count("*").alias("order_count"), F.sum(row_hash).alias("digest")]
