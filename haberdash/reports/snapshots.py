"""Daily snapshots of the three most expensive admin reports, retained for a week."""

from collections.abc import Sequence
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    inline,
    lit,
    struct,
    timestamp_seconds,
    to_json,
    trunc,
    unix_date,
)

from haberdash.functions.values import months_before, or_zero, utc_date
from haberdash.operators.changes import expire_rows
from haberdash.operators.joins import union_with_label, union_all
from haberdash.reports.order_days import (
    ORDER_DAYS,
    roll_up_order_days,
    refresh_order_days,
)
from haberdash.reports.rankings import best_selling_names
from haberdash.reports.sales import REPORT_MONTHS, keep_latest_months
from haberdash.sources.shop import Output, Shop
from haberdash.sources.storage import materialize, new_scratch_path
from haberdash.streaming.upserts import read_current_rows
from haberdash.vocabulary import DEFAULT_AS_OF

SNAPSHOT_RETENTION = timedelta(days=7)
SNAPSHOT_KEY = ["stat_type", "stat_date"]
# Maps each report to the column that is summed into its snapshot's `total`.
TOTAL_COLUMN_BY_REPORT = {
    "monthly_sales": "order_count",
    "customer_stats": "new_users",
    "top_products": "total_sold",
}


def store_snapshots(shop: Shop, output_dir: str, run_dates: Sequence[date]) -> Shop:
    """Write snapshots for the run dates that have none, then expire those past retention.

    Publishes `report_rows` (one JSON document per report row), `report_snapshots` (one row per
    snapshot, even for an empty report) and `report_snapshots_summary` (the expired count). Daily
    order aggregates are stored alongside them, and only changed days are re-aggregated.
    """
    output_shop = Shop.open(shop.spark, output_dir)
    parts_by_table = {
        name: [output_shop.table(name)] if name in output_shop else []
        for name in ("report_rows", "report_snapshots")
    }
    existing_dates = set()
    if "report_snapshots" in output_shop:
        existing_dates = {
            row.stat_date for row in output_shop.table("report_snapshots").collect()
        }
    if missing_dates := sorted(set(run_dates) - existing_dates):
        output_shop = refresh_order_days(
            output_shop, shop.orders, _window_start(missing_dates[0])
        )
        new_rows = materialize(
            _build_report_rows(
                shop, read_current_rows(output_shop, ORDER_DAYS), missing_dates
            )
        )
        parts_by_table["report_rows"].append(new_rows)
        parts_by_table["report_snapshots"].append(
            _summarize_snapshots(new_rows, missing_dates)
        )

    snapshot_time = timestamp_seconds(unix_date("stat_date").cast("bigint") * 86_400)
    (retained_rows, _), (retained_snapshots, expired_snapshots) = (
        expire_rows(
            union_all(parts),
            snapshot_time,
            SNAPSHOT_RETENTION,
            _start_of_day(max(run_dates)),
        )
        for parts in parts_by_table.values()
    )
    updated_tables = {
        "report_snapshots_summary": expired_snapshots.agg(count("*").alias("expired"))
    }
    if missing_dates:
        updated_tables["report_rows"] = Output(retained_rows, partition_by=SNAPSHOT_KEY)
        updated_tables["report_snapshots"] = retained_snapshots
    return output_shop.publish(output_dir, updated_tables)


def daily_report_snapshots(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    run_date: date = DEFAULT_AS_OF.date(),
    catch_up_days: int = 9,
) -> DataFrame:
    """Snapshot the three admin reports for `run_date` if missing, and expire those over a week old.

    Missed dates within the `catch_up_days` before the run date are backfilled, all in a single
    pass over the tables. Returns the row count and total of each retained snapshot.
    """
    shop = Shop.open(spark, data_dir)
    output_dir = output_dir or new_scratch_path(spark)
    backfill_dates = [
        run_date - timedelta(days=offset) for offset in range(1, catch_up_days + 1)
    ]
    output_shop = Shop.open(spark, output_dir)
    if "report_snapshots" in output_shop:
        latest_date = (
            output_shop.table("report_snapshots").agg(F.max("stat_date")).first()[0]
        )
        backfill_dates = [day for day in backfill_dates if day > latest_date]
    return store_snapshots(shop, output_dir, [*backfill_dates, run_date]).table(
        "report_snapshots"
    )


def _start_of_day(day: date) -> datetime:
    return datetime.combine(day, time(), UTC)


def _window_start(run_date: date) -> datetime:
    return months_before(_start_of_day(run_date), REPORT_MONTHS)


def _explode_run_dates(df: DataFrame, run_dates: Sequence[date]) -> DataFrame:
    windows = [
        struct(
            lit(run_date).alias("stat_date"),
            lit(_window_start(run_date).date()).alias("since"),
        )
        for run_date in run_dates
    ]
    return df.select("*", inline(array(*windows)))


def _build_report_rows(
    shop: Shop, order_days: DataFrame, run_dates: Sequence[date]
) -> DataFrame:
    """Build the rows of every report for each run date, serialized as JSON.

    Windows start at midnight, so rows are aggregated by day before being exploded by run date.
    """

    def assign_to_windows(daily_totals: DataFrame) -> DataFrame:
        window_rows = _explode_run_dates(daily_totals, run_dates).filter(
            col("day") >= col("since")
        )
        return window_rows.withColumn("month", trunc("day", "month"))

    period_columns = ["stat_date", "month"]
    recent_users = shop.users.filter(col("created_at") >= _window_start(min(run_dates)))
    daily_sign_ups = assign_to_windows(
        recent_users.groupBy(utc_date("created_at").alias("day")).count()
    )
    new_users = daily_sign_ups.groupBy(period_columns).agg(
        F.sum("count").alias("new_users")
    )
    monthly_totals = roll_up_order_days(assign_to_windows(order_days), period_columns)
    active_users = monthly_totals.select(
        *period_columns, col("buyers").alias("active_users")
    )
    sales = monthly_totals.withColumnRenamed("buyers", "unique_customers")
    best_sellers = best_selling_names(shop.lines, shop.products, shop.categories)
    reports = {
        "monthly_sales": keep_latest_months(sales, ["stat_date"]),
        "customer_stats": new_users.join(active_users, period_columns, "left").fillna(
            0, "active_users"
        ),
        "top_products": _explode_run_dates(best_sellers, run_dates).drop("since"),
    }
    serialized_reports = {
        name: report.select(
            "stat_date",
            col(TOTAL_COLUMN_BY_REPORT[name]).alias("total"),
            to_json(struct(*report.drop("stat_date").columns)).alias("data"),
        )
        for name, report in reports.items()
    }
    return union_with_label(serialized_reports, "stat_type")


def _summarize_snapshots(
    report_rows: DataFrame, run_dates: Sequence[date]
) -> DataFrame:
    report_types = report_rows.sparkSession.range(1).select(
        explode(lit(list(TOTAL_COLUMN_BY_REPORT))).alias("stat_type")
    )
    placeholders = _explode_run_dates(report_types, run_dates)
    return (
        union_all([report_rows, placeholders])
        .groupBy(SNAPSHOT_KEY)
        .agg(count("data").alias("row_count"), or_zero(F.sum("total")).alias("total"))
    )
