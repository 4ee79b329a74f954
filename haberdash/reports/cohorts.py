"""Monthly retention of customer cohorts, defined by the month of each customer's first order."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    lit,
    map_from_entries,
    months_between,
    sequence,
    struct,
    try_element_at,
)

from haberdash.functions.values import TOTAL_TYPE, or_zero, sum_money, utc_month
from haberdash.orders.access import is_not_cancelled
from haberdash.sources.shop import Shop
from haberdash.vocabulary import DEFAULT_AS_OF


def customer_cohort_retention(
    spark: SparkSession, data_dir: str, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Compute buyers, retention and revenue per cohort and month up to `as_of`.

    Guest and cancelled orders are excluded. Months without orders are filled with zeros.
    """
    orders = Shop.open(spark, data_dir).orders.dropna(subset="user_id")
    # Pre-aggregate to one row per user and month to keep the window partitions small.
    activity = (
        orders.filter(is_not_cancelled() & (col("created_at") < as_of))
        .groupBy("user_id", utc_month("created_at").alias("month"))
        .agg(F.sum("total_amount").alias("spent"))
        .withColumn("cohort", F.min("month").over(Window.partitionBy("user_id")))
        .groupBy("cohort", months_between("month", "cohort").cast("int").alias("age"))
        .agg(count("*").alias("buyers"), sum_money("spent").alias("revenue"))
    )
    last_month = utc_month(lit(as_of - timedelta(microseconds=1)))
    ages = sequence(lit(0), months_between(last_month, "cohort").cast("int"))
    month_metrics = try_element_at("months", "age")
    cohort_size = col("months")[0]["buyers"]
    buyers = or_zero(month_metrics["buyers"])
    revenue = or_zero(month_metrics["revenue"]).cast(TOTAL_TYPE)
    metrics_by_age = map_from_entries(
        collect_list(struct("age", struct("buyers", "revenue")))
    )
    cumulative_window = Window.partitionBy("cohort").orderBy("age")
    return (
        activity.groupBy("cohort")
        .agg(metrics_by_age.alias("months"))
        .withColumn("age", explode(ages))
        .select(
            "cohort",
            "age",
            cohort_size.alias("cohort_size"),
            buyers.alias("buyers"),
            (buyers / cohort_size).alias("retention"),
            revenue.alias("revenue"),
            F.sum(revenue)
            .over(cumulative_window)
            .cast(TOTAL_TYPE)
            .alias("cumulative_revenue"),
        )
    )
