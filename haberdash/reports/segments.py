"""RFM segmentation: rank every account with orders by recency, frequency and spend."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    datediff,
    lit,
    posexplode,
)

from haberdash.functions.values import (
    TOTAL_TYPE,
    is_true,
    sum_money,
    utc_date,
    integer_divide,
)
from haberdash.operators.joins import lookup_join
from haberdash.operators.running import sum_before, with_running_aggregates
from haberdash.orders.access import is_not_cancelled
from haberdash.sources.shop import Shop
from haberdash.sources.storage import materialize
from haberdash.vocabulary import DEFAULT_AS_OF

MAX_SCORE = 5


def score_customers(customers: DataFrame) -> DataFrame:
    """Add RFM scores from 1 to 5, each based on the exact share of customers ranked strictly lower.

    Only distinct values are ranked, so the many single-order customers collapse into one row.
    """
    metrics = {
        "recency_score": -col("recency_days").cast(TOTAL_TYPE),
        "frequency_score": col("order_count").cast(TOTAL_TYPE),
        "spend_score": col("spent"),
    }
    unpivoted = customers.select(
        posexplode(array(*metrics.values())).alias("measure", "merit")
    )
    value_counts = unpivoted.groupBy("measure", "merit").count()
    ranked = with_running_aggregates(
        value_counts, ["merit"], ["measure"], worse=sum_before("count")
    )
    score = 1 + integer_divide(col("worse") * MAX_SCORE, max(customers.count(), 1))
    for metric_index, (score_name, metric) in enumerate(metrics.items()):
        metric_ranks = ranked.filter(col("measure") == metric_index)
        score_lookup = metric_ranks.select("merit", score.cast("int").alias(score_name))
        customers = lookup_join(
            customers.withColumn("merit", metric), score_lookup, "merit"
        ).drop("merit")
    return customers.withColumn("segment", concat_ws("", *metrics))


def customer_value_segments(
    spark: SparkSession, data_dir: str, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Score each account by the recency, frequency and value of its orders before `as_of`.

    Cancelled orders are excluded. `accepts_marketing` flags the accounts a campaign may contact.
    """
    shop = Shop.open(spark, data_dir)
    recency_days = datediff(utc_date(lit(as_of)), utc_date(F.max("created_at")))
    rfm_metrics = (
        shop.orders.filter(is_not_cancelled() & (col("created_at") < as_of))
        .groupBy("user_id")
        .agg(
            recency_days.alias("recency_days"),
            count("*").alias("order_count"),
            sum_money("total_amount").alias("spent"),
        )
    )
    accepts_marketing = is_true("notification_settings.marketing").alias(
        "accepts_marketing"
    )
    accounts = shop.users.select(col("id").alias("user_id"), accepts_marketing)
    scored = score_customers(materialize(rfm_metrics.join(accounts, "user_id")))
    return scored.select(*scored.drop("accepts_marketing").columns, "accepts_marketing")
