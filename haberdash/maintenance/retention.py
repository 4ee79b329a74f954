"""Data retention: delete rows that have exceeded their time to live (TTL)."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from haberdash.operators.changes import expire_rows
from haberdash.operators.joins import union_with_label
from haberdash.sources.shop import Shop, require_explicit_arg
from haberdash.vocabulary import DEFAULT_AS_OF


def table_expiry(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    table: str | None = None,
    time_column: str = "received_at",
    keep_minutes: int | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Delete rows older than the table's TTL.

    Returns the row count and the min and max timestamps for both retained and expired rows.
    Publishing requires `table`, `keep_minutes` and `as_of`; a dry run defaults to a one-week TTL
    on payment webhook events.
    """
    table = require_explicit_arg("table", table, output_dir, for_trial="payment_events")
    keep_minutes = require_explicit_arg(
        "keep_minutes", keep_minutes, output_dir, for_trial=7 * 24 * 60
    )
    as_of = require_explicit_arg(
        "as_of", as_of, output_dir, for_trial=DEFAULT_AS_OF + timedelta(days=30)
    )
    shop = Shop.open(spark, data_dir)
    timestamp = col(time_column)
    retained_df, expired_df = expire_rows(
        shop.table(table), timestamp, timedelta(minutes=keep_minutes), as_of
    )
    metrics = [
        count("*").alias("row_count"),
        F.min(timestamp).alias("oldest"),
        F.max(timestamp).alias("newest"),
    ]
    summary_df = union_with_label(
        {"kept": retained_df.agg(*metrics), "expired": expired_df.agg(*metrics)}, "fate"
    )
    published_shop = shop.publish(
        output_dir, {table: retained_df, "table_expiry_summary": summary_df}
    )
    return published_shop.table("table_expiry_summary")
