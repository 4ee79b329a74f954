"""Co-partition orders and order lines for the many jobs that join them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, percentile_approx

from haberdash.operators.joins import union_with_label
from haberdash.sources.buckets import KEY_RANGE, BucketSpec
from haberdash.sources.shop import Output, Shop

ORDER_KEYS = {"shop_orders": "id", "order_items": "order_id"}


def order_colocation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    ranges: int = 32,
    buckets: int | None = None,
) -> DataFrame:
    """Rewrite orders and order lines with matching range partitions and buckets on the order id.

    With this layout, joining the tables and nesting lines under orders need no shuffle, and an
    order search scans only the ranges that cover the requested page. Jobs that overwrite or append
    to either table preserve the layout. Each append adds a scan to later queries until this job
    compacts the table again.

    `buckets` defaults to the number of shuffle partitions. Each bucket is read by a single task, so
    avoid this layout for skewed data where one order has a large share of the lines.

    Returns the row count per table and range.
    """
    if ranges < 1:
        raise ValueError("ranges must be at least 1")
    shop = Shop.open(spark, data_dir)
    num_buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order_ids = shop.orders.select("id").union(shop.lines.select("order_id"))
    # Use percentiles so that outlier ids do not inflate the range width.
    low, high = order_ids.agg(percentile_approx("id", [0.01, 0.99])).first()[0] or (
        0,
        0,
    )
    range_width = 1 << ((high - low) // ranges).bit_length()
    tables = {
        name: Output(
            shop.table(name), buckets=BucketSpec(key, num_buckets, range_width)
        )
        for name, key in ORDER_KEYS.items()
    }
    published = shop.publish(output_dir, tables)
    row_counts = {
        name: published.ranged(name).groupBy(KEY_RANGE).count() for name in ORDER_KEYS
    }
    first_id = (col(KEY_RANGE) * range_width).alias("first_order_id")
    return union_with_label(row_counts, "table_name").select(
        "table_name", first_id, col("count").alias("rows")
    )
