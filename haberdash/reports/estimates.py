"""Approximate reports built from fixed-size sketches, aggregated map-side before the shuffle."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    quarter,
    year,
)

from haberdash.functions.values import to_cents, to_euros, utc_date, utc_month
from haberdash.reports.sales import join_lines_to_products
from haberdash.sources.shop import Shop

# 2^14 HyperLogLog registers give a standard error of 0.8%.
HLL_LG_CONFIG_K = 14
# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000
PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def build_buyer_sketches(
    orders: DataFrame, lines: DataFrame, products: DataFrame
) -> DataFrame:
    """Return the exact line count and a mergeable HLL sketch of buyers per brand and quarter."""
    order_date = utc_date("created_at")
    order_buyers = orders.dropna(subset=["user_id", "created_at"]).select(
        col("id").alias("order_id"),
        "user_id",
        concat_ws("-Q", year(order_date), quarter(order_date)).alias("period"),
    )
    return (
        join_lines_to_products(
            lines, products.dropna(subset="brand_id"), "brand_id", all_stores=True
        )
        .join(order_buyers, "order_id")
        .groupBy("brand_id", "period")
        .agg(
            count("*").alias("line_count"),
            hll_sketch_agg("user_id", HLL_LG_CONFIG_K).alias("sketch"),
        )
    )


def estimate_distinct_buyers(sketches: DataFrame) -> DataFrame:
    """Merge sketches from one or more runs into estimates per brand and period, including 'all'."""
    return (
        sketches.withColumn("period", explode(array("period", lit("all"))))
        .groupBy("brand_id", "period")
        .agg(
            F.sum("line_count").alias("line_count"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("buyers"),
        )
    )


def approx_brand_buyers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct buyers per brand, by quarter and for all time, from stored sketches."""
    shop = Shop.open(spark, data_dir)
    sketches = build_buyer_sketches(shop.orders, shop.lines, shop.products)
    return estimate_distinct_buyers(
        shop.save(output_dir, "brand_buyer_sketches", sketches)
    )


def approx_order_value_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate order value percentiles per month and shipping method, for shipping thresholds."""
    percentile_cents = percentile_approx(
        to_cents("total_amount"), list(PERCENTILES.values()), PERCENTILE_ACCURACY
    )
    return (
        Shop.open(spark, data_dir)
        .orders.dropna(subset="created_at")
        .groupBy(
            utc_month("created_at").alias("month"),
            coalesce("shipping_method", lit("standard")).alias("shipping_method"),
        )
        .agg(
            count("*").alias("order_count"),
            *(
                to_euros(percentile_cents[i]).alias(name)
                for i, name in enumerate(PERCENTILES)
            ),
        )
    )
