"""Days of cover and reorder quantities per variant, based on recent sales."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, try_divide

from haberdash.functions.values import or_zero, integer_divide
from haberdash.inventory.stock import match_variants
from haberdash.inventory.variant_tables import explode_variants
from haberdash.orders.access import get_uncancelled_lines
from haberdash.sources.shop import Shop
from haberdash.vocabulary import DEFAULT_AS_OF, PRODUCT_KEY, VARIANT_KEY


def stock_replenishment(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    history_days: int = 90,
    cover_days: int = 30,
) -> DataFrame:
    """Compute recent sales, days of cover and reorder quantity per variant of an active product.

    Sales cover the `history_days` before `as_of` and include units that were later returned. The
    reorder quantity brings the stock up to `cover_days` of sales at that rate.
    """
    shop = Shop.open(spark, data_dir)
    created_at = col("created_at")
    recent_orders = shop.orders.filter(
        (created_at >= as_of - timedelta(history_days)) & (created_at < as_of)
    )
    active_products = shop.products.filter("active")
    demand = (
        get_uncancelled_lines(shop.lines.filter(col("quantity") > 0), recent_orders)
        .groupBy(*PRODUCT_KEY, "variant_info.size", "variant_info.color")
        .agg(F.sum("quantity").alias("units"))
    )
    matched = match_variants(demand, active_products, "any_case")
    sales = matched.groupBy(VARIANT_KEY).agg(F.sum("units").alias("sold"))

    stock = greatest("stock", lit(0))
    sold = or_zero("sold")
    target_stock = integer_divide(sold * cover_days + history_days - 1, history_days)
    return (
        explode_variants(active_products)
        .join(sales, VARIANT_KEY, "left")
        .select(
            *VARIANT_KEY,
            "size",
            "color",
            stock.alias("stock"),
            sold.alias("sold"),
            try_divide(stock.cast("bigint") * history_days, sold).alias(
                "days_of_cover"
            ),
            greatest(target_stock - stock, lit(0)).alias("reorder"),
        )
    )
