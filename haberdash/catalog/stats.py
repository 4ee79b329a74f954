"""Product counts per store."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, lit

from haberdash.catalog.tables import filter_storefront_products
from haberdash.functions.products import in_table
from haberdash.functions.values import is_true, or_zero
from haberdash.operators.joins import union_with_label, union_all
from haberdash.sources.shop import Shop
from haberdash.vocabulary import KIDS, MAIN, SNEAKERS, STORE_TYPES

# Admin actions that remove a product from its collection.
DELETING_ACTIONS = ("delete", "hardDelete", "permDelete")


def count_by_store(products: DataFrame) -> DataFrame:
    """Count active and new products in each of the three storefront stores.

    new_count is null for a store with no active products.
    """
    stores = (STORE_TYPES[table] for table in (MAIN, SNEAKERS, KIDS))
    return _count_active(filter_storefront_products(products), stores)


def count_by_collection(products: DataFrame) -> DataFrame:
    """Count active and new main products by their own store_type, excluding deleted ones."""
    is_deleted = is_true(col("action_type").isin(*DELETING_ACTIONS))
    listed_products = products.filter(
        in_table(MAIN) & ~is_deleted & (col("store_type") != "deleted")
    )
    return _count_active(listed_products, STORE_TYPES.values()).fillna(0, "new_count")


def compute_health_counts(products: DataFrame) -> DataFrame:
    """Count total, active and in-stock products by table and store type, by table, and overall."""
    base_counts = products.groupBy("source_table", "store_type").agg(
        count("*").alias("total"),
        count_if("active").alias("active"),
        count_if(col("stock_status") == "in_stock").alias("in_stock"),
    )
    sums = [
        or_zero(F.sum(name)).alias(name) for name in ("total", "active", "in_stock")
    ]
    rollup_levels = {
        "store_type": base_counts,
        "table": base_counts.groupBy("source_table").agg(*sums),
        "all": base_counts.agg(*sums),
    }
    return union_with_label(rollup_levels, "level")


def store_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active and new products per store, by source table and by main table store type."""
    products = Shop.open(spark, data_dir).products
    reports = {
        "stores": count_by_store(products),
        "collections": count_by_collection(products),
    }
    return union_with_label(reports, "report")


def catalog_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, active and in-stock products per table and store type, with subtotals."""
    return compute_health_counts(Shop.open(spark, data_dir).products)


def _count_active(products: DataFrame, required_stores: Iterable[str]) -> DataFrame:
    active_products = products.filter("active").select(
        "store_type", is_true("is_new").cast("int").alias("is_new")
    )
    stores = explode(lit(list(required_stores))).alias("store_type")
    return (
        union_all([active_products, products.sparkSession.range(1).select(stores)])
        .groupBy("store_type")
        .agg(count("is_new").alias("total"), F.sum("is_new").alias("new_count"))
    )
