"""Bulk stock updates for one size across all main products of a brand."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    concat,
    lit,
    struct,
    to_json,
    to_variant_object,
)

from haberdash.catalog.brands import DEFAULT_BRAND, filter_by_brand
from haberdash.functions.values import compute_once, is_true, or_zero
from haberdash.functions.variants import parse_variants, variant_elements
from haberdash.inventory.stock import set_stock_levels
from haberdash.inventory.variant_tables import explode_variants
from haberdash.operators.changes import update_from
from haberdash.sources.shop import Shop
from haberdash.sources.storage import materialize
from haberdash.vocabulary import CATALOG_KEY, VARIANT_KEY


def restock_size(products: DataFrame, size: str, quantity: int) -> DataFrame:
    """Return the variants of one size with their old_stock and stock after adding `quantity`."""
    variants = explode_variants(products).filter(col("size") == size)
    return variants.select(
        *VARIANT_KEY,
        "color",
        col("stock").alias("old_stock"),
        (or_zero("stock").cast("bigint") + quantity).alias("stock"),
    )


def append_size(products: DataFrame, size: str, stock: int) -> DataFrame:
    """Add a size to the products that lack it, using the colour of their first variant.

    Returns the new variants, each with its product's updated `variants` JSON. Products without
    variants are skipped because they have no colour to copy.
    """
    existing = col("own")
    missing_size = products.withColumn("own", compute_once(parse_variants())).filter(
        (F.size(existing) > 0) & ~is_true(array_contains(existing["size"], size))
    )
    color = existing[0]["color"].alias("color")
    fields = [lit(size).alias("size"), color, lit(stock).alias("stock")]
    extended = concat(variant_elements(), array(to_variant_object(struct(*fields))))
    return missing_size.select(
        *CATALOG_KEY,
        F.size(existing).alias("pos"),
        *fields,
        to_json(extended).alias("variants"),
    )


def brand_size_restock(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    brand: str = DEFAULT_BRAND,
    size: str = "M",
    quantity: int = 5,
) -> DataFrame:
    """Add `quantity` to the stock of each of a brand's variants in the given size."""
    shop = Shop.open(spark, data_dir)
    products = filter_by_brand(shop.products, shop.brands, brand)
    restocked = materialize(restock_size(products, size, quantity))
    tables = {
        "shop_products": set_stock_levels(shop.products, restocked),
        "brand_restock": restocked,
    }
    return shop.publish(output_dir, tables).table("brand_restock")


def brand_size_addition(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    brand: str = DEFAULT_BRAND,
    size: str = "XXL",
    stock: int = 3,
) -> DataFrame:
    """Add a size to a brand's products and return the new variants."""
    shop = Shop.open(spark, data_dir)
    products = filter_by_brand(shop.products, shop.brands, brand)
    added = materialize(append_size(products, size, stock))
    updates = added.select(*CATALOG_KEY, "variants")
    tables = {
        "shop_products": update_from(shop.products, updates, CATALOG_KEY),
        "added_sizes": added.drop("variants").withColumnRenamed("id", "product_id"),
    }
    return shop.publish(output_dir, tables).table("added_sizes")
