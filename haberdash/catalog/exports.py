"""Catalog exports: the sitemap feed and a human-readable product sheet."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    format_string,
    lit,
    transform,
    when,
)

from haberdash.catalog.brands import with_brand_name
from haberdash.functions.products import in_table
from haberdash.functions.values import non_empty, translate
from haberdash.functions.variants import parse_variants
from haberdash.operators.paging import page_number_for
from haberdash.operators.running import with_row_numbers
from haberdash.sources.shop import Shop
from haberdash.sources.text_files import as_csv, as_json_lines
from haberdash.vocabulary import CATALOG_KEY, DEFAULT_AS_OF, STORE_TYPES

# Display values for missing data and booleans in the product sheet.
LIST_PLACEHOLDERS = {"images": "-", "tags": "Aucun tag", "details": "-"}
BRAND_PLACEHOLDER = "-"
VARIANTS_PLACEHOLDER = "Aucun"
SOLD_OUT_LABEL = "Stock épuisé"
YES, NO = "OUI", "NON"


def stock_summary() -> Column:
    """Format a product's in-stock variants as a string, e.g. 'Noir(M):3, Noir(L):2'."""
    in_stock = F.filter(parse_variants(), lambda variant: variant["stock"] > 0)
    labels = transform(
        in_stock,
        lambda v: format_string("%s(%s):%d", v["color"], v["size"], v["stock"]),
    )
    summary = coalesce(non_empty(array_join(labels, ", ")), lit(SOLD_OUT_LABEL))
    return when(col("variants").isNull(), VARIANTS_PLACEHOLDER).otherwise(summary)


def product_sheet(products: DataFrame, brands: DataFrame) -> DataFrame:
    """Return one flat row per product, with arrays and booleans formatted as strings."""
    list_columns = [
        coalesce(array_join(name, ", "), lit(placeholder)).alias(name)
        for name, placeholder in LIST_PLACEHOLDERS.items()
    ]
    flag_columns = [
        when(col(name), YES).otherwise(NO).alias(name)
        for name in ("active", "is_new", "featured")
    ]
    return with_brand_name(products, brands).select(
        *CATALOG_KEY,
        "name",
        "price",
        coalesce("brand_name", lit(BRAND_PLACEHOLDER)).alias("brand_name"),
        *list_columns,
        *flag_columns,
        stock_summary().alias("stock_summary"),
    )


def build_sitemap_entries(
    products: DataFrame, as_of: datetime, chunk_size: int
) -> DataFrame:
    """Build a sitemap entry for every product, active or not, and assign it a chunk number.

    The store type is derived from the product's source table.
    """
    entries = products.filter(in_table(*STORE_TYPES)).select(
        translate("source_table", STORE_TYPES).alias("store_type"),
        col("id").cast("string"),
    )
    return with_row_numbers(entries, ["store_type", "id"]).select(
        "store_type",
        "id",
        lit(as_of).alias("updated_at"),
        lit(True).alias("active"),
        lit(False).alias("deleted"),
        page_number_for("position", chunk_size).alias("chunk"),
    )


def sitemap_feed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    chunk_size: int = 1_000,
) -> DataFrame:
    """Write chunked sitemap entries for all products of the four stores as JSON Lines."""
    shop = Shop.open(spark, data_dir)
    entries = build_sitemap_entries(shop.products, as_of, chunk_size)
    return shop.save(output_dir, "sitemap_feed", as_json_lines(entries))


def product_sheet_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a human-readable CSV of all products with their brand and stock summary."""
    shop = Shop.open(spark, data_dir)
    sheet = product_sheet(shop.products, shop.brands)
    return shop.save(output_dir, "product_sheet", as_csv(sheet))
