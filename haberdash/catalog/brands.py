"""Brand directory, bulk product updates, name normalization and logo URLs.

A main product references its brand in two ways, as free text and by brand_id, and the two may
disagree. A product belongs to a brand if either one matches the brand name exactly.
"""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    lit,
    lower,
    replace,
    upper,
    when,
)

from haberdash.functions.products import in_table
from haberdash.functions.values import PRICE_TYPE, first_match
from haberdash.operators.changes import update_where
from haberdash.operators.joins import union_all
from haberdash.operators.running import with_row_numbers
from haberdash.sources.shop import Shop
from haberdash.vocabulary import IMAGE_HOST, MAIN, STORE_TYPES

DEFAULT_BRAND = "Valdorne"

# (substring, canonical name) pairs, applied in order, each to the output of the previous rule.
NORMALIZATION_RULES = (
    ("valdorne", "Valdorne"),
    ("orsk", "Orsk & Fael"),
    ("kessal", "Brume Kessal"),
    ("élvarin", "Élvarin"),
    ("brume", "Groupe Kessal"),
)

# Logo paths that cannot be derived from the brand name.
LOGO_OVERRIDES = {
    "T.Q. Morvesk": "TQ/tq_2_b.png",
    "D'Ambrecy": "DAMBRECY/dambrecy_b.png",
}


@dataclass(frozen=True)
class BrandChange:
    """Updates to apply to all products of a brand. Fields set to None are ignored."""

    price_percent: Decimal | None = None
    name_prefix: str | None = None
    featured: bool | None = None
    active: bool | None = None
    is_new: bool | None = None
    store_type: str | None = None
    description: str | None = None
    tags: list[str] | None = None
    details: list[str] | None = None

    def new_values(self) -> dict[str, Column]:
        values = {
            name: lit(value)
            for name, value in asdict(self).items()
            if value is not None and name not in ("price_percent", "name_prefix")
        }
        if self.price_percent is not None:
            factor = 1 + Decimal(self.price_percent) / 100
            values["price"] = F.round(col("price") * factor, 2).cast(PRICE_TYPE)
        if self.name_prefix:
            values["name"] = concat(lit(f"{self.name_prefix} "), "name")
        return values


def with_brand_name(df: DataFrame, brands: DataFrame) -> DataFrame:
    """Add `brand_name` by looking up brand_id, or null if there is no match."""
    brand_names = brands.select(
        col("id").alias("brand_id"), col("name").alias("brand_name")
    )
    return df.join(brand_names, "brand_id", "left").select(*df.columns, "brand_name")


def match_brand(products: DataFrame, brands: DataFrame, brand: str) -> DataFrame:
    """Add `matched_by`: 'text', 'link' or 'both' for the brand's main products, else null."""
    matches_text = col("brand") == brand
    matches_link = col("brand_name") == brand
    match_type = first_match(
        (matches_text & matches_link, "both"),
        (matches_text, "text"),
        (matches_link, "link"),
    )
    enriched = with_brand_name(products, brands.filter(col("name") == brand))
    return enriched.withColumn("matched_by", when(in_table(MAIN), match_type)).drop(
        "brand_name"
    )


def filter_by_brand(products: DataFrame, brands: DataFrame, brand: str) -> DataFrame:
    return match_brand(products, brands, brand).dropna(subset="matched_by")


def bulk_update_brand(
    products: DataFrame, brands: DataFrame, brand: str, change: BrandChange
) -> DataFrame:
    """Update the brand's products and return the full catalog with matched_by and previous_price."""
    matched = match_brand(products, brands, brand).withColumn(
        "previous_price", col("price")
    )
    return update_where(matched, col("matched_by").isNotNull(), change.new_values())


def build_brand_directory(products: DataFrame, brands: DataFrame) -> DataFrame:
    """Return every brand name in use, numbered in sort order, with counts of its main products."""
    brand_names = array_compact(array_distinct(array("brand", "brand_name")))
    products_by_brand = with_brand_name(products.filter(in_table(MAIN)), brands).select(
        explode(brand_names).alias("name"),
        "id",
        "store_type",
        "active",
        "is_new",
        "featured",
    )
    store_type = col("store_type")
    stores = list(STORE_TYPES.values())
    counts = (
        union_all([products_by_brand, brands.select("name")])
        .groupBy("name")
        .agg(
            count("id").alias("total"),
            count_if("active").alias("active"),
            count_if("is_new").alias("new_count"),
            count_if("featured").alias("featured"),
            *(count_if(store_type == store).alias(store) for store in stores),
            (count("id") - count_if(store_type.isin(stores))).alias("other"),
        )
    )
    return with_row_numbers(counts, ["name"]).select(
        "name", "position", *counts.columns[1:]
    )


def normalize_brand(text: Column | str, rules: Sequence[tuple[str, str]]) -> Column:
    """Apply rules in order, replacing text that contains a pattern (case-insensitive) with its name."""

    def apply_rule(current: Column, rule: Column) -> Column:
        return when(lower(current).contains(lower(rule[0])), rule[1]).otherwise(current)

    rules_array = lit([list(rule) for rule in rules]).cast("array<array<string>>")
    return aggregate(rules_array, text, apply_rule)


def assign_logos(
    brands: DataFrame, base_url: str, overrides: Mapping[str, str]
) -> DataFrame:
    """Set logo_url from the overrides or the brand name, and add `overridden` and `changed` flags."""
    compact_name = replace("name", lit(" "))
    default_path = concat(
        upper(compact_name), lit("/"), lower(compact_name), lit("_b.png")
    )
    override_paths = [
        when(col("name") == name, path) for name, path in overrides.items()
    ]
    logo_url = concat(lit(base_url), coalesce(*override_paths, default_path))
    return brands.withColumns(
        {
            "logo_url": logo_url,
            "overridden": col("name").isin(list(overrides)),
            "changed": ~logo_url.eqNullSafe(col("logo_url")),
        }
    )


def brand_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a sorted brand directory with main product counts by store type and status."""
    shop = Shop.open(spark, data_dir)
    return build_brand_directory(shop.products, shop.brands)


def brand_repricing(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    brand: str = DEFAULT_BRAND,
    price_percent: Decimal | None = Decimal(-15),
    name_prefix: str | None = "Soldes",
    featured: bool | None = True,
    active: bool | None = None,
    is_new: bool | None = None,
    store_type: str | None = None,
) -> DataFrame:
    """Bulk update all products of one brand; by default, put them on sale.

    Writes the full catalog and returns the updated products.
    """
    shop = Shop.open(spark, data_dir)
    change = BrandChange(
        price_percent, name_prefix, featured, active, is_new, store_type
    )
    updated = bulk_update_brand(shop.products, shop.brands, brand, change)
    tables = {
        "shop_products": updated.drop("matched_by", "previous_price"),
        "brand_repricing": updated.dropna(subset="matched_by").select(
            "id",
            "matched_by",
            "name",
            "previous_price",
            "price",
            "old_price",
            "featured",
        ),
    }
    return shop.publish(output_dir, tables).table("brand_repricing")


def brand_name_cleanup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    rules: Sequence[tuple[str, str]] = NORMALIZATION_RULES,
) -> DataFrame:
    """Normalize the main products' free-text brands to canonical names and return the changes."""
    shop = Shop.open(spark, data_dir)
    products = shop.products.withColumn("old_brand", col("brand"))
    cleaned = update_where(
        products, in_table(MAIN), {"brand": normalize_brand("brand", rules)}
    )
    changed = cleaned.filter(col("brand") != col("old_brand"))
    tables = {
        "shop_products": cleaned.drop("old_brand"),
        "brand_name_cleanup": changed.select("id", "old_brand", "brand"),
    }
    return shop.publish(output_dir, tables).table("brand_name_cleanup")


def brand_logo_migration(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    base_url: str = f"https://{IMAGE_HOST}/brands/",
    overrides: Mapping[str, str] = LOGO_OVERRIDES,
) -> DataFrame:
    """Migrate every brand's logo URL to a new host."""
    shop = Shop.open(spark, data_dir)
    brands = assign_logos(shop.brands, base_url, overrides)
    tables = {
        "brands": brands.drop("overridden", "changed"),
        "brand_logo_migration": brands.select(
            "id", "name", "logo_url", "overridden", "changed"
        ),
    }
    return shop.publish(output_dir, tables).table("brand_logo_migration")
