"""Audit and repair the raw variants JSON of products."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_except,
    array_size,
    coalesce,
    col,
    exists,
    lit,
    map_contains_key,
    map_keys,
    size,
    to_json,
    transform_keys,
    when,
)

from haberdash.catalog.tables import select_with_product_key
from haberdash.functions import json_values as js
from haberdash.functions.values import first_match, is_true, or_zero
from haberdash.functions.variants import (
    transform_objects,
    variant_stock,
    variant_elements,
)
from haberdash.operators.changes import update_from
from haberdash.sources.shop import Shop
from haberdash.sources.storage import materialize
from haberdash.vocabulary import CATALOG_KEY, PRODUCT_KEY

REQUIRED_KEYS = ("size", "color", "stock")
# Maps the French keys written by bulk imports to their canonical names.
KEY_ALIASES = {"taille": "size", "couleur": "color"}


def audit_variants(
    products: DataFrame, aliases: Mapping[str, str] = KEY_ALIASES
) -> DataFrame:
    """Classify each product's variants JSON and determine how to repair it.

    `shape` is missing, non_array, empty, bad_keys (no element has all required keys) or ok.
    `action` is 'mapped' if renaming the aliases fixes bad keys, 'reset' for other malformed JSON,
    else 'kept'. `original` and `repaired` hold the JSON before and after, and are null if kept.
    """
    stored, renamed, shape, action = map(col, ("stored", "renamed", "shape", "action"))
    shape_expr = first_match(
        (col("variants").isNull(), "missing"),
        (stored.isNull(), "non_array"),
        (size(stored) == 0, "empty"),
        (_has_complete_element(stored), "ok"),
        otherwise="bad_keys",
    )
    with_aliases_renamed = transform_objects(
        stored, lambda members, _: _rename_keys(members, aliases)
    )
    action_expr = first_match(
        (_has_complete_element(renamed), "mapped"),
        (shape.isin("bad_keys", "non_array"), "reset"),
        otherwise="kept",
    )
    final_elements = first_match(
        (action == "mapped", renamed), (action == "kept", stored)
    )
    stock_after = aggregate(
        final_elements,
        lit(0).cast("bigint"),
        lambda total, element: total + or_zero(variant_stock(element)),
    )
    return (
        select_with_product_key(
            products, "variants", variant_elements().alias("stored")
        )
        .withColumn("shape", shape_expr)
        .withColumn("renamed", when(shape == "bad_keys", with_aliases_renamed))
        .withColumn("action", action_expr)
        .select(
            *PRODUCT_KEY,
            "shape",
            array_size(stored).alias("elements"),
            "action",
            or_zero(stock_after).alias("stock_after"),
            when(action != "kept", col("variants")).alias("original"),
            when(action != "kept", coalesce(to_json(final_elements), lit("[]"))).alias(
                "repaired"
            ),
        )
    )


def malformed_variants(audit: DataFrame) -> DataFrame:
    """Return the products that need a repair, with their original JSON."""
    return audit.select(*PRODUCT_KEY, "shape", "action", "original").dropna()


def repair_variants(products: DataFrame, audit: DataFrame) -> DataFrame:
    """Apply the repairs from `audit_variants` to the catalog."""
    repairs = (
        audit.select(*PRODUCT_KEY, "repaired").dropna().toDF(*CATALOG_KEY, "variants")
    )
    return update_from(products, repairs, CATALOG_KEY)


def variant_json_repair(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    aliases: Mapping[str, str] = KEY_ALIASES,
) -> DataFrame:
    """Audit every product's variants JSON, rename French keys and reset values still malformed.

    The original JSON of each repaired product is saved in `malformed_variants`.
    """
    shop = Shop.open(spark, data_dir)
    audit = materialize(audit_variants(shop.products, aliases))
    tables = {
        "shop_products": repair_variants(shop.products, audit),
        "variant_json_audit": audit.drop("original", "repaired"),
    }
    published = shop.publish(
        output_dir, tables, {"malformed_variants": malformed_variants(audit)}
    )
    return published.table("variant_json_audit")


def _has_complete_element(elements: Column) -> Column:
    def is_complete(element: Column) -> Column:
        missing_keys = array_except(
            lit(list(REQUIRED_KEYS)), map_keys(js.members(element))
        )
        return array_size(missing_keys) == 0

    return is_true(exists(elements, is_complete))


def _rename_keys(members: Column, aliases: Mapping[str, str]) -> Column:
    def normalize_key(key: Column, _: Column) -> Column:
        renames = (
            when((key == alias) & ~map_contains_key(members, canonical), canonical)
            for alias, canonical in aliases.items()
        )
        return coalesce(*renames, key)

    return transform_keys(members, normalize_key)
