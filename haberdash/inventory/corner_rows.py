"""Create, update, restock and delete individual flat variant rows of corner products."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from haberdash.functions.products import in_table
from haberdash.functions.values import first_match, is_true
from haberdash.operators.changes import patch_rows, update_where
from haberdash.operators.joins import flag_matching, union_all
from haberdash.operators.requests import flag_known_callers
from haberdash.operators.upkeep import (
    CrudHistory,
    any_empty,
    is_create_request,
    is_delete_request,
    evaluate_crud_requests,
    open_crud_journal,
)
from haberdash.sources.shop import Shop
from haberdash.sources.storage import materialize
from haberdash.vocabulary import CORNER

UPDATE_KINDS = ("variant_update", "variant_stock")
REQUEST_KINDS = ("variant_create", *UPDATE_KINDS, "variant_delete")
VARIANT_FIELDS = ("size", "color", "stock", "price", "active")


def apply_corner_variant_requests(
    requests: DataFrame, shop: Shop, history: CrudHistory
) -> tuple[DataFrame, DataFrame]:
    """Apply variant requests in seq order and return their outcomes and the updated corner rows."""
    is_restock = col("kind") == "variant_stock"
    has_invalid_fields = ~is_restock & (any_empty("size", "color") | (col("price") < 0))
    validation_error = first_match(
        (~col("known_caller"), "no_user"),
        (
            ~is_delete_request() & (~is_true(col("stock") >= 0) | has_invalid_fields),
            "invalid",
        ),
        (is_create_request() & ~col("has_product"), "no_product"),
    )
    products = shop.products.filter(in_table(CORNER)).select(
        col("id").alias("product_id")
    )
    prepared = flag_known_callers(requests, shop.users).select(
        "seq",
        "kind",
        "known_caller",
        col("variant_id").alias("id"),
        "product_id",
        "variant.*",
    )
    prepared = flag_matching(
        prepared, products, "product_id", "has_product"
    ).withColumns({"problem": validation_error, "source_table": lit(CORNER)})
    prepared = update_where(
        prepared, is_restock, {name: None for name in VARIANT_FIELDS if name != "stock"}
    )
    prepared = update_where(prepared, is_create_request(), {"active": True})
    result = evaluate_crud_requests(
        prepared, shop.variant_rows.filter(in_table(CORNER)), history
    )
    return result.outcomes, materialize(
        patch_rows(result.rows, result.changes, "id", VARIANT_FIELDS)
    )


def variant_row_upkeep(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Create, update, restock and delete corner variant rows, keeping has_variants in sync.

    Returns the corner variant rows, plus one row for each corner product without variants.
    """
    shop = Shop.open(spark, data_dir)
    is_corner = in_table(CORNER)
    journal = open_crud_journal(
        shop, "variant_row_requests", REQUEST_KINDS, "variant_id", UPDATE_KINDS
    )
    history = journal.past(shop.variant_rows.filter(is_corner))
    outcomes, corner_rows = apply_corner_variant_requests(journal.due(), shop, history)
    ids_with_variants = corner_rows.select(col("product_id").alias("id"))
    corner_products = flag_matching(
        shop.products.filter(is_corner).drop("has_variants"),
        ids_with_variants,
        "id",
        "has_variants",
    )
    tables = {
        "product_variants": shop.variant_rows.filter(~is_corner).unionByName(
            corner_rows
        ),
        "shop_products": union_all([shop.products.filter(~is_corner), corner_products]),
    }
    published = shop.publish(output_dir, tables, journal.entries(outcomes))

    variants = published.variant_rows.filter(is_corner).select(
        "product_id",
        col("id").alias("variant_id"),
        *VARIANT_FIELDS,
        lit(True).alias("has_variants")
    )
    without_variants = published.products.filter(is_corner & ~col("has_variants"))
    return union_all(
        [
            variants,
            without_variants.select(col("id").alias("product_id"), "has_variants"),
        ]
    )
