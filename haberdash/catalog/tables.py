"""Views of the unioned catalog, and resolution of unqualified product ids."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_list, get, sort_array, struct

from haberdash.functions.products import in_table
from haberdash.functions.values import index_in, translate
from haberdash.operators.changes import conform_to_schema
from haberdash.operators.joins import lookup_join, union_with_label
from haberdash.sources.schemas import TABLES
from haberdash.vocabulary import KIDS, MAIN, SNEAKERS, STORE_TYPES


def union_product_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union product tables, keyed by table name, into a single catalog."""
    return conform_to_schema(
        union_with_label(tables, "source_table"), TABLES["shop_products"]
    )


def select_with_product_key(products: DataFrame, *columns: Column | str) -> DataFrame:
    """Select `columns` with (source_table, product_id), the join key that other tables use."""
    return products.select("source_table", col("id").alias("product_id"), *columns)


def select_main_products(products: DataFrame, *columns: Column | str) -> DataFrame:
    """Select `product_id` and `columns` for the products in the main table."""
    return products.filter(in_table(MAIN)).select(
        col("id").alias("product_id"), *columns
    )


def with_store_type(products: DataFrame) -> DataFrame:
    """Filter to products that belong to a store, and set store_type to that store.

    Each store has its own table. Main rows of a type other than adult are legacy rows from the
    migration to those tables and belong to no store.
    """
    is_current = ~in_table(MAIN) | (col("store_type") == STORE_TYPES[MAIN])
    store_products = products.filter(in_table(*STORE_TYPES) & is_current)
    return store_products.withColumn(
        "store_type", translate("source_table", STORE_TYPES)
    )


def filter_storefront_products(products: DataFrame) -> DataFrame:
    """Return adult, sneakers and kids products, active or not. The corner has its own pages."""
    return with_store_type(products.filter(in_table(MAIN, SNEAKERS, KIDS)))


def resolve_products(
    df: DataFrame,
    products: DataFrame,
    precedence: Sequence[str],
    fields: Sequence[str] = (),
    hint: str | None = None,
) -> DataFrame:
    """Set source_table and `fields` from the first table in `precedence` containing `product_id`.

    The table named in the `hint` column takes priority. Unmatched rows get nulls in these columns.
    """
    candidate = struct(
        index_in("source_table", precedence).alias("rank"), "source_table", *fields
    )
    candidates_by_id = (
        products.filter(in_table(*precedence))
        .groupBy(col("id").alias("product_id"))
        .agg(sort_array(collect_list(candidate)).alias("holders"))
    )
    best_match = get("holders", 0)
    if hint:
        hint_matches = F.filter("holders", lambda x: x["source_table"] == col(hint))
        best_match = coalesce(get(hint_matches, 0), best_match)
    resolved_columns = {name: best_match[name] for name in ("source_table", *fields)}
    return (
        lookup_join(df, candidates_by_id, "product_id")
        .withColumns(resolved_columns)
        .drop("holders")
    )
