"""Convert, reconcile and report on products' JSON variant lists and the flat variant table."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    desc,
    greatest,
    isnull,
    lit,
    nullifzero,
    posexplode,
    row_number,
    sort_array,
    struct,
    to_json,
    when,
)

from haberdash.catalog.tables import select_with_product_key
from haberdash.functions import json_values as js
from haberdash.functions.values import (
    TOTAL_TYPE,
    first_match,
    is_false,
    is_true,
    or_zero,
    integer_divide,
)
from haberdash.functions.variants import parse_variants, serialize_variants
from haberdash.operators.changes import update_from, assign_surrogate_ids
from haberdash.operators.joins import union_with_label
from haberdash.operators.paging import collect_ordered_list, sort_key, top_k_rows
from haberdash.operators.running import with_row_numbers
from haberdash.sources.shop import Shop
from haberdash.sources.storage import materialize
from haberdash.vocabulary import CATALOG_KEY, PRODUCT_KEY

# Product columns that are denormalized onto each flat variant row.
COPIED_COLUMNS = ("store_reference", "category_id", "brand_id", "price", "active")


def explode_variants(
    products: DataFrame, *extra_cols: Column | str, with_label: bool = False
) -> DataFrame:
    """Explode JSON variants into rows of product key, 0-based pos, size, color, stock and `extra_cols`."""
    variant = posexplode(parse_variants(with_label=with_label)).alias("pos", "variant")
    exploded = select_with_product_key(products, variant, *extra_cols)
    output_cols = [
        "variant.*" if name == "variant" else name for name in exploded.columns
    ]
    return exploded.select(output_cols)


def flatten_variants(products: DataFrame, variant_rows: DataFrame) -> DataFrame:
    """Build a flat variant table from the JSON lists to replace `variant_rows`.

    The provider's prices reference row ids, so a variant reuses the id of an existing row with the
    same size and colour, preferring active rows. Only unmatched variants get new ids.
    """
    natural_key = struct(*PRODUCT_KEY, "size", "color")
    precedence = [
        is_false("active"),
        *(["pos"] if "pos" in variant_rows.columns else []),
        "id",
    ]
    variants = materialize(
        explode_variants(products, col("name").alias("product_name"), *COPIED_COLUMNS)
    )
    # A key never reuses more ids than the longest list has elements, so trim hot keys before the shuffle.
    max_variants = variants.agg(F.max("pos") + 1).first()[0] or 1
    existing = top_k_rows(
        variant_rows.withColumn("slot", natural_key), precedence, max_variants, ["slot"]
    )
    joined = materialize(
        variants.withColumn("slot", natural_key)
        .withColumn(
            "position", row_number().over(Window.partitionBy("slot").orderBy("pos"))
        )
        .join(existing.select("slot", "position", "id"), ["slot", "position"], "left")
        .drop("slot", "position")
    )
    unmatched = joined.filter(col("id").isNull()).drop("id")
    added = assign_surrogate_ids(
        unmatched, variant_rows, ["product_id", "pos"], ["source_table"]
    )
    return joined.dropna(subset="id").unionByName(added)


def nest_variants(variant_rows: DataFrame) -> DataFrame:
    """Collect each product's flat rows, including inactive ones, into a `variants` list by id.

    Rows that have a `pos` from `flatten_variants` come first, ordered by `pos`.
    """
    pos_order = [isnull("pos"), "pos"] if "pos" in variant_rows.columns else []
    variants = collect_ordered_list(
        struct("size", "color", "stock"), struct(*pos_order, "id")
    )
    return variant_rows.groupBy(PRODUCT_KEY).agg(variants.alias("variants"))


def set_variant_lists(products: DataFrame, variant_lists: DataFrame) -> DataFrame:
    """Update the catalog with the given products' `variants` lists, serialized as JSON."""
    updates = variant_lists.select(*PRODUCT_KEY, serialize_variants("variants")).toDF(
        *CATALOG_KEY, "variants"
    )
    return update_from(products, updates, CATALOG_KEY)


def find_drift(products: DataFrame, variant_rows: DataFrame) -> DataFrame:
    """Return the sizes and colours for which a product's JSON list and active flat rows differ."""
    key = [*PRODUCT_KEY, "size", "color"]
    sides = {
        "json": explode_variants(products).select(*key, "stock"),
        "flat": variant_rows.filter(~is_false("active")).select(*key, "stock"),
    }
    side_filters = {side: col("side") == side for side in sides}
    compared = (
        union_with_label(sides, "side")
        .groupBy(key)
        .agg(
            *(
                count_if(condition).alias(f"{side}_rows")
                for side, condition in side_filters.items()
            ),
            *(
                or_zero(F.sum(when(condition, col("stock")))).alias(f"{side}_stock")
                for side, condition in side_filters.items()
            ),
        )
    )
    drift_type = first_match(
        (col("flat_rows") == 0, "json_only"),
        (col("json_rows") == 0, "flat_only"),
        (greatest("json_rows", "flat_rows") > 1, "repeated"),
        (col("json_stock") != col("flat_stock"), "stock_differs"),
    )
    return compared.select(
        *key,
        drift_type.alias("problem"),
        "json_rows",
        "flat_rows",
        "json_stock",
        "flat_stock",
    ).dropna(subset="problem")


def compute_variant_coverage(
    products: DataFrame, variant_rows: DataFrame, k: int = 5
) -> DataFrame:
    """For each product table, count products with variants and list the top `k` by flat rows."""
    is_empty_json = is_true(to_json(js.parse("variants")).isin("null", "[]"))
    coverage = products.groupBy("source_table").agg(
        count("*").alias("product_count"),
        count_if(col("variants").isNotNull() & ~is_empty_json).alias("with_variants"),
    )
    row_counts = variant_rows.groupBy("source_table").agg(
        count("*").alias("variant_rows")
    )
    per_product = (
        variant_rows.groupBy(PRODUCT_KEY).count().toDF(*CATALOG_KEY, "nb_variants")
    )
    products_with_counts = products.select(
        *CATALOG_KEY, "name", "store_reference"
    ).join(per_product, CATALOG_KEY)
    product_struct = struct("id", "name", "store_reference", "nb_variants")
    top_products = (
        top_k_rows(
            products_with_counts, [desc("nb_variants"), "id"], k, ["source_table"]
        )
        .groupBy("source_table")
        .agg(collect_ordered_list(product_struct, "position").alias("top_products"))
    )
    row_count = or_zero("variant_rows")
    avg_hundredths = integer_divide(row_count * 100, nullifzero("with_variants"))
    return (
        coverage.join(row_counts, "source_table", "left")
        .join(top_products, "source_table", "left")
        .select(
            *coverage.columns,
            row_count.alias("variant_rows"),
            (avg_hundredths.cast("decimal(20,0)") / 100)
            .cast(TOTAL_TYPE)
            .alias("per_product"),
            coalesce("top_products", array()).alias("top_products"),
        )
    )


def variant_table_rebuild(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the flat variant table from the JSON variants of every product."""
    shop = Shop.open(spark, data_dir)
    rebuilt = flatten_variants(shop.products, shop.table_or_empty("product_variants"))
    summary = rebuilt.agg(
        count("*").alias("rows_written"),
        count_if(col("pos") == 0).alias("products_with_variants"),
    )
    tables = {
        "product_variants": rebuilt,
        "variant_table_rebuild_summary": summary,
    }
    return shop.publish(output_dir, tables).variant_rows.drop("id")


def variant_json_rebuild(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild products' JSON variants from the flat table; products without rows are unchanged."""
    shop = Shop.open(spark, data_dir)
    nested = materialize(nest_variants(shop.variant_rows))
    variant_lists = (
        select_with_product_key(shop.products, col("variants").alias("stored"))
        .join(nested, PRODUCT_KEY, "left")
        .select(
            *PRODUCT_KEY,
            col("variants").isNotNull().alias("rebuilt"),
            coalesce("variants", parse_variants("stored")).alias("variants"),
        )
    )
    tables = {
        "shop_products": set_variant_lists(shop.products, nested),
        "variant_lists": variant_lists,
    }
    return shop.publish(output_dir, tables).table("variant_lists")


def variant_drift_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report mismatches between the flat table and the JSON variants, before rebuilding either."""
    shop = Shop.open(spark, data_dir)
    return find_drift(shop.products, shop.variant_rows)


def variant_stats(spark: SparkSession, data_dir: str, *, k: int = 5) -> DataFrame:
    """Report each product table's variant coverage and its products with the most variants."""
    shop = Shop.open(spark, data_dir)
    return compute_variant_coverage(shop.products, shop.variant_rows, k)


def variant_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted colours and sizes of each product's active variants, for facet filters."""

    def distinct_values(name: str) -> Column:
        non_null_values = sort_array(collect_set(name))
        with_null = array_append(non_null_values, lit(None).cast("string"))
        return when(count(name) < count("*"), with_null).otherwise(non_null_values)

    active_variants = Shop.open(spark, data_dir).variant_rows.filter("active")
    return active_variants.groupBy(PRODUCT_KEY).agg(
        distinct_values("color").alias("colors"), distinct_values("size").alias("sizes")
    )


def variant_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each product's active flat variants in size picker order: by size, then colour."""
    active_variants = Shop.open(spark, data_dir).variant_rows.filter("active")
    listing = active_variants.select(
        *PRODUCT_KEY, col("id").alias("variant_id"), "size", "color", "stock"
    )
    return with_row_numbers(
        listing, [sort_key("size"), sort_key("color"), "variant_id"], PRODUCT_KEY
    )
