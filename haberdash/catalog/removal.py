"""Delete products individually, by store or by brand, cascading to dependent rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    create_map,
    explode,
    inline,
    lit,
    struct,
)

from haberdash.catalog.brands import DEFAULT_BRAND, filter_by_brand
from haberdash.catalog.tables import select_with_product_key, with_store_type
from haberdash.functions.products import in_table
from haberdash.functions.values import first_match, index_in, zero_unless
from haberdash.operators.changes import update_from
from haberdash.operators.joins import (
    flag_matching,
    lookup_join,
    union_with_label,
    with_first_seq,
)
from haberdash.sources.journal import Journal
from haberdash.sources.shop import Shop, require_explicit_arg
from haberdash.sources.storage import materialize
from haberdash.vocabulary import (
    CATALOG_KEY,
    CORNER,
    KEY_COLUMNS,
    MAIN,
    PRODUCT_KEY,
    PRODUCT_TABLES,
    STORE_TYPES,
)

# Tables that reference a product by source_table and the given id column.
SINGLE_KEY_TABLES = {"shop_products": "id", "product_variants": "product_id"}
# Tables with one foreign key column per listed product table, followed by their primary keys.
MULTI_KEY_TABLES = {"order_items": PRODUCT_TABLES, "product_feedback": (MAIN, CORNER)}
PRIMARY_KEYS = {"order_items": ["id"], "product_feedback": ["kind", "id"]}
PURGED_TABLES = (*SINGLE_KEY_TABLES, *MULTI_KEY_TABLES)


def extract_product_references(
    df: DataFrame,
    tables: Sequence[str] = PRODUCT_TABLES,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Unpivot non-null foreign keys of order lines or feedback to (source_table, product_id)."""
    key_map = create_map(
        *(item for table in tables for item in (lit(table), KEY_COLUMNS[table]))
    )
    return df.select(*extra_columns, explode(key_map).alias(*PRODUCT_KEY)).dropna(
        subset="product_id"
    )


def mark_removals(
    tables: Mapping[str, DataFrame], deletions: DataFrame
) -> dict[str, DataFrame]:
    """Add `turn` to each row: the earliest step that deletes a product it references, or null.

    `deletions` has the columns source_table, product_id and turn.
    """
    marked_tables = {}
    for name, df in tables.items():
        if name in SINGLE_KEY_TABLES:
            join_key = ["source_table", SINGLE_KEY_TABLES[name]]
            deletion_steps = deletions.withColumnRenamed(
                "product_id", SINGLE_KEY_TABLES[name]
            )
        else:
            # Most foreign keys are null. Matching only the non-null ones, then joining back on
            # the primary key, shuffles the wide rows once and avoids skew.
            join_key = PRIMARY_KEYS[name]
            references = extract_product_references(
                df, MULTI_KEY_TABLES[name], join_key
            )
            matches = lookup_join(references, deletions, PRODUCT_KEY, "inner")
            deletion_steps = matches.groupBy(join_key).agg(F.min("turn").alias("turn"))
        marked_tables[name] = df.join(deletion_steps, join_key, "left").select(
            *df.columns, "turn"
        )
    return marked_tables


def drop_marked_rows(marked_tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    return {
        name: df.filter(col("turn").isNull()).drop("turn")
        for name, df in marked_tables.items()
    }


def count_removals(
    marked_tables: Mapping[str, DataFrame], label_column: str, step_names: Sequence[str]
) -> DataFrame:
    """Count the deleted and remaining rows for each deletion step and table."""
    step = col("turn")
    step_counts = [
        struct(
            lit(name).alias(label_column),
            count_if(step == index).alias("deleted"),
            (count("*") - count_if(step <= index)).alias("remaining"),
        )
        for index, name in enumerate(step_names)
    ]
    counts = {
        name: df.agg(array(*step_counts).alias("turns"))
        for name, df in marked_tables.items()
    }
    return (
        union_with_label(counts, "table_name")
        .select("table_name", inline("turns"))
        .select(label_column, "table_name", "deleted", "remaining")
    )


def mark_store_removals(shop: Shop, stores: Sequence[str]) -> dict[str, DataFrame]:
    """Apply `mark_removals` to all products of the given stores, one store per deletion step."""
    if not stores or not set(stores) <= set(STORE_TYPES.values()):
        raise ValueError(f"stores must be some of {', '.join(STORE_TYPES.values())}")
    deletion_steps = select_with_product_key(
        with_store_type(shop.products), index_in("store_type", stores).alias("turn")
    )
    return mark_removals(
        {name: shop.table(name) for name in PURGED_TABLES}, deletion_steps.dropna()
    )


def process_delete_requests(
    requests: DataFrame,
    products: DataFrame,
    order_lines: DataFrame,
    variant_rows: DataFrame,
    feedback: DataFrame,
) -> DataFrame:
    """Return the outcome of each 'delete' request, with counts of the dependent rows deleted."""
    sequenced_requests = with_first_seq(
        requests.select("seq", *PRODUCT_KEY), lit(True), PRODUCT_KEY
    )
    product_usage = flag_matching(
        select_with_product_key(products),
        extract_product_references(order_lines),
        PRODUCT_KEY,
        "ordered",
    )
    dependents = {
        "variants_deleted": variant_rows,
        "feedback_deleted": extract_product_references(
            feedback, MULTI_KEY_TABLES["product_feedback"]
        ),
    }
    for name, df in dependents.items():
        counts = df.groupBy(PRODUCT_KEY).agg(count("*").alias(name))
        product_usage = product_usage.join(counts, PRODUCT_KEY, "left")
    has_orders = col("ordered")
    outcome = first_match(
        (has_orders & in_table(CORNER), "deactivated"),
        (has_orders, "refused"),
        (~has_orders & (col("seq") == col("first_seq")), "deleted"),
        otherwise="not_found",
    )
    return lookup_join(sequenced_requests, product_usage, PRODUCT_KEY).select(
        "seq",
        *PRODUCT_KEY,
        outcome.alias("outcome"),
        *zero_unless(outcome == "deleted", *dependents),
    )


def product_deletion(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Delete requested products that have no orders; soft-delete corner products that do."""
    shop = Shop.open(spark, data_dir)
    journal = Journal(shop, "product_deletion")
    outcomes = materialize(
        process_delete_requests(
            journal.pending("delete"),
            shop.products,
            shop.lines,
            shop.variant_rows,
            shop.feedback,
        )
    )
    deactivated_keys = (
        outcomes.filter(col("outcome") == "deactivated").select(PRODUCT_KEY).distinct()
    )
    deleted_keys = outcomes.filter(col("outcome") == "deleted").select(PRODUCT_KEY)
    soft_delete_values = {"active": False, "action_type": "delete"}
    tables = {
        "shop_products": update_from(
            shop.products,
            deactivated_keys.toDF(*CATALOG_KEY),
            CATALOG_KEY,
            soft_delete_values,
        ),
        "product_variants": shop.variant_rows,
        "product_feedback": shop.feedback,
    }
    remaining = drop_marked_rows(
        mark_removals(tables, deleted_keys.withColumn("turn", lit(0)))
    )
    return journal.publish(output_dir, outcomes, ["deleted", "deactivated"], remaining)


def store_purge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    stores: Sequence[str] | None = None,
) -> DataFrame:
    """Purge stores in order, deleting their products, variants, order lines and feedback.

    Returns the deleted and remaining row counts. `stores` is required to publish; a dry run
    defaults to every store except the corner.
    """
    stores = require_explicit_arg(
        "stores", stores, output_dir, for_trial=("sneakers", "kids", "adult")
    )
    shop = Shop.open(spark, data_dir)
    marked_tables = mark_store_removals(shop, stores)
    tables = {
        **drop_marked_rows(marked_tables),
        "store_purge": count_removals(marked_tables, "store", stores),
    }
    return shop.publish(output_dir, tables).table("store_purge")


def brand_purge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    brand: str | None = None,
) -> DataFrame:
    """Delist a brand: delete its main products with their variants and feedback.

    Order lines are retained because they record the name and price at which the product was sold.
    `brand` is required to publish.
    """
    brand = require_explicit_arg("brand", brand, output_dir, for_trial=DEFAULT_BRAND)
    shop = Shop.open(spark, data_dir)
    deletions = select_with_product_key(
        filter_by_brand(shop.products, shop.brands, brand), lit(0).alias("turn")
    )
    affected_tables = {
        name: shop.table(name) for name in PURGED_TABLES if name != "order_items"
    }
    marked_tables = mark_removals(affected_tables, deletions)
    tables = {
        **drop_marked_rows(marked_tables),
        "brand_purge": count_removals(marked_tables, "brand", [brand]),
    }
    return shop.publish(output_dir, tables).table("brand_purge")


def unused_brand_removal(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Delete brands that no product references by name or id, and report reference counts."""
    shop = Shop.open(spark, data_dir)
    brands = shop.brands
    counts_by_name = shop.products.groupBy("brand").count().toDF("name", "named_by")
    counts_by_id = shop.products.groupBy("brand_id").count().toDF("id", "linked_by")
    brand_usage = (
        brands.join(counts_by_name, "name", "left")
        .join(counts_by_id, "id", "left")
        .fillna(0, ["named_by", "linked_by"])
        .withColumn("deleted", col("named_by") + col("linked_by") == 0)
    )
    tables = {
        "brands": brand_usage.filter(~col("deleted")).select(brands.columns),
        "unused_brand_removal": brand_usage.select(
            "id", "name", "named_by", "linked_by", "deleted"
        ),
    }
    return shop.publish(output_dir, tables).table("unused_brand_removal")
