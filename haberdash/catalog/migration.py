"""Migration of sneakers and kids products from the main table to dedicated tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit, when

from haberdash.functions.products import in_table
from haberdash.functions.values import is_true, translate, zero_unless
from haberdash.operators.changes import (
    conform_to_schema,
    update_from,
    update_where,
    assign_surrogate_ids,
)
from haberdash.operators.digests import prune_matching_ranges
from haberdash.operators.joins import (
    anti_join,
    flag_matching,
    lookup_join,
    union_with_label,
    union_all,
)
from haberdash.sources.shop import Output, Shop
from haberdash.sources.storage import materialize
from haberdash.vocabulary import KEY_COLUMNS, KIDS, MAIN, SNEAKERS, STORE_TYPES

# Maps each migrated store type to its target table.
TARGET_TABLES = {STORE_TYPES[table]: table for table in (SNEAKERS, KIDS)}


def reconcile(source: DataFrame, target: DataFrame, key: str = "id") -> DataFrame:
    """Return the `source` keys missing from `target`, with source, target and missing row counts.

    If no keys are missing, returns a single row with a null missing_id. Only the key ranges that
    differ between the two sides are joined.
    """
    pruned = prune_matching_ranges(source.select(key), target.select(key), key)
    missing = materialize(
        anti_join(pruned.source, pruned.target, key).toDF("missing_id")
    )
    counts = {
        "source_count": pruned.source_count,
        "target_count": pruned.target_count,
        "missing_count": missing.count(),
    }
    if not counts["missing_count"]:
        missing = conform_to_schema(source.sparkSession.range(1), missing.schema)
    return missing.withColumns(
        {name: lit(counts[name]).cast("bigint") for name in counts}
    )


def check_migration(products: DataFrame) -> DataFrame:
    """Reconcile each migrated store type in the main table against its target table."""
    results_by_table = {
        table: reconcile(
            products.filter(in_table(MAIN) & (col("store_type") == store_type)),
            products.filter(in_table(table)),
        )
        for store_type, table in TARGET_TABLES.items()
    }
    return union_with_label(results_by_table, "target_table")


def plan_moves(products: DataFrame, active_only: bool = False) -> DataFrame:
    """Return product_id, new_table and was_active for each main-table product to migrate.

    The `exists` column is true when the id is already in the target table.
    """
    candidates = products.filter(
        in_table(MAIN) & col("store_type").isin(*TARGET_TABLES)
    ).select(
        col("id").alias("product_id"),
        translate("store_type", TARGET_TABLES).alias("new_table"),
        is_true("active").alias("was_active"),
    )
    existing_keys = products.select("source_table", "id").toDF(
        "new_table", "product_id"
    )
    moves = flag_matching(
        candidates, existing_keys, ["new_table", "product_id"], "exists"
    )
    return moves.filter("was_active") if active_only else moves


def split_catalog(
    products: DataFrame, moves: DataFrame, keep_originals: bool = True
) -> DataFrame:
    """Return the catalog with migrated products copied to their target tables.

    The originals are deactivated if `keep_originals` is set, and dropped otherwise.
    """
    keyed_moves = moves.select(
        lit(MAIN).alias("source_table"),
        col("product_id").alias("id"),
        "new_table",
        "exists",
    )
    joined = products.join(keyed_moves, ["source_table", "id"], "left")
    is_moved = col("new_table").isNotNull()
    copies = joined.filter(~col("exists")).withColumn("source_table", col("new_table"))
    deactivated = update_where(joined, is_moved, {"active": False})
    retained = deactivated if keep_originals else joined.filter(~is_moved)
    return retained.unionByName(copies).select(products.columns)


def copy_variant_rows(variant_rows: DataFrame, moves: DataFrame) -> DataFrame:
    """Return the variant rows of newly copied products, with new ids in their target table."""
    copied_products = moves.filter(~col("exists")).select("product_id", "new_table")
    copied_variants = (
        lookup_join(
            variant_rows.filter(in_table(MAIN)), copied_products, "product_id", "inner"
        )
        .withColumn("source_table", col("new_table"))
        .withColumnRenamed("id", "old_id")
    )
    with_new_ids = assign_surrogate_ids(
        copied_variants, variant_rows, ["old_id"], ["source_table"]
    )
    return with_new_ids.select(variant_rows.columns)


def update_foreign_keys(rows: DataFrame, moves: DataFrame) -> DataFrame:
    """Copy each migrated product's id into the foreign key column for its target table.

    Missing foreign key columns are added.
    """
    table_by_key = {KEY_COLUMNS[table]: table for table in TARGET_TABLES.values()}
    with_key_columns = rows.withColumns(
        {
            key: lit(None).cast("bigint")
            for key in table_by_key
            if key not in rows.columns
        }
    )
    updates = {
        key: when(col("change.new_table") == table, col("product_id")).otherwise(
            col(key)
        )
        for key, table in table_by_key.items()
    }
    return update_from(
        with_key_columns, moves.select("product_id", "new_table"), "product_id", updates
    )


def store_split_migration(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    active_only: bool = False,
    keep_originals: bool = True,
) -> DataFrame:
    """Migrate sneakers and kids products to dedicated tables.

    Also copies their variants and updates the foreign keys of order lines and feedback. Nothing
    is published unless every migrated id is found in the written catalog, so a failed run is safe
    to retry.
    """
    shop = Shop.open(spark, data_dir)
    moves = materialize(plan_moves(shop.products, active_only))
    variant_rows = shop.variant_rows.unionByName(
        copy_variant_rows(shop.variant_rows, moves)
    )
    log_entries = moves.select(
        lit(MAIN).alias("old_table"), col("product_id").alias("id"), "new_table"
    )
    if "migration_log" in shop:
        log_entries = anti_join(
            log_entries, shop.table("migration_log"), log_entries.columns
        )

    def verify_migration(written: Shop) -> None:
        expected = moves.select("new_table", "product_id").toDF("source_table", "id")
        if missing_count := anti_join(
            expected, written.products, expected.columns
        ).count():
            raise RuntimeError(
                f"{missing_count} moved products are missing from their new tables"
            )

    catalog = split_catalog(shop.products, moves, keep_originals)
    tables = {
        "shop_products": Output(catalog, partition_by=["source_table"]),
        "product_variants": Output(variant_rows, partition_by=["source_table"]),
        "order_items": update_foreign_keys(shop.lines, moves),
        "product_feedback": update_foreign_keys(shop.feedback, moves),
        "store_split_migration": _summarize_moves(shop, moves),
    }
    published = shop.publish(
        output_dir, tables, {"migration_log": log_entries}, verify=verify_migration
    )
    return published.table("store_split_migration")


def store_migration_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the main table's sneakers and kids products missing from their target tables."""
    return check_migration(Shop.open(spark, data_dir).products)


def _summarize_moves(shop: Shop, moves: DataFrame) -> DataFrame:
    dependent_rows = union_all(
        [
            shop.variant_rows.filter(in_table(MAIN)).select(
                "product_id", lit("variant").alias("role")
            ),
            shop.lines.select("product_id", lit("line").alias("role")),
            shop.feedback.select("product_id", "kind"),
        ]
    )
    counts = dependent_rows.groupBy("product_id").agg(
        count_if(col("role") == "variant").alias("variants_copied"),
        count_if(col("role") == "line").alias("lines_relinked"),
        count_if(col("kind") == "review").alias("reviews_relinked"),
        count_if(col("kind") == "favorite").alias("favorites_relinked"),
    )
    return moves.join(counts, "product_id", "left").select(
        col("product_id").alias("id"),
        "new_table",
        when(col("exists"), "exists").otherwise("copied").alias("outcome"),
        "was_active",
        *zero_unless(~col("exists"), "variants_copied"),
        *zero_unless(
            lit(True), "lines_relinked", "reviews_relinked", "favorites_relinked"
        ),
    )
