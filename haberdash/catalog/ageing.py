"""Time-based product lifecycle: expire the "new" flag, archive stale products and purge old ones."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from haberdash.catalog.removal import extract_product_references
from haberdash.catalog.stats import compute_health_counts
from haberdash.functions.products import in_table
from haberdash.functions.values import is_true, months_before
from haberdash.operators.changes import update_where
from haberdash.operators.joins import anti_join, union_with_label
from haberdash.sources.shop import Shop
from haberdash.sources.storage import materialize
from haberdash.vocabulary import CATALOG_KEY, DEFAULT_AS_OF, MAIN, SNEAKERS

NEW_FOR_MONTHS = 3
ARCHIVE_AFTER_MONTHS = 6
DELETE_AFTER_MONTHS = 12


def find_purge_candidates(
    products: DataFrame, order_lines: DataFrame, as_of: datetime
) -> DataFrame:
    """Return inactive, archived main and sneakers products with no orders and a year-stale stock."""
    is_recently_updated = is_true(
        col("last_stock_update") >= months_before(as_of, DELETE_AFTER_MONTHS)
    )
    is_archived = ~col("active") & (col("stock_status") == "archived")
    ordered_keys = extract_product_references(order_lines, (MAIN, SNEAKERS)).toDF(
        *CATALOG_KEY
    )
    return anti_join(
        products.filter(in_table(MAIN, SNEAKERS) & is_archived & ~is_recently_updated),
        ordered_keys,
        CATALOG_KEY,
    )


def is_stale_seasonal(as_of: datetime) -> Column:
    is_stale = col("last_stock_update") < months_before(as_of, ARCHIVE_AFTER_MONTHS)
    return in_table(SNEAKERS) & (col("stock_status") == "seasonal") & is_stale


def archive_seasonal(products: DataFrame, as_of: datetime) -> DataFrame:
    """Archive seasonal sneakers with no stock update in six months and reset `last_stock_update`."""
    updates = {"stock_status": "archived", "last_stock_update": lit(as_of)}
    return update_where(products, is_stale_seasonal(as_of), updates)


def seasonal_catalog_cleanup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Delete long-archived products that were never ordered and archive stale seasonal sneakers."""
    shop = Shop.open(spark, data_dir)
    products = shop.products
    output_columns = ["name", "season", "last_stock_update"]
    candidates = find_purge_candidates(products, shop.lines, as_of)
    deleted = materialize(candidates.select(*CATALOG_KEY, *output_columns))
    archived = archive_seasonal(products.filter(is_stale_seasonal(as_of)), as_of)
    actions = union_with_label({"deleted": deleted, "archived": archived}, "action")
    cleaned = archive_seasonal(anti_join(products, deleted, CATALOG_KEY), as_of)
    tables = {
        "shop_products": cleaned,
        "seasonal_cleanup": actions.select(*CATALOG_KEY, "action", *output_columns),
        "seasonal_cleanup_summary": compute_health_counts(cleaned)
        .filter(col("level") == "table")
        .drop("level", "store_type"),
    }
    return shop.publish(output_dir, tables).table("seasonal_cleanup")


def new_flag_expiry(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Clear `is_new` on products created more than three months ago, and return those products."""
    shop = Shop.open(spark, data_dir)
    is_expired = col("is_new") & (
        col("created_at") < months_before(as_of, NEW_FOR_MONTHS)
    )
    updates = {"is_new": False, "updated_at": lit(as_of)}
    tables = {
        "shop_products": update_where(shop.products, is_expired, updates),
        "new_flag_expiry": shop.products.filter(is_expired).select(
            *CATALOG_KEY, "name", "created_at"
        ),
    }
    return shop.publish(output_dir, tables).table("new_flag_expiry")
