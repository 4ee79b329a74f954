"""Backfill rows written with older schema versions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    greatest,
    inline,
    length,
    lit,
    lpad,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import StructType

from haberdash.accounts.users import default_notifications
from haberdash.functions.products import in_table
from haberdash.functions.values import PRICE_TYPE
from haberdash.operators.joins import union_with_label
from haberdash.sources.schemas import TABLES
from haberdash.sources.shop import Shop
from haberdash.vocabulary import MAIN, STORE_TYPES

ORDER_NUMBER_DIGITS = 8


def get_backfill_columns() -> dict[str, dict[str, Column]]:
    """Return, per table, the columns added in later schema versions and their backfill values."""
    id_str = col("id").cast("string")
    padded_id = lpad(id_str, greatest(length(id_str), lit(ORDER_NUMBER_DIGITS)), "0")
    return {
        "shop_orders": {
            "order_number": concat(lit("ORDER-"), padded_id),
            "payment_status": lit("pending"),
            "shipping_method": lit("standard"),
            "discount_amount": lit(0).cast(PRICE_TYPE),
        },
        "shop_products": {"store_type": when(in_table(MAIN), STORE_TYPES[MAIN])},
        "shop_users": {"notification_settings": default_notifications()},
    }


def backfill_table(df: DataFrame, table_name: str) -> tuple[DataFrame, DataFrame]:
    """Add columns missing from the declared schema and fill nulls in the backfill columns.

    Returns the backfilled table and a change log of one (id, column_name, new_value) row per
    filled cell.
    """
    schema = StructType.fromDDL(TABLES[table_name])
    missing_fields = [field for field in schema if field.name not in df.columns]
    aligned_df = df.withColumns(
        {field.name: lit(None).cast(field.dataType) for field in missing_fields}
    )
    defaults = get_backfill_columns()[table_name]

    def build_change(name: str, value: Column) -> Column:
        is_struct = isinstance(schema[name].dataType, StructType)
        serialized = to_json(value) if is_struct else value.cast("string")
        new_value = when(col(name).isNull(), serialized)
        return struct(lit(name).alias("column_name"), new_value.alias("new_value"))

    changes_df = aligned_df.select(
        "id", inline(array(*(build_change(*item) for item in defaults.items())))
    )
    filled_cols = {name: coalesce(name, value) for name, value in defaults.items()}
    return aligned_df.withColumns(filled_cols), changes_df.dropna(subset="new_value")


def schema_backfill(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill missing columns in older orders, products and users, and return the change log."""
    shop = Shop.open(spark, data_dir)
    tables, change_logs = {}, {}
    for name in get_backfill_columns():
        tables[name], change_logs[name] = backfill_table(shop.table(name), name)
    tables["schema_backfill"] = union_with_label(change_logs, "table_name")
    return shop.publish(output_dir, tables).table("schema_backfill")
