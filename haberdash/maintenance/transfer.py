"""CSV import and export between databases, with column profiling to check for data loss."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat_ws,
    count,
    count_if,
    explode,
    inline,
    lit,
    struct,
)
from pyspark.sql.types import StringType, StructField, StructType

from haberdash.functions.values import or_zero
from haberdash.operators.joins import lookup_join, union_with_label
from haberdash.sources.schemas import TABLES
from haberdash.sources.shop import Shop
from haberdash.sources.storage import (
    materialize,
    new_scratch_path,
    generate_unique_name,
)
from haberdash.sources.text_files import as_csv, import_csv

EXPORTED_TABLES = (
    "shop_users",
    "categories",
    "shop_products",
    "shop_orders",
    "order_items",
    "product_feedback",
)


def profile_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Return row and null counts for each column in `schema`.

    String columns also get an empty-string count and a total character count.
    """

    def build_profile(field: StructField) -> Column:
        is_string = isinstance(field.dataType, StringType)
        length = F.length(field.name) if is_string else lit(None).cast("int")
        return struct(
            lit(field.name).alias("column_name"),
            count("*").alias("row_count"),
            (count("*") - count(field.name)).alias("null_count"),
            count_if(length == 0).alias("empty_count"),
            or_zero(F.sum(length)).alias("text_chars"),
        )

    return df.agg(array(*map(build_profile, schema)).alias("profiles")).select(
        inline("profiles")
    )


def restore_catalog(
    shop: Shop, dump_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the catalog from a database CSV dump, preserving IDs and resetting ID counters.

    Returns the restored products, each with the `next_id` of its source table.
    """
    dump_df = materialize(
        import_csv(shop.spark, dump_dir, TABLES["shop_products"], True)
    )
    counters_df = dump_df.groupBy("source_table").agg(
        (F.max("id") + 1).alias("next_id")
    )
    restored_shop = shop.publish(
        output_dir, {"shop_products": dump_df, "id_counters": counters_df}
    )
    return lookup_join(
        restored_shop.products, restored_shop.table("id_counters"), "source_table"
    )


def shop_csv_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    tables: Sequence[str] = EXPORTED_TABLES,
) -> DataFrame:
    """Export tables as CSV for another database and return a profile of the written files.

    Each export creates a new directory under `csv_exports`, with one subdirectory per table. The
    `csv_export_summary` table lists the paths of the current export. If the export is lossless,
    its profile matches that of the source tables.
    """
    shop = Shop.open(spark, data_dir)
    target_shop = Shop.open(spark, output_dir or new_scratch_path(spark))
    export_dir = f"{target_shop.root}/csv_exports/v{target_shop.version + 1}-{generate_unique_name()}"
    source_dfs = {name: shop.table(name) for name in tables}
    csv_outputs = {
        f"{name}_csv": replace(as_csv(df), path=f"{export_dir}/{name}")
        for name, df in source_dfs.items()
    }
    table_names_df = spark.range(1).select(
        explode(lit(list(tables))).alias("table_name")
    )
    summary_df = table_names_df.withColumn(
        "folder", concat_ws("/", lit(export_dir), "table_name")
    )
    published_shop = shop.publish(
        target_shop.root, csv_outputs | {"csv_export_summary": summary_df}
    )
    profile_dfs = {
        name: profile_columns(published_shop.table(f"{name}_csv"), df.schema)
        for name, df in source_dfs.items()
    }
    return union_with_label(profile_dfs, "table_name")
