"""Restore a shop from a database dump that has one large CSV file per table."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, explode, lit, when

from haberdash.functions.values import constant_array, first_match, or_zero
from haberdash.maintenance.gate import DataQualityError, validate_and_publish
from haberdash.operators.joins import anti_join, union_all
from haberdash.sources.csv_records import read_records
from haberdash.sources.schemas import TABLES
from haberdash.sources.shop import Output, Shop
from haberdash.sources.storage import (
    materialize,
    scratch_scope,
    session_with_bounded_splits,
)
from haberdash.sources.text_files import validate_headers, parse_records
from haberdash.vocabulary import MAIN

RESTORED = "restored"


@dataclass(frozen=True)
class RestoreTarget:
    """The destination table for a dumped table and, if it is partitioned, the partition to fill."""

    table: str
    column: str | None = None
    value: str | None = None


DUMPED_TABLES = {
    "users": RestoreTarget("shop_users"),
    "categories": RestoreTarget("categories"),
    "products": RestoreTarget("shop_products", "source_table", MAIN),
    "orders": RestoreTarget("shop_orders"),
    "order_items": RestoreTarget("order_items"),
    "addresses": RestoreTarget("addresses"),
    "reviews": RestoreTarget("product_feedback", "kind", "review"),
    "favorites": RestoreTarget("product_feedback", "kind", "favorite"),
}


def restore_database(
    spark: SparkSession,
    dump_dir: str,
    output_dir: str,
    *,
    strict: bool = False,
    range_bytes: int | None = None,
) -> Shop:
    """Overwrite the `DUMPED_TABLES` in `output_dir` from the `<name>.csv` files, preserving ids.

    A record is rejected as 'bad_shape' if it has the wrong number of fields, as 'bad_value' if a
    field is invalid for its column or the id is missing, and as 'duplicate' if an earlier valid
    record has the same id. Also writes `restore_log` (every record's outcome),
    `restore_quarantine` (the raw rejected records), `restore_summary` and `id_counters`.

    If `strict`, a rejected record or a null in a required column raises DataQualityError and
    nothing is published. Products from other stores are left unchanged.
    """
    schemas_by_file = {
        f"{name}.csv": TABLES[target.table] for name, target in DUMPED_TABLES.items()
    }
    paths = [f"{dump_dir}/{file}" for file in schemas_by_file]
    shop = Shop.open(session_with_bounded_splits(spark, paths), output_dir)
    with scratch_scope():
        records = read_records(shop.spark, paths, range_bytes)
        validate_headers(records, schemas_by_file.get)
        validated_df = _validate_records(records)
        rejected_df = validated_df.filter(col("outcome") != RESTORED)
        if strict and (rejected_count := rejected_df.count()):
            raise DataQualityError(f"{rejected_count} records of the dump are refused")

        summary = materialize(_summarize_restore(validated_df))
        counters = summary.select(col("table_name").alias("source_table"), "next_id")
        if "id_counters" in shop:
            unchanged_counters = anti_join(
                shop.table("id_counters"), counters, "source_table"
            )
            counters = counters.unionByName(unchanged_counters)
        tables = {
            **_build_restored_tables(
                validated_df.filter(col("outcome") == RESTORED), shop
            ),
            "restore_log": validated_df.select(
                "table_name", "record_no", "outcome", "id"
            ),
            "restore_quarantine": rejected_df.select(
                "table_name", "record_no", col("outcome").alias("reason"), "record"
            ),
            "restore_summary": summary,
            "id_counters": counters,
        }
        if strict:
            published = validate_and_publish(shop, output_dir, tables).shop
        else:
            published = shop.publish(output_dir, tables)
    return Shop.open(spark, output_dir, published.version)


def _validate_records(records: DataFrame) -> DataFrame:
    """Return every record with its `outcome` and its parsed row, in a column named for its table."""

    def parse_table(name: str, target: RestoreTarget) -> DataFrame:
        file_records = records.filter(col("file") == f"{name}.csv")
        is_wrong_partition = (
            ~col("row")[target.column].eqNullSafe(target.value)
            if target.column
            else False
        )
        error = coalesce(
            "problem", when(col("row.id").isNull() | is_wrong_partition, "bad_value")
        )
        return parse_records(
            file_records, TABLES[target.table], database_style=True
        ).select(
            lit(name).alias("table_name"),
            col("record_no").alias("seq"),
            "record",
            error.alias("problem"),
            when(error.isNull(), col("row.id")).alias("id"),
            col("row").alias(name),
        )

    parsed_df = materialize(
        union_all(parse_table(*item) for item in DUMPED_TABLES.items())
    )
    outcome = first_match(
        (col("first_seq") < col("seq"), "duplicate"), otherwise=RESTORED
    )
    return (
        parsed_df.join(
            materialize(_find_duplicate_ids(parsed_df)), ["table_name", "id"], "left"
        )
        .withColumn("outcome", coalesce("problem", outcome))
        .withColumnRenamed("seq", "record_no")
    )


def _find_duplicate_ids(parsed_df: DataFrame) -> DataFrame:
    """Return ids shared by multiple valid records of a table, with the `first_seq` of each id.

    Uses an aggregation instead of a self-join: Spark underestimates the size of a three-column
    projection of such a wide table and would broadcast every record's key.
    """
    return (
        parsed_df.dropna(subset="id")
        .groupBy("table_name", "id")
        .agg(F.min("seq").alias("first_seq"), count("*").alias("records"))
        .filter(col("records") > 1)
        .drop("records")
    )


def _build_restored_tables(restored_df: DataFrame, shop: Shop) -> dict[str, Output]:
    tables = {}
    for table, partition_col in {
        target.table: target.column for target in DUMPED_TABLES.values()
    }.items():
        partition_values = {
            name: target.value
            for name, target in DUMPED_TABLES.items()
            if target.table == table
        }
        dfs = [
            restored_df.filter(_is_table(name)).select(f"{name}.*")
            for name in partition_values
        ]
        if partition_col and table in shop:
            dfs.append(
                shop.table(table).filter(
                    ~col(partition_col).isin(*partition_values.values())
                )
            )
        tables[table] = Output(
            union_all(dfs), partition_by=[partition_col] if partition_col else []
        )
    return tables


def _is_table(name: str) -> Column:
    return col("table_name") == name


def _summarize_restore(validated_df: DataFrame) -> DataFrame:
    """Return restored and rejected counts and the next id per dumped table, including empty ones."""
    table_names = explode(constant_array(DUMPED_TABLES, "string")).alias("table_name")
    is_restored = col("outcome") == RESTORED
    return (
        union_all(
            [validated_df, validated_df.sparkSession.range(1).select(table_names)]
        )
        .groupBy("table_name")
        .agg(
            count_if(is_restored).alias("restored"),
            count_if(~is_restored).alias("refused"),
            (or_zero(F.max("id")) + 1).alias("next_id"),
        )
    )
