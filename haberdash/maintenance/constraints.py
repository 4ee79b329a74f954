"""Audit tables against database-style constraints. Nulls violate only not-null constraints."""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, concat_ws, explode, lit, when

from haberdash.accounts.feedback import HIGHEST_RATING, LOWEST_RATING
from haberdash.functions.products import in_table
from haberdash.operators.joins import semi_join, union_with_label, union_all
from haberdash.sources.shop import Shop
from haberdash.sources.storage import materialize
from haberdash.vocabulary import (
    CORNER,
    KEY_COLUMNS,
    MAIN,
    ORDER_STATUSES,
    PAYMENT_STATUSES,
    PRODUCT_TABLES,
    STORE_TYPES,
)


@dataclass(frozen=True)
class TableRules:
    """Constraints for one table.

    `parents` maps each foreign key column to the table, or single product table, it references.
    `id_scope` is the discriminator column of a unioned table; ids are unique per value of it.
    """

    id_scope: str | None = None
    not_null: Sequence[str] = ()
    unique: Sequence[str] = ()
    allowed: Mapping[str, Sequence] = field(default_factory=dict)
    parents: Mapping[str, str] = field(default_factory=dict)

    def within_row(self) -> dict[str, Column]:
        """Map each row-level rule name to a condition that is true when the rule is violated."""
        return {f"null:{name}": col(name).isNull() for name in self.not_null} | {
            f"check:{name}": ~col(name).isin(*values)
            for name, values in self.allowed.items()
        }


RULES = {
    "shop_users": TableRules(unique=["username"]),
    "shop_products": TableRules(
        id_scope="source_table",
        allowed={"store_type": tuple(STORE_TYPES.values())},
        parents={"brand_id": "brands", "category_id": "categories"},
    ),
    "product_variants": TableRules(
        id_scope="source_table", parents={"product_id": "shop_products"}
    ),
    "shop_orders": TableRules(
        not_null=["order_number", "status", "payment_status"],
        unique=["order_number"],
        allowed={"status": ORDER_STATUSES, "payment_status": PAYMENT_STATUSES},
        parents={"user_id": "shop_users"},
    ),
    "order_items": TableRules(
        not_null=["product_name"],
        parents={
            "order_id": "shop_orders",
            **{key: table for table, key in KEY_COLUMNS.items()},
        },
    ),
    "product_feedback": TableRules(
        id_scope="kind",
        allowed={"rating": range(LOWEST_RATING, HIGHEST_RATING + 1)},
        parents={
            "user_id": "shop_users",
            "product_id": MAIN,
            "corner_product_id": CORNER,
        },
    ),
}


def find_violations(shop: Shop, rules: Mapping[str, TableRules] = RULES) -> DataFrame:
    """Return one (table_name, row_key, rule) row for each rule that a stored row violates."""
    violations = {
        name: union_all(_check_table(shop, name, table_rules))
        for name, table_rules in rules.items()
    }
    return union_with_label(violations, "table_name")


def constraint_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find rows that violate the shop's not-null, unique, check and foreign key constraints."""
    shop = Shop.open(spark, data_dir)
    violations = materialize(find_violations(shop))
    tables = {
        "constraint_violations": violations,
        "constraint_violations_summary": violations.groupBy(
            "table_name", "rule"
        ).count(),
    }
    return shop.publish(output_dir, tables).table("constraint_violations")


def _check_table(shop: Shop, table_name: str, rules: TableRules) -> Iterator[DataFrame]:
    df = shop.table(table_name)
    row_key = concat_ws(":", *filter(None, [rules.id_scope, "id"])).alias("row_key")

    def to_violations(invalid_df: DataFrame, rule: Column | str) -> DataFrame:
        return invalid_df.select(row_key, lit(rule).alias("rule"))

    if row_checks := [
        when(is_violated, rule) for rule, is_violated in rules.within_row().items()
    ]:
        yield to_violations(df, explode(array(*row_checks))).dropna()
    for column in rules.unique:
        duplicate_keys = df.groupBy(column).count().filter(col("count") > 1)
        yield to_violations(semi_join(df, duplicate_keys, column), f"unique:{column}")
    for column, parent_table in rules.parents.items():
        parent_ids = _get_parent_ids(shop, parent_table).withColumnRenamed("id", column)
        yield to_violations(
            df.dropna(subset=column).join(parent_ids, parent_ids.columns, "left_anti"),
            f"fk:{column}",
        )


def _get_parent_ids(shop: Shop, parent_table: str) -> DataFrame:
    if parent_table in PRODUCT_TABLES:
        return shop.products.filter(in_table(parent_table)).select("id")
    if parent_table == "shop_products":
        return shop.products.select("source_table", "id")
    return shop.table(parent_table).select("id")
