"""Data quality gate that enforces not-null and check constraints on write.

Violations are counted as observed metrics during the write, so validation needs no extra scan.
Files that fail validation are never committed as a version. Cross-row and cross-table constraints
are left to the constraint audit.
"""

from collections.abc import Mapping
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, count_if, inline

from haberdash.functions.values import constant_array
from haberdash.maintenance.backfill import get_backfill_columns, backfill_table
from haberdash.maintenance.constraints import RULES, TableRules
from haberdash.sources.shop import Output, Shop, Tables

# Columns that downstream jobs assume are never null.
REQUIRED_COLUMNS = {
    "brands": ("id", "name"),
    "categories": ("id", "name"),
    "shop_users": ("id", "username", "email"),
    "shop_products": ("id", "source_table", "name", "price"),
    "product_variants": ("id", "source_table", "product_id"),
    "shop_orders": ("id", "total_amount"),
    "order_items": ("id", "quantity", "price"),
    "product_feedback": ("id", "kind"),
    "addresses": ("id", "street", "city", "postal_code", "country"),
}


class DataQualityError(Exception):
    """Raised when rows fail validation. Nothing is published."""


@dataclass(frozen=True)
class RuleMetric:
    """Violation count for one rule over the rows written to a table."""

    table_name: str
    rule: str
    is_required: bool
    rows_written: int
    rows_broken: int

    def stops(self, tolerated_share: float) -> bool:
        return self.rows_broken > (
            0 if self.is_required else tolerated_share * self.rows_written
        )


@dataclass(frozen=True)
class PublishResult:
    """A published version that passed validation, with the metrics collected during the write."""

    shop: Shop
    readings: list[RuleMetric]


def validate_and_publish(
    shop: Shop,
    output_dir: str | None,
    replaced: Tables | None = None,
    appended: Tables | None = None,
    rules: Mapping[str, TableRules] = RULES,
    tolerated_share: float = 1.0,
) -> PublishResult:
    """Publish with `Shop.publish`, raising DataQualityError if the written rows fail validation.

    Any null in `REQUIRED_COLUMNS` aborts the publish. Each of the other `rules` aborts it when more
    than `tolerated_share` of a table's written rows violate that rule.
    """
    observations, metrics = {}, []

    def attach_observation(name: str, table: DataFrame | Output) -> Output:
        output = table if isinstance(table, Output) else Output(table)
        required_checks = TableRules(
            not_null=REQUIRED_COLUMNS.get(name, ())
        ).within_row()
        checks = required_checks | rules.get(name, TableRules()).within_row()
        if not checks:
            return output
        observation = Observation()
        observations[name] = observation, {
            rule: rule in required_checks for rule in checks
        }
        violation_counts = (
            count_if(is_violated).alias(rule) for rule, is_violated in checks.items()
        )
        observed_df = output.rows.observe(
            observation, count("*").alias("rows"), *violation_counts
        )
        return replace(output, rows=observed_df)

    def verify(_: Shop) -> None:
        for name, (observation, is_required) in observations.items():
            counts = observation.get
            for rule in is_required:
                row_counts = counts["rows"], counts[rule]
                metrics.append(RuleMetric(name, rule, is_required[rule], *row_counts))
        if failures := [metric for metric in metrics if metric.stops(tolerated_share)]:
            messages = (
                f"{metric.rows_broken} in {metric.table_name} break {metric.rule}"
                for metric in failures
            )
            raise DataQualityError("; ".join(messages))

    changes = [
        {
            name: attach_observation(name, table)
            for name, table in (tables or {}).items()
        }
        for tables in (replaced, appended)
    ]
    return PublishResult(shop.publish(output_dir, *changes, verify=verify), metrics)


def gated_shop_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    tolerated_share: float = 1.0,
) -> DataFrame:
    """Load and backfill a shop's tables, publishing them only if they pass row-level validation.

    Returns the number of written rows that violate each rule, per table.
    """
    shop = Shop.open(spark, data_dir)
    tables = {name: shop.table(name) for name in REQUIRED_COLUMNS}
    tables |= {
        name: backfill_table(tables[name], name)[0] for name in get_backfill_columns()
    }
    result = validate_and_publish(
        shop, output_dir, tables, tolerated_share=tolerated_share
    )
    metric_schema = """struct<
        table_name:string, rule:string, is_required:boolean, rows_written:bigint,
        rows_broken:bigint>"""
    return spark.range(1).select(
        inline(constant_array(map(asdict, result.readings), metric_schema))
    )
