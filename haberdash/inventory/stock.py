"""Match line items to product variants and update their stock."""

from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_if,
    explode,
    greatest,
    lit,
    lower,
    map_from_entries,
    min_by,
    struct,
    when,
)

from haberdash.catalog.tables import resolve_products
from haberdash.functions.values import first_match, is_true, null_unless, or_zero
from haberdash.functions.variants import with_stock
from haberdash.inventory.variant_tables import explode_variants
from haberdash.operators.changes import update_from
from haberdash.operators.joins import flag_matching, semi_join, lookup_join
from haberdash.operators.requests import explode_entries
from haberdash.operators.running import sum_before, with_running_aggregates
from haberdash.sources.journal import Journal
from haberdash.sources.shop import Shop
from haberdash.vocabulary import CATALOG_KEY, PRODUCT_KEY, STOCK_PRECEDENCE, VARIANT_KEY

ColorRule = Literal["exact", "any_case", "or_label"]


def match_variants(
    df: DataFrame, products: DataFrame, color_rule: ColorRule
) -> DataFrame:
    """Add the `pos` and `stock` of the product's first variant matching each row's size and color.

    Sizes match exactly. Depending on `color_rule`, colours match exactly, case-insensitively, or
    exactly against either the colour or its label. Both new columns are null for unmatched rows.
    """
    row_color, variant_color = {
        "exact": (col("color"), col("color")),
        "any_case": (lower("color"), lower("color")),
        "or_label": (col("color"), explode(array("color", "color_label"))),
    }[color_rule]
    join_key = [*PRODUCT_KEY, "size", "color_key"]
    referenced_products = semi_join(
        products, df.select(PRODUCT_KEY).toDF(*CATALOG_KEY), CATALOG_KEY
    )
    first_variants = (
        explode_variants(referenced_products, with_label=color_rule == "or_label")
        .withColumn("color_key", variant_color)
        .groupBy(join_key)
        .agg(F.min("pos").alias("pos"), min_by("stock", "pos").alias("stock"))
    )
    return lookup_join(
        df.drop("pos").withColumn("color_key", row_color), first_variants, join_key
    ).drop("color_key")


def set_stock_levels(products: DataFrame, levels: DataFrame) -> DataFrame:
    """Update the catalog with the `stock` in `levels`, which must have one row per variant."""
    stock_by_pos = map_from_entries(collect_list(struct("pos", "stock")))
    changes = (
        levels.groupBy(PRODUCT_KEY).agg(stock_by_pos).toDF(*CATALOG_KEY, "stock_by_pos")
    )
    variants = with_stock("variants", col("change.stock_by_pos"))
    return update_from(products, changes, CATALOG_KEY, {"variants": variants})


def add_stock(products: DataFrame, movements: DataFrame) -> DataFrame:
    """Return the catalog with each `quantity` added to the variant found by `match_variants`."""
    levels = (
        movements.dropna(subset="pos")
        .groupBy(VARIANT_KEY)
        .agg((or_zero(F.max("stock")) + F.sum("quantity")).alias("stock"))
    )
    return set_stock_levels(products, levels)


def match_deductions(requests: DataFrame, products: DataFrame) -> DataFrame:
    """Match 'deduct' request entries to variants across stores and assign each an outcome."""
    entries = explode_entries(requests).select(
        "seq", "entry_no", *PRODUCT_KEY, "size", "color", "quantity"
    )
    resolved = resolve_products(
        entries, products, STOCK_PRECEDENCE, hint="source_table"
    )
    outcome = first_match(
        (~is_true(col("quantity") >= 1), "invalid"),
        (col("source_table").isNull(), "no_product"),
        (col("pos").isNull(), "no_variant"),
        otherwise="updated",
    )
    return match_variants(resolved, products, "or_label").withColumn("outcome", outcome)


def deduct_stock(requests: DataFrame, products: DataFrame) -> DataFrame:
    """Return each entry's outcome and the remaining stock, floored at zero."""
    is_updated = col("outcome") == "updated"
    entries = with_running_aggregates(
        match_deductions(requests, products),
        ["seq", "entry_no"],
        VARIANT_KEY,
        taken=sum_before(when(is_updated, col("quantity"))),
    )
    remaining = greatest(or_zero("stock") - col("taken") - col("quantity"), lit(0))
    return entries.select(
        "seq",
        "entry_no",
        "outcome",
        *null_unless(is_updated, *VARIANT_KEY),
        when(is_updated, remaining).cast("int").alias("stock_after"),
    )


def match_stock_counts(requests: DataFrame, products: DataFrame) -> DataFrame:
    """Return 'set_stock' requests with their matched variant, counted quantity and outcome."""
    counts = requests.select(
        "seq", *PRODUCT_KEY, "args.size", "args.color", "args.quantity"
    )
    product_keys = products.select(CATALOG_KEY).toDF(*PRODUCT_KEY)
    outcome = first_match(
        (~is_true(col("quantity") >= 0), "invalid"),
        (~col("found"), "no_product"),
        (col("pos").isNull(), "no_variant"),
        otherwise="counted",
    )
    matched = flag_matching(
        match_variants(counts, products, "exact"), product_keys, PRODUCT_KEY, "found"
    )
    return matched.withColumn("outcome", outcome).drop("found")


def aggregate_stock_counts(counts: DataFrame) -> DataFrame:
    """Return each counted variant's old_stock and its new_stock from the latest valid count.

    This is a single aggregation with constant-size state per variant, so it also works on a stream.
    """
    latest = F.max(struct("seq", "size", "color", "stock", "quantity")).alias("latest")
    return (
        counts.filter(col("outcome") == "counted")
        .groupBy(VARIANT_KEY)
        .agg(latest, count("*").alias("requests"))
        .select(
            *VARIANT_KEY,
            "latest.size",
            "latest.color",
            col("latest.stock").alias("old_stock"),
            col("latest.quantity").alias("new_stock"),
            col("latest.seq").alias("last_seq"),
            "requests",
        )
    )


def stock_deduction(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduct sold quantities from variant stock in the store that holds each product."""
    shop = Shop.open(spark, data_dir)
    journal = Journal(shop, "stock_deduction")
    outcomes = deduct_stock(journal.pending("deduct"), shop.products)
    is_updated = col("outcome") == "updated"
    levels = (
        outcomes.filter(is_updated)
        .groupBy(VARIANT_KEY)
        .agg(F.min("stock_after").alias("stock"))
    )
    tables = {
        "shop_products": set_stock_levels(shop.products, levels),
        "stock_deduction_summary": outcomes.agg(
            count_if(is_updated).alias("updated"), count_if(~is_updated).alias("failed")
        ),
    }
    return journal.publish(output_dir, outcomes, ["updated"], tables)
