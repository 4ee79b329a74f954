"""Cancel pending orders by restocking their items and deleting the orders and their lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, coalesce, col, count, lit, when

from haberdash.catalog.tables import select_main_products
from haberdash.functions.values import first_match, zero_unless
from haberdash.inventory.stock import add_stock, match_variants
from haberdash.operators.joins import (
    anti_join,
    flag_matching,
    semi_join,
    lookup_join,
    with_first_seq,
)
from haberdash.orders.access import with_order
from haberdash.sources.journal import Journal
from haberdash.sources.shop import Shop
from haberdash.sources.storage import materialize
from haberdash.vocabulary import MAIN


def cancel_orders(
    requests: DataFrame, lines: DataFrame, products: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Evaluate 'cancel' requests, as returned by `with_order`, in seq order.

    Returns their outcomes, and the cancelled lines with the variant to restock for each.
    """
    rejection_reason = first_match(
        (col("order").isNull(), "not_found"),
        (~col("authorized"), "forbidden"),
        (~col("order.status").eqNullSafe("pending"), "not_pending"),
    )
    validated = materialize(
        requests.select("seq", "order_id", rejection_reason.alias("refusal"))
    )
    candidate_lines = semi_join(
        lines, validated.filter(col("refusal").isNull()), "order_id"
    ).select(
        "order_id",
        lit(MAIN).alias("source_table"),
        "product_id",
        "variant_info.*",
        "quantity",
    )
    matched_lines = match_variants(candidate_lines, products, "exact")
    matched_lines = materialize(
        flag_matching(
            matched_lines, select_main_products(products), "product_id", "found"
        )
    )
    order_summaries = matched_lines.groupBy("order_id").agg(
        when(~bool_and("found"), "no_product").alias("obstacle"),
        count("*").alias("lines_deleted"),
        F.sum(when(col("pos").isNotNull(), col("quantity"))).alias("units_restocked"),
    )

    provisional_outcome = coalesce("refusal", "obstacle", lit("cancelled"))
    outcome = when(col("first_seq") < col("seq"), "not_found").otherwise(
        provisional_outcome
    )
    enriched = lookup_join(validated, order_summaries, "order_id")
    sequenced = with_first_seq(enriched, provisional_outcome == "cancelled", "order_id")
    outcomes = materialize(
        sequenced.select(
            "seq",
            "order_id",
            outcome.alias("outcome"),
            *zero_unless(outcome == "cancelled", "lines_deleted", "units_restocked"),
        )
    )
    return outcomes, matched_lines.join(get_cancelled_orders(outcomes), "order_id")


def get_cancelled_orders(outcomes: DataFrame) -> DataFrame:
    """Return the order_id of each cancelled order and the seq of the request that cancelled it."""
    return outcomes.filter(col("outcome") == "cancelled").select("order_id", "seq")


def order_cancellation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cancel pending orders for their owner or an admin, restock their lines and delete them."""
    shop = Shop.open(spark, data_dir)
    journal = Journal(shop, "order_cancellation")
    requests = with_order(journal.pending("cancel"), shop.orders, shop.users)
    outcomes, restock_lines = cancel_orders(requests, shop.lines, shop.products)
    cancelled_orders = get_cancelled_orders(outcomes)
    tables = {
        "shop_orders": anti_join(shop.orders, cancelled_orders.toDF("id", "seq"), "id"),
        "order_items": anti_join(shop.lines, cancelled_orders, "order_id"),
        "shop_products": add_stock(shop.products, restock_lines),
    }
    return journal.publish(output_dir, outcomes, ["cancelled"], tables)
