"""Order lookups for API requests, and exports of the full order history with line items."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, count, struct

from haberdash.functions.products import line_product_id, line_product_table
from haberdash.functions.values import first_match, null_unless
from haberdash.operators.joins import lookup_join
from haberdash.operators.paging import (
    order_by_newest,
    collect_ordered_list,
    page_number_for,
)
from haberdash.operators.requests import lookup_with_access
from haberdash.operators.running import with_row_numbers
from haberdash.sources.shop import Shop


def with_order(
    requests: DataFrame, orders: DataFrame, users: DataFrame, *extra_cols: Column | str
) -> DataFrame:
    """Add the `by_admin` and `authorized` flags, and the requested `order` as a struct.

    The struct has user_id, status, the shipping email and `extra_cols`. It is null for unknown ids.
    """
    order_details = orders.select(
        "id", "user_id", "status", "shipping_info.email", *extra_cols
    )
    order_requests = requests.select(
        "seq", "kind", "user_id", "order_id", "entries", "args"
    )
    return lookup_with_access(order_requests, order_details, users, "order_id", "order")


def resolve_line_products(lines: DataFrame) -> DataFrame:
    """Add product_table and real_product_id from each line's first populated product key column."""
    return lines.withColumns(
        {"product_table": line_product_table(), "real_product_id": line_product_id()}
    )


def is_not_cancelled() -> Column:
    """Return whether an order is not cancelled. A null status counts as not cancelled."""
    return ~col("status").eqNullSafe("cancelled")


def get_uncancelled_lines(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the lines of uncancelled `orders`, with source_table and product_id resolved."""
    uncancelled_ids = orders.filter(is_not_cancelled()).select(
        col("id").alias("order_id")
    )
    product_cols = {
        "source_table": line_product_table(),
        "product_id": line_product_id(),
    }
    return lines.join(uncancelled_ids, "order_id", "left_semi").withColumns(
        product_cols
    )


def with_items(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Add an `items` array of each order_id's lines sorted by id, empty if there are none."""
    item = struct(
        "id",
        "product_table",
        "real_product_id",
        "product_name",
        "quantity",
        "price",
        "return_status",
    )
    items = (
        resolve_line_products(lines)
        .groupBy("order_id")
        .agg(collect_ordered_list(item, "id").alias("items"))
    )
    joined = orders.join(items, "order_id", "left")
    return joined.withColumn("items", coalesce("items", array()))


def order_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up all requested orders, returning details only to the owner or an admin."""
    shop = Shop.open(spark, data_dir)
    view_requests = with_order(
        shop.requests("view_order"),
        shop.orders,
        shop.users,
        "order_number",
        "total_amount",
    )
    outcome = first_match(
        (col("order").isNull(), "not_found"),
        (~col("authorized"), "forbidden"),
        otherwise="found",
    )
    line_counts = shop.lines.groupBy("order_id").agg(count("*").alias("line_count"))
    detail_cols = ["order_number", "status", "total_amount", "line_count"]
    return (
        lookup_join(view_requests, line_counts, "order_id")
        .fillna(0, "line_count")
        .select("seq", "order_id", outcome.alias("outcome"), "order.*", "line_count")
        .select(
            "seq",
            "order_id",
            "outcome",
            *null_unless(col("outcome") == "found", *detail_cols),
        )
    )


def order_line_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one flat row per line of an existing order, with order details and the resolved product.

    Unlike the nested history export, row size does not grow with the size of an order.
    """
    shop = Shop.open(spark, data_dir)
    orders = shop.orders.select(
        col("id").alias("order_id"), "order_number", "user_id", "status"
    )
    lines = resolve_line_products(shop.lines).select(
        "order_id",
        col("id").alias("line_id"),
        "product_table",
        "real_product_id",
        "product_name",
        "quantity",
        "price",
        "variant_info.*",
    )
    return orders.join(lines, "order_id")


def order_history_export(
    spark: SparkSession, data_dir: str, *, page_size: int = 10
) -> DataFrame:
    """Export every order with its lines nested, numbered and paginated as in the admin view."""
    shop = Shop.open(spark, data_dir)
    detail_cols = ["user_id", "status", "total_amount"]
    orders = shop.orders.select(col("id").alias("order_id"), "created_at", *detail_cols)
    paginated = with_row_numbers(
        orders, order_by_newest("created_at", "order_id")
    ).select(
        "order_id",
        "position",
        page_number_for("position", page_size).alias("page"),
        *detail_cols,
    )
    if buckets := shop.buckets("order_items"):
        paginated = paginated.repartition(buckets.count, "order_id")
    return with_items(paginated, shop.lines)
