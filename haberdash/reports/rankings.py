"""Top-k lists for the admin dashboard. Every sort uses a unique key as its final tiebreaker."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc

from haberdash.catalog.tables import select_main_products
from haberdash.functions.products import line_value
from haberdash.functions.values import sum_money
from haberdash.operators.joins import semi_join
from haberdash.operators.paging import order_by_newest, top_k_rows
from haberdash.sources.shop import Shop


def product_totals(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Return line count, units, revenue, name and category per ordered main-store product."""
    totals = lines.groupBy("product_id").agg(
        count("*").alias("lines"),
        F.sum("quantity").alias("units"),
        F.sum(line_value()).alias("revenue"),
    )
    return totals.join(
        select_main_products(products, "name", "category_id"), "product_id"
    )


def best_selling_names(
    lines: DataFrame, products: DataFrame, categories: DataFrame, k: int = 10
) -> DataFrame:
    """Return the top `k` (category name, product name) pairs by order line count."""
    category_names = categories.select(
        col("id").alias("category_id"), col("name").alias("category_name")
    )
    totals_by_name = (
        product_totals(lines, products)
        .join(category_names, "category_id")
        .groupBy("category_name", col("name").alias("product_name"))
        .agg(F.sum("lines").alias("total_sold"), sum_money("revenue").alias("revenue"))
    )
    return top_k_rows(
        totals_by_name, [desc("total_sold"), "category_name", "product_name"], k
    )


def recent_orders(spark: SparkSession, data_dir: str, *, k: int = 5) -> DataFrame:
    """Return the latest `k` orders with their customers' usernames. Null timestamps sort first."""
    shop = Shop.open(spark, data_dir)
    display_columns = ["total_amount", "created_at", "status"]
    orders = shop.orders.select(
        col("id").alias("order_id"), "user_id", *display_columns
    )
    latest_orders = top_k_rows(orders, order_by_newest("created_at", "order_id"), k)
    users = shop.users.select(
        col("id").alias("user_id"), col("username").alias("customer")
    )
    # Semi-join first so that the outer join does not shuffle the entire users table.
    customers = semi_join(users, latest_orders, "user_id")
    return latest_orders.join(customers, "user_id", "left").select(
        "position", "order_id", "customer", *display_columns
    )


def top_products(spark: SparkSession, data_dir: str, *, k: int = 5) -> DataFrame:
    """Return the top `k` main-store products by units sold."""
    shop = Shop.open(spark, data_dir)
    totals = product_totals(shop.lines, shop.products)
    units_sold = totals.select("product_id", "name", col("units").alias("total_sold"))
    return top_k_rows(units_sold, [desc("total_sold"), "product_id"], k)


def top_products_by_category(
    spark: SparkSession, data_dir: str, *, k: int = 10
) -> DataFrame:
    """Return the overall top `k` (category name, product name) pairs by order line count."""
    shop = Shop.open(spark, data_dir)
    return best_selling_names(shop.lines, shop.products, shop.categories, k)


def top_customers(spark: SparkSession, data_dir: str, *, k: int = 5) -> DataFrame:
    """Return the top `k` accounts by order count, with their total spend."""
    shop = Shop.open(spark, data_dir)
    totals = shop.orders.groupBy("user_id").agg(
        count("*").alias("orders_count"), sum_money("total_amount").alias("total_spent")
    )
    accounts = shop.users.select(col("id").alias("user_id"), "username", "email")
    return top_k_rows(
        accounts.join(totals, "user_id"), [desc("orders_count"), "user_id"], k
    )
