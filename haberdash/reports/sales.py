"""Order and sales totals for the admin pages. All order statuses are included unless noted."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_format,
    desc,
    grouping,
    least,
    lit,
    try_divide,
    when,
)

from haberdash.catalog.tables import select_with_product_key, select_main_products
from haberdash.functions.products import (
    in_table,
    line_product_id,
    line_product_table,
    line_value,
)
from haberdash.functions.values import (
    TOTAL_TYPE,
    months_before,
    or_zero,
    sum_money,
    utc_date,
    utc_month,
)
from haberdash.operators.joins import union_with_label, union_all
from haberdash.operators.paging import top_k_rows
from haberdash.sources.shop import Shop
from haberdash.vocabulary import DEFAULT_AS_OF, MAIN, PRODUCT_KEY

REPORT_MONTHS = 12


def account_order_totals(orders: DataFrame) -> DataFrame:
    """Return one row with order count, revenue, and the split between account and guest orders."""
    total_count = count("*")
    linked_count = count("user_id")
    linked_percent = try_divide(linked_count.cast("decimal(20,0)") * 100, total_count)
    return orders.agg(
        total_count.alias("total_orders"),
        sum_money("total_amount").alias("total_revenue"),
        linked_count.alias("linked_orders"),
        (total_count - linked_count).alias("guest_orders"),
        linked_percent.cast("decimal(4,1)").alias("linked_percent"),
    )


def dashboard_totals(
    orders: DataFrame, products: DataFrame, users: DataFrame
) -> DataFrame:
    """Return `account_order_totals` plus the counts of main-store products and accounts."""
    metrics = union_all(
        [
            account_order_totals(orders),
            products.filter(in_table(MAIN)).agg(count("*").alias("total_products")),
            users.agg(count("*").alias("total_users")),
        ]
    )
    ordered_columns = sorted(
        metrics.columns, key=lambda name: not name.startswith("total_")
    )
    return metrics.agg(*(F.max(name).alias(name) for name in ordered_columns))


def _group_by_month(df: DataFrame, since: datetime) -> GroupedData:
    return df.filter(col("created_at") >= since).groupBy(
        utc_month("created_at").alias("month")
    )


def keep_latest_months(
    monthly_totals: DataFrame, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Keep the latest twelve months in each partition and cast `month` to string."""
    latest_months = top_k_rows(
        monthly_totals, [desc("month")], REPORT_MONTHS, partition_by
    ).drop("position")
    return latest_months.withColumn("month", col("month").cast("string"))


def sales_by_month(orders: DataFrame, since: datetime) -> DataFrame:
    """Return orders, revenue and distinct accounts for the latest twelve months from `since` on."""
    monthly_totals = _group_by_month(orders, since).agg(
        count("*").alias("order_count"),
        sum_money("total_amount").alias("revenue"),
        count_distinct("user_id").alias("unique_customers"),
    )
    return keep_latest_months(monthly_totals)


def sales_by_day(
    orders: DataFrame, start: datetime, end: datetime | None = None
) -> DataFrame:
    """Return orders and revenue per UTC day in [`start`, `end`], omitting days without orders."""
    created_at = col("created_at")
    return (
        orders.filter(created_at.between(start, end) if end else created_at >= start)
        .groupBy(utc_date(created_at).alias("day"))
        .agg(count("*").alias("order_count"), sum_money("total_amount").alias("amount"))
    )


def activity_by_month(
    users: DataFrame, orders: DataFrame, since: datetime
) -> DataFrame:
    """Count new accounts and distinct buyers for each month with a sign-up from `since` on."""
    new_users = _group_by_month(users, since).agg(count("*").alias("new_users"))
    active_users = _group_by_month(orders, since).agg(
        count_distinct("user_id").alias("active_users")
    )
    return new_users.join(active_users, "month", "left").fillna(0, "active_users")


def join_lines_to_products(
    lines: DataFrame,
    products: DataFrame,
    *product_columns: Column | str,
    all_stores: bool = False
) -> DataFrame:
    """Inner-join order lines to their products, adding `product_columns`.

    Only the main store's `product_id` is used as the join key unless `all_stores` is set.
    """
    line_columns = ["order_id", "quantity", "price"]
    if not all_stores:
        return lines.select("product_id", *line_columns).join(
            select_main_products(products, *product_columns), "product_id"
        )
    keyed_lines = lines.select(
        line_product_table().alias("source_table"),
        line_product_id().alias("product_id"),
        *line_columns,
    )
    return keyed_lines.join(
        select_with_product_key(products, *product_columns), PRODUCT_KEY
    )


def sales_by_group(groups: DataFrame, lines: DataFrame, join_key: str) -> DataFrame:
    """Add distinct orders, units and sales value to each row of `groups`, defaulting to zero."""
    totals = lines.groupBy(join_key).agg(
        count_distinct("order_id").alias("order_count"),
        F.sum("quantity").alias("total_sold"),
        F.sum(line_value()).alias("sales_value"),
    )
    return groups.join(totals, join_key, "left").select(
        *groups.columns,
        or_zero("order_count").alias("order_count"),
        or_zero("total_sold").alias("total_sold"),
        or_zero("sales_value").cast(TOTAL_TYPE).alias("sales_value"),
    )


def net_sales(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Return sales net of approved returns by month and store, with 'all' subtotals for both."""
    returned_units = least(or_zero("return_quantity"), "quantity")
    returned_value = when(
        col("return_status") == "approved", returned_units * col("price")
    )
    store = coalesce(line_product_table(), lit("none")).alias("store")
    # Aggregate to one row per order and store, and flag one row per order as its first, so that
    # distinct orders can be computed with plain counts at every level of the cube.
    first_store = F.min("store").over(Window.partitionBy("order_id"))
    order_store_totals = (
        lines.groupBy("order_id", store)
        .agg(
            F.sum("quantity").alias("units"),
            F.sum(line_value()).alias("gross"),
            F.sum(returned_value).alias("returned"),
        )
        .withColumn("is_first", col("store") == first_store)
    )
    valid_orders = orders.filter(
        col("created_at").isNotNull() & ~col("status").eqNullSafe("cancelled")
    ).select(
        col("id").alias("order_id"),
        date_format(utc_month("created_at"), "yyyy-MM").alias("month"),
    )
    month_store_totals = (
        order_store_totals.join(valid_orders, "order_id")
        .groupBy("month", "store")
        .agg(
            count("*").alias("orders"),
            count_if("is_first").alias("first_orders"),
            *(F.sum(name).alias(name) for name in ("units", "gross", "returned")),
        )
    )
    is_all_stores = grouping("store") == 1
    totals = month_store_totals.cube("month", "store").agg(
        when(is_all_stores, F.sum("first_orders"))
        .otherwise(F.sum("orders"))
        .alias("order_count"),
        F.sum("units").alias("units"),
        sum_money("gross").alias("gross"),
        sum_money("returned").alias("returned"),
    )
    return totals.fillna("all").withColumn(
        "net", (col("gross") - col("returned")).cast(TOTAL_TYPE)
    )


def admin_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the admin dashboard's totals, including the share of orders linked to an account."""
    shop = Shop.open(spark, data_dir)
    return dashboard_totals(shop.orders, shop.products, shop.users)


def monthly_sales(
    spark: SparkSession, data_dir: str, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return orders, revenue and distinct customers for each of the last twelve months."""
    return sales_by_month(
        Shop.open(spark, data_dir).orders, months_before(as_of, REPORT_MONTHS)
    )


def daily_sales(
    spark: SparkSession, data_dir: str, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return daily orders and revenue for the 30-day chart and the open-ended 7-day chart."""
    orders = Shop.open(spark, data_dir).orders
    sales_by_period = {
        "last_30_days": sales_by_day(orders, as_of - timedelta(days=30), as_of),
        "last_7_days": sales_by_day(orders, as_of - timedelta(days=7)),
    }
    return union_with_label(sales_by_period, "period")


def customer_activity(
    spark: SparkSession, data_dir: str, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Count new accounts and distinct buyers per month over the last twelve months."""
    shop = Shop.open(spark, data_dir)
    return activity_by_month(
        shop.users, shop.orders, months_before(as_of, REPORT_MONTHS)
    )


def category_sales(
    spark: SparkSession, data_dir: str, *, all_stores: bool = False
) -> DataFrame:
    """Return orders, units and sales value per category, including categories with no sales."""
    shop = Shop.open(spark, data_dir)
    categories = shop.categories.select(col("id").alias("category_id"), "name")
    product_lines = join_lines_to_products(
        shop.lines, shop.products, "category_id", all_stores=all_stores
    )
    return sales_by_group(categories, product_lines, "category_id")


def brand_sales(
    spark: SparkSession, data_dir: str, *, all_stores: bool = False
) -> DataFrame:
    """Return orders, units and sales value per brand, joining products on the exact brand name."""
    shop = Shop.open(spark, data_dir)
    brands = shop.brands.select(col("id").alias("brand_id"), "name")
    brand_name = col("brand").alias("name")
    product_lines = join_lines_to_products(
        shop.lines, shop.products, brand_name, all_stores=all_stores
    )
    return sales_by_group(brands, product_lines, "name")


def store_net_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four stores' monthly sales net of approved returns, excluding cancelled orders."""
    shop = Shop.open(spark, data_dir)
    return net_sales(shop.orders, shop.lines)
