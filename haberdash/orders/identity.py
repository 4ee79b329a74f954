"""Customer identity resolution: guest order linking, link audits and customer clustering."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    lower,
    trim,
    when,
)

from haberdash.functions.values import first_match, non_empty
from haberdash.operators.changes import update_from
from haberdash.operators.components import connected_components
from haberdash.operators.joins import lookup_join
from haberdash.sources.shop import Shop
from haberdash.sources.storage import materialize

# Order columns that hold an email address, most reliable first.
ORDER_EMAIL_COLUMNS = (
    "shipping_info.email",
    "payment_data.customer_email",
    "customer_info.email",
)


def link_guest_orders(
    orders: DataFrame,
    users: DataFrame,
    email_sources: Sequence[str] = ORDER_EMAIL_COLUMNS[:2],
) -> DataFrame:
    """Look up a user_id for guest orders with an email, by exact match on the first non-empty one."""
    guest_orders = orders.filter(
        col("user_id").isNull() & coalesce(*email_sources).isNotNull()
    )
    candidates = guest_orders.select(
        col("id").alias("order_id"),
        "order_number",
        coalesce(*map(non_empty, email_sources)).alias("email"),
    )
    return lookup_join(
        candidates, _accounts_by_email(users, "user_id"), "email"
    ).select(*candidates.columns, "user_id", col("user_id").isNotNull().alias("linked"))


def audit_identities(orders: DataFrame, users: DataFrame) -> DataFrame:
    """Classify each order as linked_match, linked_other, linkable_guest or unmatched_guest."""
    is_guest = col("user_id").isNull()
    email = when(is_guest, coalesce(*ORDER_EMAIL_COLUMNS)).otherwise(
        col(ORDER_EMAIL_COLUMNS[0])
    )
    order_emails = _with_account_email(orders, users).select(
        col("id").alias("order_id"), "user_id", "account_email", email.alias("email")
    )
    identity = first_match(
        (is_guest & col("owner_id").isNotNull(), "linkable_guest"),
        (is_guest, "unmatched_guest"),
        (col("email") == col("account_email"), "linked_match"),
        otherwise="linked_other",
    )
    return lookup_join(
        order_emails, _accounts_by_email(users, "owner_id"), "email"
    ).select(
        "order_id",
        identity.alias("identity"),
        "email",
        coalesce("user_id", "owner_id").alias("account_id"),
    )


def cluster_customers(orders: DataFrame, users: DataFrame) -> DataFrame:
    """Cluster orders transitively connected by shared accounts or emails (case-insensitive).

    Each account or email is represented by its lowest order id (its anchor). The graph contains
    only the distinct edges between anchors, so a high-volume account adds a few edges at most.
    """
    emails = (
        non_empty(lower(trim(name))) for name in (*ORDER_EMAIL_COLUMNS, "account_email")
    )
    identifiers = array(
        concat(lit("user:"), "user_id"),
        *(concat(lit("email:"), email) for email in emails),
    )
    order_identifiers = materialize(
        _with_account_email(orders, users).select(
            col("id").alias("order_id"),
            explode(array_distinct(array_compact(identifiers))).alias("handle"),
        )
    )
    anchors = order_identifiers.groupBy("handle").agg(F.min("order_id").alias("anchor"))
    order_anchors = materialize(
        lookup_join(order_identifiers, anchors, "handle", "inner")
        .groupBy("order_id")
        .agg(F.min("anchor").alias("node"), collect_set("anchor").alias("anchors"))
    )
    components = connected_components(order_anchors.select("node", explode("anchors")))

    cluster_members = materialize(
        orders.select(col("id").alias("order_id"), "user_id")
        .join(order_anchors, "order_id", "left")
        .join(components, "node", "left")
        .select(
            "order_id",
            "user_id",
            coalesce("root", "node", "order_id").alias("cluster_id"),
        )
    )
    cluster_sizes = cluster_members.groupBy("cluster_id").agg(
        count("*").alias("cluster_orders"),
        count_distinct("user_id").alias("cluster_accounts"),
    )
    return lookup_join(cluster_members, cluster_sizes, "cluster_id").select(
        "order_id", *cluster_sizes.columns
    )


def guest_order_linking(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    email_sources: Sequence[str] = ORDER_EMAIL_COLUMNS[:2],
) -> DataFrame:
    """Link guest orders to the account with the same email. Safe to rerun daily."""
    shop = Shop.open(spark, data_dir)
    candidates = materialize(link_guest_orders(shop.orders, shop.users, email_sources))
    links = candidates.filter("linked").select(col("order_id").alias("id"), "user_id")
    tables = {
        "shop_orders": update_from(shop.orders, links, "id"),
        "guest_order_linking": candidates,
        "guest_order_linking_summary": candidates.agg(
            count("*").alias("candidates"), count_if("linked").alias("linked")
        ),
    }
    return shop.publish(output_dir, tables).table("guest_order_linking")


def order_identity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every order by its account link status, without modifying any table."""
    shop = Shop.open(spark, data_dir)
    return audit_identities(shop.orders, shop.users)


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster guest and account orders into customers by shared emails and accounts."""
    shop = Shop.open(spark, data_dir)
    return cluster_customers(shop.orders, shop.users)


def _accounts_by_email(users: DataFrame, id_alias: str) -> DataFrame:
    return (
        users.filter(col("email") != "")
        .groupBy("email")
        .agg(F.min("id").alias(id_alias))
    )


def _with_account_email(orders: DataFrame, users: DataFrame) -> DataFrame:
    account_emails = users.select("id", "email").toDF("user_id", "account_email")
    return orders.join(account_emails, "user_id", "left")
