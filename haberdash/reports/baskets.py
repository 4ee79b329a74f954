"""Market basket analysis: find products that are frequently bought together.

Products that appear in exactly the same baskets have the same co-purchased products (partners), so
they are grouped. Pairs are generated only for each group's representative (`leader`), which keeps
the cost of a repeated wholesale order linear in its number of lines.

A pair must share at least two baskets, so it always occurs in one other than the product's largest.
Candidate pairs come only from those baskets, and the largest needs just a membership check. This
avoids a pair explosion for a single huge order; other large orders are salted to limit skew.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from haberdash.catalog.tables import select_with_product_key
from haberdash.operators.joins import anti_join, flag_matching, semi_join, lookup_join
from haberdash.operators.paging import top_k_rows
from haberdash.orders.access import get_uncancelled_lines
from haberdash.sources.shop import Shop
from haberdash.sources.storage import materialize
from haberdash.vocabulary import PRODUCT_KEY

# Approximate number of a basket's products per salt bucket (`lane`) in the self-join.
PRODUCTS_PER_BLOCK = 256


def rank_co_purchased_products(items: DataFrame, k: int) -> DataFrame:
    """Return each product's top `k` partners and metrics from distinct (order_id, product) rows."""
    products = materialize(group_products_by_basket_set(items))
    representatives = products.filter(col("product") == col("leader"))
    pairs = count_pairs(materialize(semi_join(items, representatives, "product")))
    pairs = pairs.union(representatives.select("product", "leader", "baskets"))

    # A representative ranks first in its group, and a product may appear in its own top results.
    # It is therefore enough to keep the first k + 1 members of the top k + 1 groups.
    rank_order = [desc("together"), "partner"]
    top_pairs = top_k_rows(pairs, rank_order, k + 1, ["product"]).select(
        col("product").alias("leader"),
        col("partner").alias("partner_leader"),
        "together",
    )
    total_baskets = max(items.select("order_id").distinct().count(), 1)
    top_members = top_k_rows(products, ["product"], k + 1, ["leader"]).select(
        col("leader").alias("partner_leader"),
        col("product").alias("partner"),
        (col("baskets") / total_baskets).alias("share"),
    )
    expanded_pairs = lookup_join(
        products, lookup_join(top_pairs, top_members, "partner_leader"), "leader"
    )
    candidates = expanded_pairs.filter(col("product") != col("partner")).drop(
        "leader", "partner_leader"
    )
    confidence = col("together") / col("baskets")
    return top_k_rows(candidates, rank_order, k, ["product"]).withColumns(
        {"confidence": confidence, "lift": confidence / col("share")}
    )


def group_products_by_basket_set(items: DataFrame) -> DataFrame:
    """Return products in two or more baskets, with their `baskets` count and group `leader`.

    Products are grouped by a hash of their basket set. To guard against hash collisions, a product
    that appears in any basket without its representative is placed in a group of its own.
    """
    digests = materialize(
        items.groupBy("product")
        .agg(count("*").alias("baskets"), bit_xor(_basket_digest()).alias("digest"))
        .filter(col("baskets") >= 2)
    )
    representatives = digests.groupBy("baskets", "digest").agg(
        F.min("product").alias("leader")
    )
    candidate_groups = lookup_join(digests, representatives, ["baskets", "digest"])
    other_members = candidate_groups.filter(col("product") != col("leader"))
    collisions = anti_join(
        lookup_join(items, other_members, "product", "inner"),
        items.withColumnRenamed("product", "leader"),
        ["order_id", "leader"],
    )
    representative = when(col("strays"), col("product")).otherwise(col("leader"))
    flagged = flag_matching(candidate_groups, collisions, "product", "strays")
    return flagged.select("product", "baskets", representative.alias("leader"))


def _basket_digest() -> Column:
    return xxhash64("order_id")


def count_pairs(items: DataFrame) -> DataFrame:
    """Return (product, partner) pairs that share two or more baskets, counted in `together`."""
    basket_sizes = items.groupBy("order_id").agg(count("*").alias("size"))
    items_with_size = materialize(lookup_join(items, basket_sizes, "order_id"))
    product_stats = materialize(
        items_with_size.groupBy("product").agg(
            count("*").alias("baskets"),
            F.max(struct("size", "order_id"))["order_id"].alias("largest"),
        )
    )
    partners = items.withColumnRenamed("product", "partner")
    num_buckets = ceil(col("size") / PRODUCTS_PER_BLOCK)
    salted_key = ["order_id", "lane"]
    num_partitions = int(items.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    replicated_items = items_with_size.select(
        "order_id", explode(sequence(lit(0), num_buckets - 1)), "product"
    )
    candidates = (
        lookup_join(items_with_size, product_stats, "product")
        .filter(col("order_id") != col("largest"))
        .withColumn("lane", pmod(xxhash64("product"), num_buckets))
        .repartition(num_partitions, *salted_key)
        .join(replicated_items.toDF(*salted_key, "partner"), salted_key)
        .filter(col("product") != col("partner"))
        .groupBy("product", "baskets", col("largest").alias("order_id"), "partner")
        .count()
    )
    return (
        flag_matching(candidates, partners, ["order_id", "partner"], "in_largest")
        .withColumn("together", col("count") + col("in_largest").cast("int"))
        .filter(col("together") >= 2)
        .select("product", "partner", "together")
    )


def products_bought_together(
    spark: SparkSession, data_dir: str, *, k: int = 5
) -> DataFrame:
    """Return the top `k` co-purchased products for each product, with confidence and lift."""
    shop = Shop.open(spark, data_dir)
    uncancelled_lines = get_uncancelled_lines(shop.lines, shop.orders)
    lines = semi_join(
        uncancelled_lines, select_with_product_key(shop.products), PRODUCT_KEY
    )
    items = lines.select("order_id", struct(*PRODUCT_KEY).alias("product")).distinct()
    return rank_co_purchased_products(materialize(items), k).select(
        "product.*",
        col("position").cast("int"),
        col("partner.source_table").alias("partner_table"),
        col("partner.product_id").alias("partner_id"),
        "together",
        "confidence",
        "lift",
    )
