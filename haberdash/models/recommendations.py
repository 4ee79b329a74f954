"""Main-store product recommendations based on each customer's brand affinity.

A customer's next purchase is modelled in two steps: choose a brand, then a product of that brand
in proportion to its buyer count. The customer's brand shares come from their interactions
(purchases, favourites and positive reviews), smoothed towards the shop-wide shares with a
Dirichlet prior. A product's score is therefore

    (customer's interactions with the brand * product's brand share + PRIOR * product's shop share)
    / (customer's total interactions + PRIOR)

Within a brand, the score is monotonic in popularity for every customer. The exact top k are
therefore at the top of either the best-seller rankings of the customer's brands or the overall
ranking, which avoids scoring each customer against the full catalog.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    count_if,
    desc,
    explode,
    least,
    lit,
    sequence,
    struct,
    when,
)

from haberdash.catalog.tables import select_main_products
from haberdash.functions.values import is_true, or_zero
from haberdash.operators.joins import (
    flag_matching,
    semi_join,
    lookup_join,
    union_with_label,
    union_all,
)
from haberdash.operators.paging import top_k_rows
from haberdash.operators.running import with_row_numbers
from haberdash.sources.shop import Shop
from haberdash.sources.storage import materialize

DEFAULT_CUTOFF = datetime(2025, 3, 1, tzinfo=UTC)
# Strength of the shop-wide prior, as an equivalent number of customer interactions.
PRIOR = 5.0
# Pseudocount added to each product's buyers, so that unsold products can still be recommended.
SMOOTHING = 0.5
MIN_POSITIVE_RATING = 3

USER_PRODUCT_KEY = ["user_id", "product_id"]
_RANKS_PER_ROW = 1_000


def find_purchases(
    orders_df: DataFrame,
    lines_df: DataFrame,
    products_df: DataFrame,
    users_df: DataFrame,
) -> DataFrame:
    """Return distinct (registered user, main-store product) pairs with their first order time."""
    user_ids_df = users_df.select(col("id").alias("user_id"))
    valid_orders_df = orders_df.select(
        col("id").alias("order_id"), "user_id", "created_at"
    ).dropna()
    return (
        lines_df.select("order_id", "product_id")
        .join(valid_orders_df, "order_id")
        .groupBy(USER_PRODUCT_KEY)
        .agg(F.min("created_at").alias("created_at"))
        .join(user_ids_df, "user_id", "left_semi")
        .join(select_main_products(products_df), "product_id", "left_semi")
    )


def find_likes(feedback_df: DataFrame) -> DataFrame:
    """Return favourites and positive reviews of main-store products."""
    is_positive = (col("kind") == "favorite") | (col("rating") >= MIN_POSITIVE_RATING)
    return feedback_df.filter(is_positive & ~is_true("is_corner_product")).select(
        *USER_PRODUCT_KEY, "created_at"
    )


def score_candidates(
    purchases_df: DataFrame, likes_df: DataFrame, products_df: DataFrame, k: int
) -> DataFrame:
    """Generate and score candidates for each buyer from active products they have not bought.

    The candidates include the buyer's top `k` both by score and by popularity. Each row carries
    the product's `buyers` count.
    """
    buyer_counts_df = purchases_df.groupBy("product_id").agg(count("*").alias("buyers"))
    catalog_df = materialize(
        select_main_products(products_df, "brand_id", "active")
        .join(buyer_counts_df, "product_id", "left")
        .fillna(0, "buyers")
        .withColumn("weight", col("buyers") + SMOOTHING)
    )
    total_weight = catalog_df.agg(F.sum("weight")).first()[0]
    brand_weights_df = catalog_df.groupBy("brand_id").agg(
        F.sum("weight").alias("brand_weight")
    )

    # Rank each product within its brand and overall. The overall ranking has a null brand ID.
    ranking_groups = explode(array_distinct(array("brand_id", lit(None))))
    ranking_key = struct(col("chart").alias("brand_id"))
    active_df = lookup_join(catalog_df.filter("active"), brand_weights_df, "brand_id")
    ranked_df = with_row_numbers(
        active_df.withColumn("chart", ranking_groups).withColumn("chart", ranking_key),
        [desc("buyers"), "product_id"],
        ["chart"],
        "rank",
    )
    interactions_df = union_all(
        [
            purchases_df.withColumn("bought", lit(True)),
            semi_join(likes_df, purchases_df, "user_id"),
        ]
    )
    affinities_df = materialize(
        interactions_df.join(catalog_df.select("product_id", "brand_id"), "product_id")
        .withColumn("chart", ranking_groups)
        .groupBy("user_id", ranking_key.alias("chart"))
        .agg(count("*").alias("signals"), (count("bought") + k).alias("depth"))
    )

    candidates_df = (
        lookup_join(
            _explode_ranks(affinities_df), ranked_df, ["chart", "rank"], "inner"
        )
        .join(purchases_df, USER_PRODUCT_KEY, "left_anti")
        .groupBy(*USER_PRODUCT_KEY, "buyers", "weight", "brand_weight")
        .agg(
            F.max(when(col("chart.brand_id").isNotNull(), col("signals"))).alias(
                "loyalty"
            )
        )
    )
    user_totals_df = affinities_df.filter(col("chart.brand_id").isNull()).select(
        "user_id", "signals"
    )
    brand_affinity = or_zero(col("loyalty") / col("brand_weight")) + PRIOR / lit(
        total_weight
    )
    score = col("weight") * brand_affinity / (col("signals") + PRIOR)
    return candidates_df.join(user_totals_df, "user_id").select(
        *USER_PRODUCT_KEY, "buyers", score.alias("score")
    )


def count_hits(
    recs_by_method: dict[str, DataFrame], purchases_df: DataFrame
) -> DataFrame:
    """Count each method's recommendations and how many of them were purchased."""
    metrics = (count("*").alias("proposed"), count_if("hit").alias("hits"))
    counts_by_method = {
        method: flag_matching(recs_df, purchases_df, USER_PRODUCT_KEY, "hit").agg(
            *metrics
        )
        for method, recs_df in recs_by_method.items()
    }
    return union_with_label(counts_by_method, "method")


def product_recommendations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cutoff: datetime = DEFAULT_CUTOFF,
    k: int = 10,
) -> DataFrame:
    """Recommend `k` products to each customer with a purchase before `cutoff`.

    Only interactions before the cutoff are used for training. The summary table compares hits
    after the cutoff against a best-seller baseline.
    """
    shop = Shop.open(spark, data_dir)
    before_cutoff = col("created_at") < cutoff
    purchases_df = materialize(
        find_purchases(shop.orders, shop.lines, shop.products, shop.users)
    )
    likes_df = find_likes(shop.feedback).filter(before_cutoff)
    candidates_df = materialize(
        score_candidates(purchases_df.filter(before_cutoff), likes_df, shop.products, k)
    )
    recs_by_method = {
        method: top_k_rows(
            candidates_df, [desc(sort_col), "product_id"], k, ["user_id"]
        )
        for method, sort_col in (("brand_taste", "score"), ("best_sellers", "buyers"))
    }
    tables = {
        "recommendations": recs_by_method["brand_taste"].select(
            "user_id", col("position").cast("int"), "product_id", "score"
        ),
        "recommendations_summary": count_hits(
            recs_by_method, purchases_df.filter(~before_cutoff)
        ),
    }
    return shop.publish(output_dir, tables).table("recommendations")


def _explode_ranks(affinities_df: DataFrame) -> DataFrame:
    """Explode to one row per `rank` from 1 to `depth`, in chunks to avoid skew from bulk buyers."""
    start = col("start")
    chunks_df = affinities_df.withColumn(
        "start", explode(sequence(lit(1), "depth", lit(_RANKS_PER_ROW)))
    ).repartition("user_id", "chart", "start")
    ranks = sequence(start, least(start + _RANKS_PER_ROW - 1, "depth"))
    return chunks_df.select("user_id", "chart", "signals", explode(ranks).alias("rank"))
