"""Per-product average ratings and review counts displayed in the catalog."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from haberdash.accounts.feedback import HIGHEST_RATING, LOWEST_RATING, get_reviews
from haberdash.functions.products import in_table
from haberdash.functions.values import or_zero, integer_divide
from haberdash.operators.joins import union_all
from haberdash.operators.paging import sort_key, top_k_rows
from haberdash.sources.shop import Shop
from haberdash.vocabulary import MAIN


def compute_average_ratings(reviews: DataFrame) -> DataFrame:
    """Compute `reviews_count` and the mean `rating`, rounded half up, per reviewed product_id.

    Reviews are deduplicated to the earliest per user and product. All anonymous reviews are kept.
    """
    valid_reviews = reviews.filter(col("rating").between(LOWEST_RATING, HIGHEST_RATING))
    user_reviews = valid_reviews.dropna(subset="user_id")
    first_reviews = top_k_rows(
        user_reviews, [sort_key("created_at"), "id"], 1, ["product_id", "user_id"]
    )
    review_count = count("*")
    mean_hundredths = integer_divide(
        200 * F.sum("rating") + review_count, 2 * review_count
    )
    return (
        union_all([first_reviews, valid_reviews.filter(col("user_id").isNull())])
        .groupBy("product_id")
        .agg(
            review_count.alias("reviews_count"),
            (mean_hundredths.cast("decimal(3,0)") / 100)
            .cast("decimal(3,2)")
            .alias("rating"),
        )
    )


def product_rating_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recompute the main table's rating and reviews_count, counting each user once per product."""
    shop = Shop.open(spark, data_dir)
    is_main = in_table(MAIN)
    ratings = compute_average_ratings(get_reviews(shop.feedback)).withColumnRenamed(
        "product_id", "id"
    )
    main_products = shop.products.filter(is_main).drop("rating", "reviews_count")
    with_ratings = main_products.join(ratings, "id", "left").withColumn(
        "reviews_count", or_zero("reviews_count")
    )
    product_dfs = [shop.products.filter(~is_main), with_ratings]
    products = shop.save(output_dir, "shop_products", union_all(product_dfs)).filter(
        is_main
    )
    return products.select(col("id").alias("product_id"), "reviews_count", "rating")
