"""Process customers' requests to edit or delete their own reviews."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, struct, when

from haberdash.catalog.tables import select_main_products
from haberdash.functions.values import first_match, is_empty, is_true, null_unless
from haberdash.operators.changes import patch_rows
from haberdash.operators.joins import anti_join, lookup_join, with_first_seq
from haberdash.operators.requests import flag_known_callers
from haberdash.operators.running import last_before, with_running_aggregates
from haberdash.operators.upkeep import is_delete_request
from haberdash.sources.journal import OrderedJournal
from haberdash.sources.shop import Shop
from haberdash.vocabulary import SERVICE_FEED

REQUEST_KINDS = ("review_edit", "review_delete")
SUCCESS_OUTCOMES = ("edited", "deleted")


def process_review_edits(
    requests: DataFrame, reviews: DataFrame, users: DataFrame
) -> DataFrame:
    """Evaluate requests in `seq` order and return each outcome, product, and old and new rating."""
    existing_reviews = reviews.select(
        col("id").alias("review_id"),
        "user_id",
        struct("product_id", "rating").alias("stored"),
    )
    prepared = requests.select(
        "seq", "kind", "user_id", "review_id", "review.rating", col("review.text")
    ).withColumnRenamed("text", "review_text")
    prepared = lookup_join(
        flag_known_callers(prepared, users), existing_reviews, ["review_id", "user_id"]
    )
    is_owner = col("stored").isNotNull()
    prepared = with_first_seq(
        prepared, is_delete_request() & is_owner & col("known_caller"), "review_id"
    )

    is_complete = is_true(col("rating").between(1, 5)) & ~is_empty("review_text")
    outcome = first_match(
        (~col("known_caller"), "no_user"),
        (~is_delete_request() & ~is_complete, "invalid"),
        (~is_owner | (col("first_seq") < col("seq")), "not_found"),
        (is_delete_request(), "deleted"),
        otherwise="edited",
    )
    is_edited = col("outcome") == "edited"
    last_rating = last_before(when(is_edited, col("rating")))
    with_previous = with_running_aggregates(
        prepared.withColumn("outcome", outcome),
        ["seq"],
        ["review_id"],
        last_rating=last_rating,
    )
    previous_values = {
        "product_id": col("stored.product_id"),
        "previous_rating": coalesce("last_rating", "stored.rating"),
    }
    return with_previous.withColumns(previous_values).select(
        "seq",
        "review_id",
        "outcome",
        *null_unless(col("outcome").isin(*SUCCESS_OUTCOMES), *previous_values),
        *null_unless(is_edited, "rating", "review_text"),
    )


def review_edits(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply customers' edits and deletions of their own reviews, and record each change."""
    shop = Shop.open(spark, data_dir)
    journal = OrderedJournal(
        shop,
        "review_edits",
        SERVICE_FEED,
        kinds=REQUEST_KINDS,
        target=["review_id"],
        successes=SUCCESS_OUTCOMES,
    )
    is_review = col("kind") == "review"
    reviews = shop.feedback.filter(is_review)
    requests = journal.timely()
    evaluated = process_review_edits(requests, reviews, shop.users)

    by_review = evaluated.withColumnRenamed("review_id", "id")
    edits, deletions = (
        by_review.filter(col("outcome") == outcome) for outcome in SUCCESS_OUTCOMES
    )
    remaining_reviews = anti_join(reviews, deletions, "id")
    updated_reviews = patch_rows(
        remaining_reviews, edits, "id", ["rating", "review_text"]
    )
    product_names = select_main_products(
        shop.products, col("name").alias("product_name")
    )
    outcomes = evaluated.join(product_names, "product_id", "left").select(
        *evaluated.columns[:4], "product_name", *evaluated.columns[4:]
    )
    feedback = shop.feedback.filter(~is_review).unionByName(updated_reviews)
    return journal.publish(
        output_dir, outcomes, SUCCESS_OUTCOMES, {"product_feedback": feedback}
    )
