"""Customer reviews and favorites."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from haberdash.catalog.tables import select_with_product_key, select_main_products
from haberdash.functions.products import in_table
from haberdash.functions.values import first_match, is_empty, is_true, null_unless
from haberdash.operators.changes import (
    conform_to_schema,
    flag_duplicates,
    assign_surrogate_ids,
)
from haberdash.operators.joins import flag_matching, union_all
from haberdash.operators.paging import order_by_newest
from haberdash.operators.requests import flag_known_callers
from haberdash.operators.running import (
    last_before,
    with_row_numbers,
    with_running_aggregates,
)
from haberdash.sources.journal import Journal
from haberdash.sources.shop import Shop
from haberdash.sources.storage import materialize
from haberdash.vocabulary import CORNER, MAIN, PRODUCT_KEY

FAVORITE_KEY = ["user_id", *PRODUCT_KEY]
LOWEST_RATING, HIGHEST_RATING = 1, 5


def get_reviews(feedback: DataFrame) -> DataFrame:
    return feedback.filter(col("kind") == "review")


def get_favorites(feedback: DataFrame) -> DataFrame:
    """Return favorites that have a user and a product (corner if flagged as such, otherwise main)."""
    is_corner = col("is_corner_product")
    product_id = when(is_corner, col("corner_product_id")).otherwise(col("product_id"))
    return (
        feedback.filter(col("kind") == "favorite")
        .select(
            col("id").alias("favorite_id"),
            "user_id",
            when(is_corner, CORNER).otherwise(MAIN).alias("source_table"),
            product_id.alias("product_id"),
            col("created_at").alias("favorited_at"),
        )
        .dropna(subset=FAVORITE_KEY)
    )


def validate_review_requests(
    requests: DataFrame, users: DataFrame, products: DataFrame, feedback: DataFrame
) -> DataFrame:
    """Add an outcome to 'review' requests, allowing one review per user and existing main product."""
    submissions = requests.select(
        "seq",
        "kind",
        "user_id",
        "product_id",
        "args.rating",
        col("args.note").alias("review_text"),
        col("received_at").alias("created_at"),
    )
    product_names = select_main_products(products, col("name").alias("product_name"))
    has_valid_rating = is_true(col("rating").between(LOWEST_RATING, HIGHEST_RATING))
    rejection_reason = first_match(
        (~col("known_caller"), "no_user"),
        (
            col("product_id").isNull() | ~has_valid_rating | is_empty("review_text"),
            "invalid",
        ),
        (col("product_name").isNull(), "no_product"),
    )
    enriched = materialize(
        flag_known_callers(submissions, users).join(product_names, "product_id", "left")
    )
    dedup_key = ["user_id", "product_id"]
    outcome = coalesce(
        rejection_reason, when(col("duplicate"), "duplicate").otherwise("accepted")
    )
    flagged = flag_duplicates(
        enriched, get_reviews(feedback), dedup_key, rejection_reason.isNull()
    )
    return flagged.withColumn("outcome", outcome).drop("known_caller", "duplicate")


def validate_favorite_requests(
    requests: DataFrame, users: DataFrame, products: DataFrame, favorites: DataFrame
) -> DataFrame:
    """Validate 'favorite' and 'unfavorite' requests, setting `outcome` for order-independent errors.

    The `stored` column indicates whether the (user, product) pair already exists in `favorites`.
    """
    prepared = flag_known_callers(
        requests.select("seq", "kind", "received_at", *FAVORITE_KEY), users
    )
    rejection_reason = first_match(
        (~col("known_caller"), "no_user"),
        (col("product_id").isNull() | ~is_true(in_table(MAIN, CORNER)), "invalid"),
        ((col("kind") == "favorite") & ~col("found"), "no_product"),
    )
    flagged = flag_matching(
        prepared, select_with_product_key(products), PRODUCT_KEY, "found"
    )
    return (
        flag_matching(flagged, favorites, FAVORITE_KEY, "stored")
        .withColumns({"outcome": rejection_reason, "is_last_change": lit(False)})
        .drop("known_caller", "found")
    )


def step_through_favorite(requests: list[dict]) -> list[dict]:
    """Set outcomes for one (user, product) pair's valid requests and flag the last state change."""
    is_favorited = last_change = None
    for request in requests:
        is_favorited = request["stored"] if is_favorited is None else is_favorited
        is_add = request["kind"] == "favorite"
        if is_add == is_favorited:
            request["outcome"] = "duplicate" if is_add else "not_found"
        else:
            request["outcome"], is_favorited, last_change = (
                "added" if is_add else "removed",
                is_add,
                request,
            )
    return [
        request | {"is_last_change": request is last_change} for request in requests
    ]


def judge_favorites(requests: DataFrame) -> DataFrame:
    """Compute the same result as `step_through_favorite` for a whole DataFrame.

    A valid request determines whether the product is favorited, regardless of earlier state. Each
    outcome therefore depends only on the previous request for the same (user, product) pair.
    """
    is_add = col("kind") == "favorite"
    was_favorited = coalesce("last_added", "stored")
    with_previous = with_running_aggregates(
        requests, ["seq"], FAVORITE_KEY, last_added=last_before(is_add)
    )
    outcome = first_match(
        (is_add & was_favorited, "duplicate"),
        (is_add, "added"),
        (was_favorited, "removed"),
        otherwise="not_found",
    )
    last_changes = (
        with_previous.filter(is_add != was_favorited)
        .groupBy(FAVORITE_KEY)
        .agg(F.max("seq").alias("seq"))
    )
    evaluated = with_previous.withColumn("outcome", outcome).drop(
        "is_last_change", "last_added"
    )
    return flag_matching(evaluated, last_changes, "seq", "is_last_change")


def get_current_favorites(
    favorites: DataFrame, evaluated_requests: DataFrame
) -> DataFrame:
    """Apply the evaluated requests and return one row per favorite, with the time it was added."""
    changes = evaluated_requests.filter(col("outcome").isin("added", "removed"))
    history = union_all(
        [favorites, changes.withColumnRenamed("received_at", "favorited_at")]
    )
    # Existing rows have a null seq, so any request takes precedence over them.
    latest = F.max(struct("seq", "favorited_at", "outcome"))
    return (
        history.groupBy(FAVORITE_KEY)
        .agg(latest.alias("latest"))
        .filter(~col("latest.outcome").eqNullSafe("removed"))
        .select(*FAVORITE_KEY, "latest.favorited_at")
    )


def review_intake(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest complete reviews of existing products, at most one per user and product."""
    shop = Shop.open(spark, data_dir)
    journal = Journal(shop, "review_intake")
    feedback = shop.feedback
    evaluated = materialize(
        validate_review_requests(
            journal.pending("review"), shop.users, shop.products, feedback
        )
    )
    is_accepted = col("outcome") == "accepted"
    new_reviews = assign_surrogate_ids(
        evaluated.filter(is_accepted), get_reviews(feedback), ["seq"]
    )
    outcomes = evaluated.select(
        "seq",
        "user_id",
        "product_id",
        "outcome",
        *null_unless(is_accepted, "product_name")
    )
    appends = {"product_feedback": conform_to_schema(new_reviews, feedback.schema)}
    return journal.publish(output_dir, outcomes, ["accepted"], append=appends)


def user_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's reviews with the product name, numbered newest first."""
    shop = Shop.open(spark, data_dir)
    product_names = select_main_products(
        shop.products, col("name").alias("product_name")
    )
    output_columns = [
        "product_id",
        "product_name",
        "rating",
        "review_text",
        "created_at",
    ]
    reviews = (
        get_reviews(shop.feedback)
        .dropna(subset="user_id")
        .join(product_names, "product_id")
        .select(col("id").alias("review_id"), "user_id", *output_columns)
    )
    numbered = with_row_numbers(
        reviews, order_by_newest("created_at", "review_id"), ["user_id"]
    )
    return numbered.select("review_id", "user_id", "position", *output_columns)


def favorites_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's favorites from the main and corner stores, numbered newest first."""
    shop = Shop.open(spark, data_dir)
    favorites = get_favorites(shop.feedback.dropna(subset="is_corner_product"))
    enriched = favorites.join(
        select_with_product_key(shop.products, "name", "price"), PRODUCT_KEY
    )
    numbered = with_row_numbers(
        enriched, order_by_newest("favorited_at", "favorite_id"), ["user_id"]
    )
    return numbered.select(
        "favorite_id",
        "user_id",
        "position",
        *PRODUCT_KEY,
        "name",
        "price",
        "favorited_at"
    )
