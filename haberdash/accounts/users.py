"""Customer account signup and closure."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    get,
    lit,
    posexplode,
    struct,
    when,
)

from haberdash.functions.values import first_match, is_empty, is_true, zero_unless
from haberdash.operators.changes import conform_to_schema, assign_surrogate_ids
from haberdash.operators.contention import assign_first_owners
from haberdash.operators.joins import (
    anti_join,
    flag_matching,
    lookup_join,
    with_first_seq,
)
from haberdash.sources.journal import Journal
from haberdash.sources.shop import Shop
from haberdash.sources.storage import materialize
from haberdash.vocabulary import DEFAULT_NOTIFICATIONS

EMAIL_PATTERN = r"\A[^@ ]+@[^@ ]+\z"
# Fields that must be unique across accounts, in priority order for reporting conflicts.
UNIQUE_FIELDS = ("email", "username")
TERMINAL_STATUSES = ("delivered", "cancelled")


def default_notifications() -> Column:
    return struct(
        *(lit(value).alias(name) for name, value in DEFAULT_NOTIFICATIONS.items())
    )


def process_signups(
    requests: DataFrame, users: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Evaluate 'signup' requests in `seq` order and return their outcomes and the new accounts.

    A rejected request reserves neither its email nor its username, so one rejection can free a
    value for a later request, whose success can in turn cause a third to be rejected.
    """
    claim_key = ["field", "value"]
    exploded_fields = posexplode(array(*UNIQUE_FIELDS)).alias(*claim_key)
    signups = requests.select("seq", "received_at", "args.email", "args.username")
    valid_signups = signups.filter(
        ~is_empty("username") & col("email").rlike(EMAIL_PATTERN)
    )
    claims = materialize(
        flag_matching(
            valid_signups.select("seq", exploded_fields),
            users.select(exploded_fields),
            claim_key,
            "stored",
        )
    )
    owners = assign_first_owners(
        claims.join(claims.filter("stored"), "seq", "left_anti"), claim_key
    )

    is_taken = col("stored") | (col("owner_seq") < col("seq"))
    conflict_outcomes = lit([f"{name}_taken" for name in UNIQUE_FIELDS])
    first_conflict = get(conflict_outcomes, F.min(when(is_taken, col("field"))))
    claim_outcomes = lookup_join(claims, owners, claim_key).groupBy("seq")
    claim_outcomes = claim_outcomes.agg(
        coalesce(first_conflict, lit("created")).alias("outcome")
    )
    evaluated = materialize(
        signups.join(claim_outcomes, "seq", "left").fillna("invalid", "outcome")
    )

    created = assign_surrogate_ids(
        evaluated.filter(col("outcome") == "created"), users, ["seq"]
    )
    new_accounts = created.withColumns(
        {
            "is_admin": lit(False),
            "notification_settings": default_notifications(),
            "created_at": col("received_at"),
        }
    )
    new_ids = created.select("seq", col("id").alias("new_id"))
    outcomes = evaluated.select("seq", "outcome").join(new_ids, "seq", "left")
    return outcomes, conform_to_schema(new_accounts, users.schema)


def close_accounts(
    requests: DataFrame, users: DataFrame, orders: DataFrame, feedback: DataFrame
) -> DataFrame:
    """Return each 'close_account' request's outcome, with counts of deleted and retained records."""
    order_counts = orders.groupBy("user_id").agg(
        count("*").alias("orders_kept"),
        bool_or(~col("status").isin(*TERMINAL_STATUSES)).alias("busy"),
    )
    feedback_counts = feedback.groupBy("user_id").agg(
        count_if(col("kind") == "review").alias("reviews_deleted"),
        count_if(col("kind") == "favorite").alias("favorites_deleted"),
    )
    accounts = (
        users.select(col("id").alias("user_id"))
        .join(order_counts, "user_id", "left")
        .join(feedback_counts, "user_id", "left")
        .withColumn("busy", is_true("busy"))
    )
    outcome = first_match(
        (col("busy"), "open_orders"),
        (~col("busy") & (col("seq") == col("first_seq")), "closed"),
        otherwise="not_found",
    )
    prepared = with_first_seq(requests.select("seq", "user_id"), lit(True), "user_id")
    return lookup_join(prepared, accounts, "user_id").select(
        "seq",
        "user_id",
        outcome.alias("outcome"),
        *zero_unless(
            outcome == "closed", "reviews_deleted", "favorites_deleted", "orders_kept"
        ),
    )


def user_signup_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert new accounts whose email and username are both available, assigning sequential IDs."""
    shop = Shop.open(spark, data_dir)
    journal = Journal(shop, "user_signups")
    outcomes, new_accounts = process_signups(journal.pending("signup"), shop.users)
    return journal.publish(
        output_dir, outcomes, ["created"], append={"shop_users": new_accounts}
    )


def account_closure(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Delete the accounts and feedback of users who request closure and have no open orders."""
    shop = Shop.open(spark, data_dir)
    journal = Journal(shop, "account_closure")
    outcomes = materialize(
        close_accounts(
            journal.pending("close_account"), shop.users, shop.orders, shop.feedback
        )
    )
    closed_user_ids = outcomes.filter(col("outcome") == "closed").select("user_id")
    tables = {
        "shop_users": anti_join(shop.users, closed_user_ids.toDF("id"), "id"),
        "product_feedback": anti_join(shop.feedback, closed_user_ids, "user_id"),
    }
    return journal.publish(output_dir, outcomes, ["closed"], tables)
