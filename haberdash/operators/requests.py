"""Transformations shared by jobs that process a table of API requests."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, forall, min_by, posexplode, size, struct, when

from haberdash.functions.values import is_true
from haberdash.operators.joins import flag_matching, lookup_join


def explode_entries(requests: DataFrame, *request_cols: Column | str) -> DataFrame:
    """Return one row per entry with seq, `request_cols`, a 0-based entry_no and the entry fields."""
    exploded = requests.select(
        "seq", *request_cols, posexplode("entries").alias("entry_no", "entry")
    )
    return exploded.select("*", "entry.*").drop("entry")


def has_positive_quantities() -> Column:
    """Return whether a request has entries and every entry has a quantity of at least 1."""
    all_positive = forall("entries", lambda entry: entry["quantity"] >= 1)
    return is_true((size("entries") > 0) & all_positive)


def first_entry_error() -> Column:
    """Aggregate a request's entries to the first non-null `problem` in entry order."""
    return min_by("problem", when(col("problem").isNotNull(), col("entry_no")))


def flag_known_callers(requests: DataFrame, users: DataFrame) -> DataFrame:
    """Add a `known_caller` flag indicating whether the request's user_id exists in `users`."""
    user_ids = users.select(col("id").alias("user_id"))
    return flag_matching(requests, user_ids, "user_id", "known_caller")


def lookup_with_access(
    requests: DataFrame,
    lookup_df: DataFrame,
    users: DataFrame,
    on: str,
    struct_col: str,
    lookup_key: str = "id",
) -> DataFrame:
    """Join each request's `on` column to the unique `lookup_key` and add authorization flags.

    Adds the matching row as the struct `struct_col` (null if there is no match), `by_admin`, and
    `authorized`, which is true if the caller is an admin or matches the row's user_id.
    """
    admins = users.filter("is_admin").select(col("id").alias("user_id"))
    targets = lookup_df.select(col(lookup_key).alias(on), struct("*").alias(struct_col))
    joined = lookup_join(
        flag_matching(requests, admins, "user_id", "by_admin"), targets, on
    )
    is_owner = is_true(col("user_id") == col(struct_col)["user_id"])
    return joined.withColumn("authorized", col("by_admin") | is_owner)
