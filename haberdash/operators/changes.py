"""Insert, update and expiry operations that take a DataFrame and return the modified version."""

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    count_if,
    lit,
    max_by,
    struct,
    when,
)
from pyspark.sql.types import StructType

from haberdash.functions.values import is_true, or_zero
from haberdash.operators.joins import (
    JoinKey,
    flag_matching,
    key_columns,
    lookup_join,
    union_all,
    with_first_seq,
)
from haberdash.operators.running import SortOrder, with_row_numbers


def conform_to_schema(df: DataFrame, schema: StructType | str) -> DataFrame:
    """Select and cast exactly the columns in `schema`, filling missing columns with null."""
    target_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    existing_cols = set(df.columns)
    return df.select(
        [
            (col(field.name) if field.name in existing_cols else lit(None))
            .cast(field.dataType)
            .alias(field.name)
            for field in target_schema
        ]
    )


def assign_surrogate_ids(
    df: DataFrame,
    existing_df: DataFrame,
    order_by: SortOrder,
    partition_by: Sequence[str] = (),
    name: str = "id",
) -> DataFrame:
    """Assign consecutive IDs starting after the max `id` in `existing_df`, or at 1 if it has none.

    With `partition_by`, each group has its own ID sequence. Few groups are expected, so all rows
    are numbered in a single sort and each group is then offset to continue its sequence.
    """
    numbered_df = with_row_numbers(df, [*partition_by, *order_by], name=name)
    if not partition_by:
        max_id = existing_df.agg(F.max("id")).first()[0] or 0
        return numbered_df.withColumn(name, col(name) + max_id)
    group_key = struct(*partition_by).alias("_group")
    id_dfs = [
        existing_df.select(group_key, "id"),
        numbered_df.select(group_key, col(name).alias("_number")),
    ]
    offset = or_zero(F.max("id")) + 1 - F.min("_number")
    offsets_df = union_all(id_dfs).groupBy("_group").agg(offset.alias("_shift"))
    return (
        lookup_join(numbered_df.select("*", group_key), offsets_df, "_group")
        .withColumn(name, col(name) + col("_shift"))
        .drop("_group", "_shift")
    )


def flag_duplicates(
    requests_df: DataFrame, existing_df: DataFrame, key: JoinKey, is_eligible: Column
) -> DataFrame:
    """Add a `duplicate` flag for keys in `existing_df` or in an eligible request with lower `seq`.

    A key containing a null is never a duplicate.
    """
    flagged_df = flag_matching(
        with_first_seq(requests_df, is_eligible, key), existing_df, key, "duplicate"
    )
    is_duplicate = col("duplicate") | is_true(col("first_seq") < col("seq"))
    return flagged_df.withColumn("duplicate", is_duplicate).drop("first_seq")


def insert_if_absent(
    target_df: DataFrame, source_df: DataFrame, key: JoinKey
) -> tuple[DataFrame, DataFrame]:
    """Insert the first source row by `seq` for each key not in `target_df`, assigning a new ID.

    Returns the updated table and the skipped duplicate rows.
    """
    flagged_df = flag_duplicates(source_df, target_df, key, lit(True))
    inserts_df = assign_surrogate_ids(
        flagged_df.filter(~col("duplicate")), target_df, ["seq"]
    )
    skipped_df = flagged_df.filter("duplicate").select(source_df.columns)
    return (
        target_df.unionByName(conform_to_schema(inserts_df, target_df.schema)),
        skipped_df,
    )


def update_where(
    df: DataFrame, condition: Column, assignments: Mapping[str, object]
) -> DataFrame:
    """Update rows matching `condition` with literals or expressions over the original row."""
    return df.withColumns(
        {
            name: when(condition, value).otherwise(col(name))
            for name, value in assignments.items()
        }
    )


def update_from(
    target_df: DataFrame,
    updates_df: DataFrame,
    key: JoinKey,
    assignments: Mapping[str, object] | None = None,
) -> DataFrame:
    """Update rows of `target_df` that match `updates_df`, which must have one row per key.

    By default, the non-key columns of `updates_df` overwrite target columns of the same name.
    Expressions in `assignments` can reference the original row, and the matching update row
    through the `change` struct.
    """
    key_cols = key_columns(key)
    if assignments is None:
        assignments = {
            name: col("change")[name]
            for name in updates_df.columns
            if name not in key_cols
        }
    joined_df = lookup_join(
        target_df, updates_df.select(*key_cols, struct("*").alias("change")), key_cols
    )
    return update_where(joined_df, col("change").isNotNull(), assignments).select(
        target_df.columns
    )


def patch_rows(
    target_df: DataFrame,
    patches_df: DataFrame,
    key: JoinKey,
    fields: Sequence[str],
    mode: Literal["coalesce", "assign", "toggle"] = "coalesce",
) -> DataFrame:
    """Apply partial updates in `seq` order. Multiple patches may target the same row.

    * coalesce: a null in a patch keeps the existing value.
    * assign: a patch sets the fields in its `assigned` list, even to null.
    * toggle: a true value in a patch inverts that boolean field.

    If the target has an `updated_at` column, it is set to the latest patch's `received_at`.
    """

    def latest_update(name: str, sets_field: Column) -> Column:
        return max_by(struct(name), when(sets_field, col("seq"))).alias(name)

    def patched_value(name: str) -> Column:
        update = col("change")[name]
        return when(update.isNotNull(), update[name]).otherwise(col(name))

    if mode == "coalesce":
        aggs = [latest_update(name, col(name).isNotNull()) for name in fields]
        assignments = {name: patched_value(name) for name in fields}
    elif mode == "assign":
        aggs = [
            latest_update(name, array_contains("assigned", name)) for name in fields
        ]
        assignments = {name: patched_value(name) for name in fields}
    elif mode == "toggle":
        aggs = [(count_if(name) % 2 == 1).alias(name) for name in fields]
        assignments = {name: col(name) != col("change")[name] for name in fields}
    else:
        raise ValueError(f"unknown patch mode: {mode}")

    if "updated_at" in target_df.columns:
        aggs.append(max_by("received_at", "seq").alias("updated_at"))
        assignments["updated_at"] = col("change.updated_at")
    return update_from(
        target_df, patches_df.groupBy(key_columns(key)).agg(*aggs), key, assignments
    )


def expire_rows(
    df: DataFrame, timestamp: Column, ttl: timedelta, as_of: datetime
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into retained rows and expired rows, which are strictly older than `ttl`.

    Rows with a null timestamp never expire.
    """
    is_expired = timestamp < lit(as_of - ttl)
    return df.filter(~is_true(is_expired)), df.filter(is_expired)
