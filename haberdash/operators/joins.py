"""Join and union helpers shared across jobs."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, lit

JoinKey = str | Sequence[str]


def key_columns(key: JoinKey) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: JoinKey, how: str = "left"
) -> DataFrame:
    """Join `df`, whose keys may be skewed, to a lookup table with few rows per key.

    Adaptive query execution broadcasts `lookup_df` if it is small at runtime, and otherwise splits
    skewed partitions across tasks. Skew handling requires both sides to come directly from a
    shuffle, which is not the case for a table just aggregated on the join key. Wrapping the key in
    `greatest(key, key)` preserves its value and forces a separate shuffle for that side.
    """
    keys = key_columns(on)
    return df.join(
        lookup_df.withColumns({key: greatest(key, key) for key in keys}), keys, how
    )


def semi_join(df: DataFrame, other_df: DataFrame, on: JoinKey) -> DataFrame:
    """Return the rows whose key exists in `other_df`. Either side may have duplicate keys."""
    return lookup_join(df, other_df.select(key_columns(on)).distinct(), on, "left_semi")


def anti_join(df: DataFrame, other_df: DataFrame, on: JoinKey) -> DataFrame:
    """Return the rows whose key does not exist in `other_df`, preserving column order."""
    unmatched_df = lookup_join(
        df, other_df.select(key_columns(on)).distinct(), on, "left_anti"
    )
    return unmatched_df.select(df.columns)


def flag_matching(
    df: DataFrame, other_df: DataFrame, on: JoinKey, flag_col: str
) -> DataFrame:
    """Add a boolean column `flag_col` indicating whether the row's key exists in `other_df`."""
    keys_df = (
        other_df.select(key_columns(on)).distinct().withColumn(flag_col, lit(True))
    )
    return lookup_join(df, keys_df, on).fillna(False, flag_col)


def with_first_seq(
    requests: DataFrame,
    is_eligible: Column,
    key: JoinKey,
    output_col: str = "first_seq",
) -> DataFrame:
    """Add the minimum `seq` of the eligible requests with the same key, or null if none exist."""
    first_seqs = (
        requests.filter(is_eligible)
        .groupBy(key_columns(key))
        .agg(F.min("seq").alias(output_col))
    )
    return lookup_join(requests, first_seqs, key)


def have_same_rows(df: DataFrame, other_df: DataFrame) -> bool:
    """Return whether two DataFrames have the same rows. Neither may contain duplicates."""
    return (
        df.unionByName(other_df)
        .groupBy(df.columns)
        .count()
        .filter("count = 1")
        .isEmpty()
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(
    dfs_by_label: Mapping[object, DataFrame], label_col: str
) -> DataFrame:
    """Union DataFrames, prepending each one's mapping key as the column `label_col`."""
    return union_all(
        df.select(lit(label).alias(label_col), "*")
        for label, df in dfs_by_label.items()
    )
