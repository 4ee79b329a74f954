"""Diff two nearly identical tables using range checksums, without shuffling either table.

Keys are bucketed into a Merkle-style tree of aligned ranges. A range's digest is its key count
and the sum of its key hashes. Each pass scans the keys and uses map-side aggregation to compute
digests for the children of mismatched ranges. The data left to join is proportional to the number
of differences.

Integer keys are bucketed by value, so later passes can skip older files when only recent IDs
differ. Other keys are bucketed by hash.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    shiftright,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from haberdash.functions.values import constant_array
from haberdash.operators.joins import union_with_label

# Each pass has at most 2 ** RANGE_BITS ranges, which bounds the data collected and broadcast.
RANGE_BITS = 16
# Each pass splits a range into at most 2 ** FAN_OUT_BITS child ranges.
FAN_OUT_BITS = 12
# Ranges averaging at most this many keys are joined instead of being split further.
LEAF_KEYS = 16


@dataclass(frozen=True)
class TableDiff:
    """Source and target rows in the mismatched ranges, plus each table's total row count."""

    source: DataFrame
    target: DataFrame
    source_count: int
    target_count: int


def prune_matching_ranges(source: DataFrame, target: DataFrame, key: str) -> TableDiff:
    """Drop the ranges in which both tables have the same keys with the same counts.

    Null keys never match, so their range is always retained. If differences are widespread, the
    search stops early and most rows are retained.
    """
    key_types = (df.schema[key].dataType for df in (source, target))
    is_integral = all(isinstance(key_type, IntegralType) for key_type in key_types)
    key_value = col(key).cast("bigint") if is_integral else col(key)
    range_key = coalesce(key_value, lit(0)) if is_integral else xxhash64(key_value)
    digest_cols = [
        range_key.alias("place"),
        xxhash64(key_value).cast("decimal(20,0)").alias("hash"),
        key,
    ]
    keys_df = union_with_label(
        {1: source.select(digest_cols), -1: target.select(digest_cols)}, "sign"
    )
    has_null = count(key) < count("*")
    is_mismatch = (
        (F.sum("sign") != 0) | (F.sum(col("sign") * col("hash")) != 0) | has_null
    )

    count_aggs = (count_if(col("sign") == sign) for sign in (1, -1))
    root_stats_df = keys_df.agg(
        F.min("place"), F.max("place"), is_mismatch, *count_aggs
    )
    min_key, max_key, tables_differ, *row_counts = root_stats_df.first()
    if not tables_differ:
        return TableDiff(source.limit(0), target.limit(0), *row_counts)

    shift = min((max_key - min_key).bit_length(), 63)
    range_ids, candidate_count = sorted({min_key >> shift, max_key >> shift}), sum(
        row_counts
    )

    def filter_to_ranges(df: DataFrame, range_col: Column) -> DataFrame:
        if is_integral:
            bounds = range_ids[0] << shift, ((range_ids[-1] + 1) << shift) - 1
            df = df.filter(col(key).between(*bounds) | col(key).isNull())
        ranges_df = df.sparkSession.range(1).select(
            explode(constant_array(range_ids, "bigint"))
        )
        return df.join(
            broadcast(ranges_df),
            shiftright(range_col, shift) == ranges_df["col"],
            "left_semi",
        )

    while candidate_count > LEAF_KEYS * len(range_ids):
        split_bits = min(
            shift, FAN_OUT_BITS, RANGE_BITS - (len(range_ids) - 1).bit_length()
        )
        if split_bits < 1:
            break
        child_ranges = filter_to_ranges(keys_df, col("place")).groupBy(
            shiftright("place", shift - split_bits)
        )
        mismatches = (
            child_ranges.agg(count("*"), is_mismatch.alias("differs"))
            .filter("differs")
            .collect()
        )
        range_ids, candidate_count = sorted(row[0] for row in mismatches), sum(
            row[1] for row in mismatches
        )
        shift -= split_bits
    return TableDiff(
        filter_to_ranges(source, range_key),
        filter_to_ranges(target, range_key),
        *row_counts
    )
