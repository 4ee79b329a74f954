"""Split documents into shards of equal byte size using histogram sort.

Documents are ordered by a hash of their text, then a hash of their id, which randomises the corpus
order and makes identical texts adjacent. Each pass counts the exact bytes between candidate
boundaries in that order, across all partitions, and refines the histogram only where no boundary is
close enough to its target. These passes read only keys and sizes; the documents are shuffled once.

Each shard is split into enough ranges to use every shuffle partition. The histogram also counts
rows, so each range's first slot is known and no shard has to be processed by a single task.
"""

import math
from bisect import bisect_right
from collections.abc import Sequence
from itertools import accumulate
from os.path import commonprefix
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    floor,
    get,
    left,
    lit,
    octet_length,
    row_number,
    struct,
    xxhash64,
)

from haberdash.functions.values import constant_array
from haberdash.llm.corpus import (
    to_hex64,
    floor_index,
    null_to_empty,
    get_shuffle_partitions,
)
from haberdash.sources.storage import materialize, scratch_scope

_HASH_DIGITS = 16
_PROBES_PER_PASS = 4096

# Boundaries within a shard only balance tasks, so they may be off by this fraction of a range.
_RANGE_TOLERANCE = 0.1


class Splitter(NamedTuple):
    """The lower bound key of a range, and the number of rows that sort before it."""

    key: str
    rows_below: int


class _HistogramBucket(NamedTuple):
    """The key bounds, byte size and row count of the rows between two adjacent probes."""

    low: str
    high: str
    size: int
    rows: int


def shard_documents(
    documents: DataFrame,
    num_shards: int,
    tolerance: float = 0.001,
    seed: int = 0,
    apart_by: Sequence[str] = (),
) -> DataFrame:
    """Add `size`, a zero-based `shard`, and `slot`, a contiguous zero-based index within the shard.

    Size is the text's UTF-8 byte length plus 1, so null and empty texts have size 1. Each shard
    boundary deviates from its ideal position by at most `tolerance` of a shard or half the largest
    document, whichever is greater. Identical texts share a shard unless that would violate this
    bound. Rows with the same id and text always share a shard, in adjacent slots. Shards may be
    empty if there are few documents. Existing `size`, `shard` and `slot` columns are replaced, and
    all others are preserved. Long texts are never split across shards, and empty input produces
    empty output.

    Identical texts that differ in the `apart_by` columns are treated as distinct.
    """
    if num_shards < 1:
        raise ValueError("shards must be at least 1")
    ranges_per_shard = math.ceil(get_shuffle_partitions(documents) / num_shards)
    num_ranges = num_shards * ranges_per_shard
    sort_key = concat(_hex_hash(seed, "text", *apart_by), _hex_hash(seed, "doc_id"))
    keyed_df = documents.drop("size", "shard", "slot").select(
        sort_key.alias("key"),
        (octet_length(null_to_empty("text")).cast("bigint") + 1).alias("size"),
        struct("*").alias("row"),
    )
    tolerances = [
        (
            _RANGE_TOLERANCE / num_ranges
            if range_id % ranges_per_shard
            else tolerance / num_shards
        )
        for range_id in range(num_ranges)
    ]
    with scratch_scope():
        splitters = find_splitters(materialize(keyed_df.drop("row")), tolerances)

    slot_offsets = [
        splitter.rows_below
        - splitters[range_id - range_id % ranges_per_shard].rows_below
        for range_id, splitter in enumerate(splitters)
    ]
    row_index = row_number().over(Window.partitionBy("range").orderBy("key")) - 1
    return (
        keyed_df.withColumn(
            "range", floor_index([splitter.key for splitter in splitters], col("key"))
        )
        .repartitionById(num_ranges, "range")
        .select(
            "row.*",
            "size",
            floor(col("range") / ranges_per_shard).cast("int").alias("shard"),
            (constant_array(slot_offsets, "bigint")[col("range")] + row_index).alias(
                "slot"
            ),
        )
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the result of `shard_documents` to a new directory as Parquet, partitioned by shard.

    Reading a shard's files in filename order returns its rows in slot order.
    """
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def find_splitters(keys_df: DataFrame, tolerances: Sequence[float]) -> list[Splitter]:
    """Find splitters that divide (key, size) rows into equal-size ranges, one per tolerance.

    Each tolerance is the allowed deviation of its range's start from the ideal position, as a
    fraction of the total bytes.
    """
    *global_stats, max_doc_size = keys_df.agg(
        *_bucket_aggregates(), F.max("size")
    ).first()
    buckets = [_HistogramBucket(*global_stats)]
    if not buckets[0].rows:
        return [Splitter("", 0)] * len(tolerances)
    total_bytes = buckets[0].size
    targets = [
        total_bytes * range_id / len(tolerances) for range_id in range(len(tolerances))
    ]

    while True:
        byte_offsets = list(accumulate((bucket.size for bucket in buckets), initial=0))
        edges, coarse_buckets = [], set()
        for target, tolerance in zip(targets, tolerances):
            idx = bisect_right(byte_offsets, target) - 1
            error, edge = min(
                (abs(byte_offsets[edge] - target), edge) for edge in (idx, idx + 1)
            )
            edges.append(edge)
            if error > tolerance * total_bytes and _can_refine(
                buckets[idx], error, max_doc_size
            ):
                coarse_buckets.add(buckets[idx])
        if not coarse_buckets:
            break
        buckets = sorted(
            {*buckets, *_refine_buckets(keys_df, sorted(coarse_buckets))}
            - coarse_buckets
        )

    row_offsets = list(accumulate((bucket.rows for bucket in buckets), initial=0))
    lower_bounds = [*(bucket.low for bucket in buckets), buckets[-1].high + "+"]
    return [Splitter(lower_bounds[edge], row_offsets[edge]) for edge in edges]


def _can_refine(bucket: _HistogramBucket, error: float, max_doc_size: int) -> bool:
    """Return whether a bucket may be split further.

    Duplicates of one text are split only if the error exceeds what a single document could cause.
    """
    if bucket.low[:_HASH_DIGITS] != bucket.high[:_HASH_DIGITS]:
        return True
    return bucket.low != bucket.high and error > max_doc_size / 2


def _refine_buckets(
    keys_df: DataFrame, buckets: Sequence[_HistogramBucket]
) -> list[_HistogramBucket]:
    """Split buckets at evenly spaced probes, using the hex digits after their common key prefix."""
    extra_digits = max(1, int(math.log2(_PROBES_PER_PASS / len(buckets))) // 4)
    prefix_lengths = [
        len(commonprefix([bucket.low, bucket.high])) + extra_digits
        for bucket in buckets
    ]
    key, bucket_idx = col("key"), col("at")
    refined_df = (
        keys_df.withColumn("at", floor_index([bucket.low for bucket in buckets], key))
        .filter(
            key
            <= get(
                constant_array((bucket.high for bucket in buckets), "string"),
                bucket_idx,
            )
        )
        .groupBy(
            left(key, get(constant_array(prefix_lengths, "int"), bucket_idx)).alias(
                "probe"
            )
        )
        .agg(*_bucket_aggregates())
    )
    return [_HistogramBucket(*row) for row in refined_df.drop("probe").collect()]


def _bucket_aggregates() -> list[Column]:
    return [F.min("key"), F.max("key"), F.sum("size"), count("*")]


def _hex_hash(seed: int, *col_names: str) -> Column:
    return to_hex64(xxhash64(lit(seed), *col_names))
