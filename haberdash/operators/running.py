"""Skew-resistant row numbers and running aggregates.

A window function sends each group to a single task. Here the rows are first range-partitioned
evenly on the sort order, so a skewed group spans many partitions. Each partition is computed
independently, then merged with an offset from the preceding partitions. The offsets are computed
from a table with two rows per partition.

The sort key must be unique within a group. Results are materialized to a scratch table, so they
are cheap to reuse and stable across task retries.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    posexplode,
    spark_partition_id,
    struct,
    when,
)

from haberdash.functions.values import column, constant_array, or_zero
from haberdash.sources.storage import materialize

SortOrder = Sequence[Column | str]

# monotonically_increasing_id() stores the row index within its partition in the lower 33 bits.
_ROW_BITS = 33


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over the rows preceding the current row. `merge` combines two partial results."""

    value: Column
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]


def sum_before(value: Column | str) -> RunningAggregate:
    """Return an aggregate for the sum of the preceding rows, which is 0 for the first row."""
    return RunningAggregate(
        column(value), F.sum, lambda earlier, later: or_zero(earlier) + or_zero(later)
    )


def max_before(value: Column | str) -> RunningAggregate:
    """Return an aggregate for the maximum of the preceding rows, which is null for the first row."""
    return RunningAggregate(column(value), F.max, greatest)


def last_before(value: Column | str) -> RunningAggregate:
    """Return an aggregate for the last non-null value in the preceding rows."""
    return RunningAggregate(
        column(value),
        lambda values: last(values, ignorenulls=True),
        lambda earlier, later: coalesce(later, earlier),
    )


def with_running_aggregates(
    rows: DataFrame,
    order_by: SortOrder,
    partition_by: Sequence[str] = (),
    **aggregates: RunningAggregate
) -> DataFrame:
    """Add one column per keyword, aggregating the preceding rows in the same `partition_by` group."""
    window = _preceding_rows_window(["_slice", *partition_by], order_by)
    partial_df = materialize(
        rows.repartitionByRange(*partition_by, *order_by)
        .withColumn("_slice", spark_partition_id())
        .withColumns(
            {
                "_group": struct(*partition_by) if partition_by else lit(True),
                "_place": count("*").over(window),
                **{
                    name: agg.aggregate(agg.value).over(window)
                    for name, agg in aggregates.items()
                },
            }
        )
    )

    # Safe to broadcast: one row per partition, so at most spark.sql.shuffle.partitions rows.
    offsets_df = broadcast(
        materialize(_compute_partition_offsets(partial_df, aggregates))
    )
    merged_cols = {
        name: agg.merge(col("_carry")[name], col(name))
        for name, agg in aggregates.items()
    }
    return (
        partial_df.join(offsets_df, ["_slice", "_group"], "left")
        .withColumns(merged_cols)
        .drop("_slice", "_group", "_place", "_carry")
    )


def with_row_numbers(
    rows: DataFrame,
    order_by: SortOrder,
    partition_by: Sequence[str] = (),
    name: str = "position",
) -> DataFrame:
    """Add consecutive 1-based row numbers, either globally or per group."""
    if partition_by:
        counted_df = with_running_aggregates(
            rows, order_by, partition_by, **{name: sum_before(lit(1))}
        )
        return counted_df.withColumn(name, col(name) + 1)

    # Without groups, a row's index in its sorted partition is available without a second shuffle.
    sorted_df = materialize(
        rows.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {"_slice": spark_partition_id(), "_row": monotonically_increasing_id()}
        )
    )
    partition_sizes = dict(sorted_df.groupBy("_slice").count().collect())
    offsets = accumulate(
        (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
        initial=1,
    )
    offset = constant_array(offsets, "bigint")[col("_slice")]
    row_index = col("_row").bitwiseAND((1 << _ROW_BITS) - 1)
    return sorted_df.withColumn(name, offset + row_index).drop("_slice", "_row")


def _compute_partition_offsets(
    partial_df: DataFrame, aggregates: Mapping[str, RunningAggregate]
) -> DataFrame:
    """For each partition, aggregate its first group's rows from all preceding partitions."""
    total_cols = [
        agg.merge(col(name), agg.value).alias(name) for name, agg in aggregates.items()
    ]
    boundaries_df = partial_df.groupBy("_slice").agg(
        array(F.min("_group"), F.max("_group")).alias("groups"),
        max_by(struct(*total_cols), struct("_group", "_place")).alias("closing"),
    )
    is_partition_end = col("end") == 1
    window = _preceding_rows_window(["_group"], ["_slice", "end"])
    offset_cols = [
        agg.aggregate(when(is_partition_end, col("closing")[name]))
        .over(window)
        .alias(name)
        for name, agg in aggregates.items()
    ]
    return (
        boundaries_df.select(
            "_slice", "closing", posexplode("groups").alias("end", "_group")
        )
        .select("_slice", "_group", "end", struct(*offset_cols).alias("_carry"))
        .filter(~is_partition_end)
        .drop("end")
    )


def _preceding_rows_window(partition_by: Sequence[str], order_by: SortOrder):
    window = Window.partitionBy(*partition_by).orderBy(*order_by)
    return window.rowsBetween(Window.unboundedPreceding, -1)
