"""Point-in-range joins implemented as equi-joins, avoiding a cross join of points and ranges.

The integers are divided into aligned blocks of increasing size, such as 1, 16, 256 and so on. A
range is the disjoint union of a few blocks, and a point lies in exactly one block of each size.
Aggregating per block therefore answers range queries in time linear in the points and ranges.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    concat,
    explode,
    flatten,
    greatest,
    inline,
    length,
    lit,
    sequence,
    shiftleft,
    struct,
    transform,
    when,
)

from haberdash.functions.values import integer_divide
from haberdash.operators.joins import lookup_join


@dataclass(frozen=True)
class BlockHierarchy:
    """Blocks of 2^(bits * level) values. More bits mean fewer levels but more blocks per range."""

    bits: int

    def holding(self, point: Column, level: Column) -> Column:
        """Return the index of the block that contains `point` at the given level."""
        return call_function("shiftright", point, level * self.bits)

    def levels_up_to(self, width: Column) -> Column:
        """Return the levels whose block size is at most `width`, always including level 0."""
        max_level = integer_divide(_bit_length(greatest(width, lit(1))) - 1, self.bits)
        return sequence(lit(0), max_level.cast("int"))

    def covering(self, start: Column, end: Column) -> Column:
        """Decompose the non-negative range [start, end) into the fewest (level, block) pairs."""

        def full_block_bounds(level: Column) -> tuple[Column, Column]:
            return self.holding(start - 1, level) + 1, self.holding(end, level)

        def index_range(first: Column, stop: Column) -> Column:
            return when(first < stop, sequence(first, stop - 1)).otherwise(array())

        def blocks_at_level(level: Column) -> Column:
            first, stop = full_block_bounds(level)
            parent_first, parent_stop = full_block_bounds(level + 1)
            edge_blocks = concat(
                index_range(first, shiftleft(parent_first, self.bits)),
                index_range(shiftleft(parent_stop, self.bits), stop),
            )
            blocks = when(parent_first < parent_stop, edge_blocks).otherwise(
                index_range(first, stop)
            )
            return transform(
                blocks, lambda block: struct(level.alias("level"), block.alias("block"))
            )

        return flatten(transform(self.levels_up_to(end - start), blocks_at_level))


def min_over_covering_ranges(
    points: DataFrame,
    ranges: DataFrame,
    on: Sequence[str],
    point_col: str,
    value_col: str,
) -> DataFrame:
    """For each point, return the minimum `value_col` of the ranges with its key that contain it.

    `ranges` has exclusive bounds `after` and `until`, where null means unbounded. The result has
    the join key, `point_col` and `value_col`. Points outside every range are omitted.
    """
    hierarchy = BlockHierarchy(bits=2)
    origin = col("origin")
    last = col("last")
    spans = points.groupBy(*on).agg(
        F.min(point_col).alias("origin"), F.max(point_col).alias("last")
    )
    # Only the span of each key's points matters. Round it up to a power of two and clip ranges
    # to it, so a range that covers all the points needs only one or two blocks.
    width = call_function(
        "shiftleft", lit(1).cast("bigint"), _bit_length(last - origin)
    )
    clipped_ranges = lookup_join(ranges, spans, on, "inner").select(
        *on,
        value_col,
        greatest(col("after") + 1 - origin, lit(0)).alias("start"),
        when(col("until") <= last, col("until") - origin).otherwise(width).alias("end"),
    )
    block_key = [*on, "level", "block"]
    min_per_block = (
        clipped_ranges.select(
            *on, value_col, inline(hierarchy.covering(col("start"), col("end")))
        )
        .groupBy(block_key)
        .agg(F.min(value_col).alias(value_col))
    )
    point_blocks = (
        lookup_join(points.select(*on, point_col), spans, on, "inner")
        .withColumn("level", explode(hierarchy.levels_up_to(width)))
        .withColumn("block", hierarchy.holding(col(point_col) - origin, col("level")))
    )
    matched_points = lookup_join(point_blocks, min_per_block, block_key, "inner")
    return matched_points.groupBy(*on, point_col).agg(F.min(value_col).alias(value_col))


def _bit_length(number: Column) -> Column:
    return length(F.bin(number))
