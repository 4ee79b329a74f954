"""Key-based pruning of large tables to the rows that a micro-batch touches.

Streams write Parquet with a Bloom filter on every lookup column. For a small batch, the keys are
pushed down to the scan, which skips row groups that contain none of them. A large batch would hit
most row groups anyway, so its keys are applied with a semi join. Both return the same rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from haberdash.operators.joins import lookup_join
from haberdash.sources.shop import Output
from haberdash.sources.storage import materialize

# Maximum number of keys to collect to the driver for predicate pushdown.
PUSHED_KEYS = 1_000

LOOKUP_COLUMNS = (
    "key",
    "event_id",
    "order_number",
    "order_id",
    "user_id",
    "product_id",
)

# Bloom filters are sized per row group, and stay selective when probed with `PUSHED_KEYS` keys.
_PARQUET_FILE_OPTIONS = {
    "parquet.block.row.count.limit": "500000",
    "parquet.bloom.filter.adaptive.enabled": "true",
    "parquet.bloom.filter.max.bytes": str(2 << 20),
}
_COLUMN_BLOOM_FILTER_OPTIONS = {
    "enabled": "true",
    "fpp": "0.00001",
    "candidates.number": "10",
}


@dataclass(frozen=True)
class KeyScope:
    """A table of distinct, non-null keys."""

    keys: DataFrame

    @classmethod
    def of(cls, rows: DataFrame, key: Sequence[str]) -> KeyScope:
        return cls(materialize(rows.select(*key).dropna().distinct()))

    def named(self, *names: str) -> KeyScope:
        """Return the same keys with their columns renamed to match another table."""
        return KeyScope(self.keys.toDF(*names))

    @cached_property
    def condition(self) -> Column | None:
        """A pushdown predicate with one IN list per key column, or None if there are too many keys."""
        collected_keys = self.keys.limit(PUSHED_KEYS + 1).toArrow()
        if len(collected_keys) > PUSHED_KEYS:
            return None
        predicates = (
            col(name).isin(collected_keys[name].unique().to_pylist())
            for name in self.keys.columns
        )
        return reduce(and_, predicates)


def filter_to_scope(rows: DataFrame, scope: KeyScope | None) -> DataFrame:
    """Return the rows whose key is in `scope`, or all rows if `scope` is None."""
    if scope is None:
        return rows
    key = scope.keys.columns
    if scope.condition is not None:
        rows = rows.filter(scope.condition)
        if len(key) == 1:
            return rows
    return lookup_join(rows, scope.keys, key, "left_semi").select(rows.columns)


def with_bloom_filters(rows: DataFrame) -> Output:
    """Enable Parquet Bloom filters on `LOOKUP_COLUMNS` so `filter_to_scope` can skip row groups."""
    options = {
        f"parquet.bloom.filter.{option}#{name}": value
        for name in LOOKUP_COLUMNS
        if name in rows.columns
        for option, value in _COLUMN_BLOOM_FILTER_OPTIONS.items()
    }
    return Output(rows, options=_PARQUET_FILE_OPTIONS | options)
