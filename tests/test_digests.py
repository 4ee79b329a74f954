"""Tests that table reconciliation using a tree of range digests matches a full anti-join."""

import pytest
from pyspark.sql.functions import col

from haberdash.catalog.migration import reconcile
from haberdash.operators import digests
from haberdash.operators.digests import prune_matching_ranges
from tests.support.tables import values

KEY_EXPRESSIONS = {
    "dense": "id - 1000",
    "sparse": "xxhash64(id)",
    "narrow": "int(id)",
    "text": "concat('key ', id)",
}


@pytest.mark.parametrize("kind", KEY_EXPRESSIONS)
def test_only_mismatched_key_ranges_are_joined(spark, kind):
    def make_keys(excluded_ids: str):
        return (
            spark.range(300_000)
            .filter(f"id NOT IN {excluded_ids}")
            .selectExpr(f"{KEY_EXPRESSIONS[kind]} AS id")
        )

    source = make_keys("(7, 150001)")
    target = make_keys("(0, 8, 150000, 299999)")
    pruned = prune_matching_ranges(source, target, "id")
    assert (pruned.source_count, pruned.target_count) == (299_998, 299_996)
    assert pruned.source.count() + pruned.target.count() <= 6 * digests.LEAF_KEYS
    expected = values(source.join(target, "id", "left_anti"), "id")
    assert (
        len(expected) == 4
        and values(reconcile(source, target), "missing_id") == expected
    )


def test_widespread_differences_fall_back_to_joining_all_keys(spark, monkeypatch):
    monkeypatch.setattr(digests, "RANGE_BITS", 4)
    source = spark.range(5_000)
    result = reconcile(source, source.filter("id % 3 > 0"))
    assert values(result, "missing_id") == list(range(0, 5_000, 3))


def test_equal_tables_are_fully_pruned(spark):
    source = spark.range(5_000)
    pruned = prune_matching_ranges(source, source.select(col("id").cast("int")), "id")
    assert pruned.source.isEmpty() and pruned.target.isEmpty()
    assert reconcile(source, source).collect() == [(None, 5_000, 5_000, 0)]


@pytest.mark.parametrize(
    "source, target, missing",
    [
        ([1, 1], [2, 2], [1, 1]),
        ([None, 5], [None, 5], [None]),
        ([-(2**63), 2**63 - 1], [], [-(2**63), 2**63 - 1]),
    ],
)
def test_reconcile_handles_duplicate_null_and_boundary_keys(
    spark, source, target, missing
):
    inputs = (
        [(key,) for key in [*keys, *range(100, 200)]] for keys in (source, target)
    )
    result = reconcile(*(spark.createDataFrame(rows, "id bigint") for rows in inputs))
    assert values(result, "missing_id", "missing_count") == [
        (key, len(missing)) for key in missing
    ]
