"""Test that micro-batches read and write only the affected rows, regardless of table size."""

from datetime import UTC, datetime

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, sha2

from haberdash import Shop
from haberdash.streaming import scopes, upserts
from haberdash.streaming.scopes import KeyScope, filter_to_scope, with_bloom_filters
from haberdash.streaming.upserts import Upsert, read_current_rows, publish_upserts
from tests.support.tables import values


def count_scanned_rows(df: DataFrame) -> int:
    """Return the number of rows read by the single scan in `df`. Call after collecting `df`."""
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def test_small_scope_skips_row_groups_without_matching_keys(spark, tmp_path):
    # Hashed IDs prevent min/max pruning, and their cardinality rules out dictionary encoding.
    event_id = sha2(col("id").cast("string"), 256).alias("event_id")
    events = spark.range(0, 320_000, numPartitions=8).select("id", event_id)
    history = Shop.open(spark, str(tmp_path)).save(
        str(tmp_path), "log", with_bloom_filters(events)
    )
    matched = filter_to_scope(
        history, KeyScope.of(events.filter("id < 200"), ["event_id"])
    )
    assert values(matched, "id") == list(range(200))
    assert count_scanned_rows(matched) <= 40_000


@pytest.mark.parametrize("pushed_keys", [0, 2, 3])
def test_key_pushdown_and_join_return_same_rows(spark, monkeypatch, pushed_keys):
    monkeypatch.setattr(scopes, "PUSHED_KEYS", pushed_keys)
    schema = "user_id bigint, store string"
    pairs = [
        (1, "a"),
        (1, "a"),
        (1, "o'é"),
        (2, "a"),
        (2, "o'é"),
        (None, "a"),
        (3, None),
    ]
    df = spark.createDataFrame(pairs, schema)
    keys_df = spark.createDataFrame(
        [(1, "a"), (2, "o'é"), (None, "a"), (3, None)], schema
    )
    matched = filter_to_scope(df, KeyScope.of(keys_df, keys_df.columns))
    assert values(matched, "user_id", "store") == [(1, "a"), (1, "a"), (2, "o'é")]
    assert values(
        filter_to_scope(df, KeyScope.of(keys_df, ["user_id"])), "user_id"
    ) == [1, 1, 1, 2, 2, 3]
    assert filter_to_scope(df, KeyScope.of(keys_df.limit(0), ["store"])).isEmpty()


def test_repeated_dst_hour_produces_distinct_keys(spark, settings):
    settings({"spark.sql.session.timeZone": "Europe/Paris"})
    rows = [(hour, datetime(2025, 10, 26, hour, tzinfo=UTC)) for hour in (0, 1)]
    hours = spark.createDataFrame(rows, "hour int, hour_start timestamp")
    for hour in (0, 1):
        scope = KeyScope.of(hours.filter(col("hour") == hour), ["hour_start"])
        assert values(filter_to_scope(hours, scope), "hour") == [hour]


def test_compaction_skips_older_directories_and_retains_tombstones(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(upserts, "COMPACT_AFTER", 2)
    state = Shop.open(spark, str(tmp_path))
    paths_by_batch = []
    expected = {}
    for batch in range(8):
        expected[batch % 3] = batch
        df = spark.range(1).select(
            lit(batch % 3).alias("seq"), lit(batch).alias("batch")
        )
        upsert = Upsert(df, ["seq"], df.select("seq") if batch else None)
        state = publish_upserts(state, {"latest": upsert}, {})
        assert (
            dict(values(read_current_rows(state, "latest"), "seq", "batch")) == expected
        )
        paths_by_batch.append(state.paths("latest"))
    assert [len(paths) for paths in paths_by_batch] == [1, 1, 2, 1, 2, 2, 3, 1]
    assert paths_by_batch[3][0] == paths_by_batch[6][0]
    assert values(state.table("latest"), "batch") == [5, 6, 7]
    tombstones = values(state.table("latest_withdrawn"), "withdrawn_in", "seq")
    assert tombstones == [(batch + 1, batch % 3) for batch in range(1, 8)]
