"""Tests for physical plan properties that determine whether jobs scale to large tables."""

import re
from datetime import date

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit, when, xxhash64

from haberdash import Shop
from haberdash.jobs import all_jobs
from haberdash.operators.joins import with_first_seq
from haberdash.operators.running import with_row_numbers
from haberdash.payments.events import get_order_events, parse_deliveries
from haberdash.reports import snapshots
from haberdash.reports.order_days import summarize_days


@pytest.fixture
def hot_requests(spark) -> DataFrame:
    """Return a skewed DataFrame in which a third of the rows have key -1."""
    seq = col("id")
    return spark.range(0, 60_000, numPartitions=8).select(
        xxhash64(seq).alias("seq"), when(seq % 3 == 0, -1).otherwise(seq).alias("key")
    )


@pytest.mark.parametrize(
    "job",
    [
        "admin_dashboard",
        "order_search",
        "store_migration_check",
        "store_stats",
        "variant_stats",
    ],
)
def test_totals_avoid_cross_joins_and_python_udfs(spark, messy, plan_of, job):
    plan = plan_of(all_jobs()[job](spark, messy))
    assert not any(node in plan for node in ("Cartesian", "NestedLoop", "EvalPython"))


def test_report_uses_column_pruning_and_predicate_pushdown(spark, messy, plan_of):
    plan = plan_of(all_jobs()["monthly_sales"](spark, messy))
    assert "GreaterThanOrEqual(created_at" in plan
    assert (
        "struct<user_id:bigint,total_amount:decimal(10,2),created_at:timestamp>" in plan
    )


def test_order_search_early_page_uses_single_pass_over_filtered_tables(
    spark, messy, plan_of
):
    pages = all_jobs()["order_search"](
        spark, messy, searches=[("ord", 100, "status", "ASC")]
    )
    plan = plan_of(pages)
    assert re.search(r"Filter \(lane_place#\d+ <= 1000", plan) and "slice" not in plan
    # Orders are scanned three times: to match order fields, match buyer emails and fetch the page.
    assert (
        len(re.findall("FileScan.*shop_orders", plan)) == 3 and "Subquery" not in plan
    )
    for field in ("order_number", "email"):
        assert re.search(rf"Filter .*Contains\(lower\({field}#.*\n.*FileScan", plan)
    assert all(messy in path for path in pages.inputFiles())


def test_order_search_deep_page_partitions_row_numbers_by_slice(spark, messy, plan_of):
    searches = [("ord", 101, "status", "ASC")]
    plan = plan_of(all_jobs()["order_search"](spark, messy, searches=searches))
    assert set(re.findall(r"row_number\(\) windowspecdefinition\((\w+)", plan)) == {
        "slice"
    }
    assert not any(node in plan for node in ("Cartesian", "NestedLoop", "AS bounds"))


def test_snapshots_push_down_earliest_date_filter(
    spark, messy, plan_of, tmp_path, monkeypatch
):
    days = [date(2025, 6, 14), date(2025, 6, 15)]
    shop = Shop.open(spark, messy)
    summaries = []

    def capture_summary(orders: DataFrame) -> DataFrame:
        summaries.append(summarize_days(orders))
        return summaries[-1]

    monkeypatch.setattr("haberdash.reports.order_days.summarize_days", capture_summary)
    snapshots.store_snapshots(shop, str(tmp_path), days)
    plan = plan_of(snapshots._build_report_rows(shop, *summaries, days))
    scans = re.findall(r"FileScan.*(?:shop_orders|shop_users).*", plan)
    assert scans and all(
        "GreaterThanOrEqual(created_at,2024-06-1" in scan for scan in scans
    )


def test_webhook_body_is_parsed_once(spark, messy, plan_of):
    events = get_order_events(parse_deliveries(Shop.open(spark, messy).deliveries))
    assert plan_of(events.filter("amount > 0")).count("parseJson") == 1


def test_joining_hot_key_to_its_aggregate_uses_skew_join(
    hot_requests, settings, plan_of
):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        }
    )
    joined = with_first_seq(hot_requests, lit(True), "key")
    assert len(joined.collect()) == 60_000
    assert "skew=true" in plan_of(joined)


def test_row_numbering_splits_hot_key_across_tasks(hot_requests, many_tasks):
    numbered = with_row_numbers(hot_requests, ["seq"], ["key"])
    positions = numbered.filter("key = -1").agg(
        F.max("position"), count_distinct("position")
    )
    assert tuple(positions.first()) == (20_000, 20_000)
    slice_ids = hot_requests.sparkSession.read.schema("_slice int").parquet(
        *numbered.inputFiles()
    )
    assert slice_ids.groupBy("_slice").count().agg(F.max("count")).first()[0] < 12_000
