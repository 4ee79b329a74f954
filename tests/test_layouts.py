"""Colocated orders and order lines give the same results without shuffles and with fewer reads."""

import re
from pathlib import Path

import pytest

from haberdash import Shop
from haberdash.jobs import all_jobs
from haberdash.maintenance.colocation import order_colocation
from haberdash.orders.access import order_history_export, order_line_details, with_items
from haberdash.orders.search import order_search
from tests.support.tables import assert_same_rows, read_shop, collect_rows, values


@pytest.fixture(scope="module")
def colocated(spark, messy, tmp_path_factory) -> str:
    output_dir = str(tmp_path_factory.mktemp("colocated"))
    sizes = order_colocation(spark, messy, output_dir, ranges=4, buckets=3)
    tables = read_shop(messy)
    assert sum(values(sizes, "rows")) == len(tables["shop_orders"]) + len(
        tables["order_items"]
    )
    # Drop the catalog entries to simulate a new Spark application that only has the files.
    for table in spark.catalog.listTables(pattern="haberdash_*"):
        spark.sql(f"DROP TABLE {table.name}")
    return output_dir


@pytest.mark.parametrize("shop", ["messy"])
@pytest.mark.parametrize(
    "job", ["order_line_details", "order_history_export", "order_search"]
)
def test_colocation_does_not_change_results(spark, run, data_dir, colocated, job):
    assert_same_rows(all_jobs()[job](spark, colocated), run(job, data_dir).rows)


def test_joining_and_nesting_lines_avoids_shuffle(spark, colocated, plan_of, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    shop = Shop.open(spark, colocated)
    nested = with_items(shop.orders.withColumnRenamed("id", "order_id"), shop.lines)
    for plan in map(plan_of, (order_line_details(spark, colocated), nested)):
        assert "SortMergeJoin" in plan and "Exchange" not in plan
    # The export numbers orders by date, then shuffles them to match the bucketing of the lines.
    assert plan_of(order_history_export(spark, colocated)).count("Exchange") == 1


@pytest.mark.parametrize("change", ["cart_pricing", "order_cancellation"])
def test_colocation_is_preserved_after_append_or_overwrite(
    spark, run, messy, colocated, plan_of, settings, change
):
    unbucketed, bucketed = (
        run(change, data_dir).shop for data_dir in (messy, colocated)
    )
    assert bucketed.paths("order_items") != Shop.open(spark, colocated).paths(
        "order_items"
    )
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})

    def build_queries(shop: Shop) -> list:
        nested = with_items(shop.orders.withColumnRenamed("id", "order_id"), shop.lines)
        return [order_line_details(spark, shop.root), nested]

    for actual, expected in zip(build_queries(bucketed), build_queries(unbucketed)):
        assert "Exchange" not in plan_of(actual)
        assert_same_rows(actual, collect_rows(expected))


def test_search_page_prunes_order_line_partitions(spark, sample, tmp_path, plan_of):
    searches = [("12", 2, "id", "ASC")]
    expected = collect_rows(order_search(spark, sample, searches=searches))
    order_colocation(spark, sample, str(tmp_path), buckets=2)
    span = Shop.open(spark, str(tmp_path)).buckets("order_items").span
    required_partitions = {f"key_range={row['order_id'] // span}" for row in expected}

    # Corrupt the order line files in all other partitions so that reading them would fail.
    files = list(Path(tmp_path, "order_items").rglob("part-*"))
    pruned_files = [
        file for file in files if file.parent.name not in required_partitions
    ]
    for file in pruned_files:
        file.write_bytes(bytes(file.stat().st_size))
    page = order_search(spark, str(tmp_path), searches=searches)
    assert re.search("order_items.*PartitionFilters: .*dynamicpruning", plan_of(page))
    assert len(expected) == 10 and len(pruned_files) > 0.8 * len(files)
    assert_same_rows(page, expected)


def test_search_finds_orders_added_after_colocation(spark, run, messy, colocated):
    searches = [("ORD-", 1, "created_at", "DESC"), ("", 3, "id", "DESC")]
    unbucketed, bucketed = (
        run("cart_pricing", data_dir).shop for data_dir in (messy, colocated)
    )
    expected = collect_rows(order_search(spark, unbucketed.root, searches=searches))
    assert_same_rows(order_search(spark, bucketed.root, searches=searches), expected)
    assert_same_rows(bucketed.lines, collect_rows(unbucketed.lines))
