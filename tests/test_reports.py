"""Tests for approximate aggregations, snapshots and report options."""

import json
from datetime import UTC, date, datetime

import pytest

from haberdash import Shop
from haberdash.crosscheck import load_statement
from haberdash.functions.values import months_before
from haberdash.jobs import all_jobs
from haberdash.reports.snapshots import daily_report_snapshots
from tests.support.tables import assert_same_rows, collect_rows, run_sql, values


@pytest.mark.parametrize("shop", ["messy", "sample"])
def test_approx_buyer_counts_are_within_tolerance(run, data_dir):
    exact = run_sql(data_dir, load_statement("exact_brand_buyers"))
    cols = ("brand_id", "period", "line_count", "buyers")
    estimated = values(run("approx_brand_buyers", data_dir).rows, *cols)
    row_pairs = zip(estimated, values(exact, *cols), strict=True)
    for (*group, approx_count), (*expected_group, exact_count) in row_pairs:
        assert group == expected_group
        assert abs(approx_count - exact_count) <= max(2, 0.05 * exact_count)


@pytest.mark.parametrize("shop", ["messy", "sample"])
def test_approx_percentiles_are_within_rank_tolerance(run, data_dir):
    groups = run_sql(data_dir, load_statement("sorted_order_values"))
    amounts_by_group = {
        (group["month"], group["method"]): group["sorted"] for group in groups
    }
    for row in run("approx_order_value_percentiles", data_dir).rows:
        amounts = amounts_by_group.pop((row["month"], row["shipping_method"]))
        count = len(amounts)
        assert row["order_count"] == count and row["p50"] <= row["p90"] <= row["p99"]
        for name, quantile in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            ranks = [
                rank
                for rank, amount in enumerate(amounts, start=1)
                if amount == row[name]
            ]
            assert (
                min(abs(rank - quantile * count) for rank in ranks) <= 0.01 * count + 1
            )
    assert not amounts_by_group


def test_category_sales_can_include_all_stores(run, messy):
    lines = run_sql(messy, load_statement("lines_with_products"))
    for row in run("category_sales", messy, all_stores=True).rows:
        category_lines = [
            line for line in lines if line["category_id"] == row["category_id"]
        ]
        assert row["total_sold"] == sum(values(category_lines, "quantity"))


@pytest.mark.parametrize(
    "job",
    [
        "monthly_sales",
        "daily_sales",
        "store_net_sales",
        "sitemap_feed",
        "live_payment_totals",
    ],
)
def test_results_are_independent_of_session_time_zone(spark, messy, settings, job):
    settings({"spark.sql.session.timeZone": "America/St_Johns"})
    assert_same_rows(all_jobs()[job](spark, messy), run_sql(messy, load_statement(job)))


def test_months_before_clamps_to_month_end():
    assert months_before(datetime(2025, 5, 31, tzinfo=UTC), 15) == datetime(
        2024, 2, 29, tzinfo=UTC
    )


def test_snapshots_are_reused_on_same_day_and_expire_after_a_week(
    spark, run, messy, make_shop, tmp_path
):
    def run_for_day(
        day: int, data_dir: str, catch_up_days: int = 0
    ) -> tuple[list[dict], int]:
        options = {"run_date": date(2025, 6, day), "catch_up_days": catch_up_days}
        rows = collect_rows(
            daily_report_snapshots(spark, data_dir, str(tmp_path), **options)
        )
        summary = Shop.open(spark, str(tmp_path)).table("report_snapshots_summary")
        return rows, summary.first().expired

    assert run_for_day(13, messy, catch_up_days=7)[1] == 0
    assert run_for_day(14, messy)[1] == 3
    rows, expired = run_for_day(15, messy)
    assert expired == 3
    assert_same_rows(rows, run("daily_report_snapshots", messy).rows)

    reused, expired = run_for_day(15, make_shop())
    assert expired == 0
    assert_same_rows(reused, rows)
    report_rows = Shop.open(spark, str(tmp_path)).table("report_rows")
    assert report_rows.count() == sum(values(rows, "row_count"))
    latest_snapshot = report_rows.filter(
        "stat_type = 'monthly_sales' AND stat_date = '2025-06-15'"
    )
    months = [
        json.loads(document)["month"] for document in values(latest_snapshot, "data")
    ]
    assert months == values(run("monthly_sales", messy).rows, "month")
