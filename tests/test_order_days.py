"""Daily aggregates merge exactly and are recomputed only for days whose orders changed."""

from datetime import date, datetime

from haberdash import Shop
from haberdash.reports.order_days import ORDER_DAYS, rolling_active_buyers
from haberdash.reports.snapshots import daily_report_snapshots
from tests.support.tables import assert_same_rows, collect_rows, values


def order(id: int, user_id: int | None, month: int, day: int, total: int = 10) -> dict:
    created_at = datetime(2025, month, day, 23, 59)
    return {
        "id": id,
        "user_id": user_id,
        "total_amount": total,
        "created_at": created_at,
    }


def test_rolling_window_counts_distinct_buyers_with_boundary_ids(spark, make_shop):
    buyers = [None, -32_768, -1, 0, 1, 32_768, 32_769, 2**62]
    orders = [
        order(10 * day + n, user, 6, day)
        for day in (1, 2)
        for n, user in enumerate(buyers)
    ]
    windows = rolling_active_buyers(spark, make_shop(shop_orders=orders), window_days=2)
    assert values(windows, "day", "order_count", "revenue", "buyers") == [
        (date(2025, 6, 1), 8, 80, 7),
        (date(2025, 6, 2), 16, 160, 7),
        (date(2025, 6, 3), 8, 80, 7),
    ]


def test_incremental_run_updates_only_changed_days_and_matches_full_run(
    spark, make_shop, tmp_path
):
    def run_snapshot(orders: list[dict], day: int, output: str) -> Shop:
        users = [
            {"id": month, "created_at": datetime(2025, month, 1)}
            for month in range(1, 7)
        ]
        data_dir = make_shop(shop_orders=orders, shop_users=users)
        output_dir = f"{tmp_path}/{output}"
        run_date = date(2025, 6, day)
        daily_report_snapshots(
            spark, data_dir, output_dir, run_date=run_date, catch_up_days=0
        )
        return Shop.open(spark, output_dir)

    unchanged = [order(n, n % 7, 1 + n % 5, 1 + n % 20) for n in range(100)]
    before = [order(200, None, 2, 21), order(201, 1, 3, 22), order(202, 99, 4, 23)]
    linked = order(200, 50, 2, 21)
    repriced = order(201, 1, 3, 22, total=11)
    backdated = order(203, 77, 1, 1)
    new = order(204, 1, 6, 14)
    initial = run_snapshot(unchanged + before, 14, "daily")
    after = [*unchanged, linked, repriced, backdated, new]
    incremental = run_snapshot(after, 15, "daily")
    full_refresh = run_snapshot(after, 15, "fresh")

    latest_report = incremental.table("report_rows").filter("stat_date = '2025-06-15'")
    assert_same_rows(latest_report, collect_rows(full_refresh.table("report_rows")))
    written = incremental.table(ORDER_DAYS).filter(f"revision > {initial.version}")
    recomputed_days = {row["created_at"].date() for row in after[-4:]}
    assert set(values(written, "day")) == recomputed_days
    retracted_days = values(incremental.table(f"{ORDER_DAYS}_withdrawn"), "day")
    assert set(retracted_days) - recomputed_days == {date(2025, 4, 23)}
    assert run_snapshot(after, 16, "daily").paths(ORDER_DAYS) == incremental.paths(
        ORDER_DAYS
    )
