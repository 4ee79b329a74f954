"""Tests for the demand forecast: actuals, data leakage and accuracy."""

import os
from datetime import date, datetime
from math import log1p

import pytest

from haberdash.models.demand import forecast_total_demand
from tests.support.tables import read_shop, run_sql, values

WEEKLY_UNITS_SQL = """
SELECT source_table, p.id AS product_id, date_trunc('week', o.created_at)::DATE AS week_start,
    sum(quantity) AS units
FROM order_items l JOIN shop_orders o ON o.id = order_id
JOIN shop_products p ON (p.source_table, p.id) = list_filter(
    [('products', product_id), ('corner_products', corner_product_id),
        ('sneakers_products', sneakers_product_id), ('minots_products', minots_product_id)],
    lambda pair: pair[2] IS NOT NULL)[1]
WHERE quantity > 0 AND status IS DISTINCT FROM 'cancelled'
GROUP BY ALL
"""
KEY = ("source_table", "product_id", "week_start")


def test_total_demand_forecast_captures_trend_and_yearly_seasonality():
    def weekly_units(week: int) -> int:
        return (2000 + 10 * week) * (2 if week % 52 in (1, 20) else 1)

    forecast = forecast_total_demand(
        {week: weekly_units(week) for week in range(-120, 0)}, 3
    )
    assert forecast == pytest.approx([weekly_units(week) for week in range(3)])
    assert forecast_total_demand({}, 2) == [0, 0]
    assert forecast_total_demand({-3: 9, -2: 5, -1: 1}, 2) == [0, 0]


def test_forecast_outperforms_naive_last_week_baseline(run):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    result = run("product_demand_forecast", data_dir)
    sales = {
        row[:-1]: row[-1]
        for row in values(run_sql(data_dir, WEEKLY_UNITS_SQL), *KEY, "units")
    }
    errors = {"forecast_error": 0.0, "last_week_error": 0.0}
    for *key, actual, forecast in values(result.rows, *KEY, "actual", "forecast"):
        assert actual == sales.get(tuple(key), 0) and forecast > 0
        for name, prediction in zip(
            errors, (forecast, sales.get((*key[:2], date(2025, 5, 5)), 0))
        ):
            errors[name] += (log1p(prediction) - log1p(actual)) ** 2

    summary = result.shop.table("demand_forecast_summary").first()
    assert len(result.rows) == 4 * result.shop.products.count()
    assert {name: summary[name] for name in errors} == pytest.approx(errors)
    assert summary.forecast_error <= 0.65 * summary.last_week_error
    assert summary.forecast_units == pytest.approx(summary.actual_units, rel=0.15)


def test_holdout_orders_do_not_leak_into_forecast(run, sample, make_shop):
    tables = read_shop(sample)
    cutoff = datetime(2025, 5, 12)
    history = [
        row for row in tables["shop_orders"] if (row["created_at"] or cutoff) < cutoff
    ]
    train_only = run(
        "product_demand_forecast", make_shop(**tables | {"shop_orders": history})
    ).rows
    with_holdout = values(run("product_demand_forecast", sample).rows, *KEY, "forecast")
    assert not any(values(train_only, "actual"))
    assert [row[-1] for row in values(train_only, *KEY, "forecast")] == pytest.approx(
        [row[-1] for row in with_holdout]
    )
