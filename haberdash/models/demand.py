"""Top-down forecast of weekly product demand: total shop demand times each product's share.

Most products have sales too sparse to show trend or seasonality, so both are estimated from the
shop's weekly totals. A product's share is its exponentially decayed share of past sales, smoothed
with a uniform share so that unsold products stay above zero. The decay half-life and the uniform
weight are tuned by grid search on a holdout of the last weeks before the cutoff.
"""

from collections.abc import Mapping
from datetime import UTC, date, datetime, timedelta
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    datediff,
    floor,
    lit,
    log,
    log1p,
    posexplode,
    when,
)

from haberdash.catalog.tables import select_with_product_key
from haberdash.functions.products import line_product_id, line_product_table
from haberdash.functions.values import constant_array, or_zero, utc_date
from haberdash.operators.joins import semi_join
from haberdash.orders.access import is_not_cancelled
from haberdash.sources.shop import Shop
from haberdash.sources.storage import materialize
from haberdash.vocabulary import PRODUCT_KEY

DEFAULT_CUTOFF = datetime(2025, 5, 12, tzinfo=UTC)

WEEKS_PER_YEAR = 52
# Maximum lookback, in weeks, for fitting total shop demand.
LEVEL_WEEKS = 3 * WEEKS_PER_YEAR
HALF_LIVES = (2, 4, 8, 16, 32, 64, 128)
UNIFORM_WEIGHTS = (0.001, 0.02, 0.05, 0.1, 0.2, 0.4)


def aggregate_weekly_demand(shop: Shop, start_date: date) -> DataFrame:
    """Sum `units` per catalog product and `week`, excluding cancelled orders.

    Week 0 begins on `start_date`, a Monday.
    """
    week = floor(datediff(utc_date("created_at"), lit(start_date)) / 7).alias("week")
    orders_df = (
        shop.orders.filter(is_not_cancelled())
        .select(col("id").alias("order_id"), week)
        .dropna()
    )
    sales_df = (
        shop.lines.filter(col("quantity") > 0)
        .join(orders_df, "order_id")
        .groupBy(line_product_table(), line_product_id(), "week")
        .agg(F.sum("quantity"))
        .toDF(*PRODUCT_KEY, "week", "units")
    )
    return semi_join(sales_df, select_with_product_key(shop.products), PRODUCT_KEY)


def forecast_total_demand(
    weekly_totals: Mapping[int, int], horizon_weeks: int
) -> list[float]:
    """Forecast total shop units from week 0 onward, given the totals of earlier weeks.

    The trend uses the median pairwise slope (Theil-Sen), which is robust to sales spikes.
    Seasonality is last year's relative residual, scaled by the year-over-year regression
    coefficient of past residuals.
    """
    past_weeks = np.arange(min(weekly_totals, default=-1), 0)
    units = np.array([weekly_totals.get(week, 0) for week in past_weeks], float)
    i, j = np.triu_indices(len(past_weeks), 1)
    slope = np.median((units[j] - units[i]) / (j - i)) if len(i) else 0.0
    intercept = np.median(units - slope * past_weeks)
    trend = np.maximum(intercept + slope * np.arange(past_weeks[0], horizon_weeks), 0)

    fitted = trend[: len(past_weeks)]
    residuals = np.divide(
        units - fitted, fitted, out=np.zeros(len(past_weeks)), where=fitted > 0
    )
    lagged_residuals = np.append(
        np.zeros(WEEKS_PER_YEAR), [*residuals, *[0] * horizon_weeks]
    )[: len(trend)]
    train_lags = lagged_residuals[: len(past_weeks)]
    seasonal_coef = (
        np.clip(train_lags @ residuals / (train_lags @ train_lags), 0, 1)
        if train_lags.any()
        else 0.0
    )
    return (trend * (1 + seasonal_coef * lagged_residuals))[-horizon_weeks:].tolist()


def estimate_demand_shares(
    history_df: DataFrame, products_df: DataFrame, holdout_weeks: int
) -> DataFrame:
    """Estimate each product's `share` of future demand.

    `history_df` is the output of `aggregate_weekly_demand` for the weeks before week 0.
    """
    week, units = col("week"), col("units")

    def sum_decayed_units(half_life: int, cutoff_week: int) -> Column:
        return F.sum(
            when(
                week < cutoff_week, units * F.pow(2.0, (week - cutoff_week) / half_life)
            )
        )

    aggs = {f"trial_{h}": sum_decayed_units(h, -holdout_weeks) for h in HALF_LIVES}
    aggs |= {f"final_{h}": sum_decayed_units(h, 0) for h in HALF_LIVES}
    aggs["held_out"] = F.sum(when(week >= -holdout_weeks, units))
    sales_df = history_df.groupBy(PRODUCT_KEY).agg(
        *(expr.alias(name) for name, expr in aggs.items())
    )
    features_df = materialize(
        products_df.join(sales_df, PRODUCT_KEY, "left").fillna(0, list(aggs))
    )
    totals = features_df.agg(
        count("*").alias("size"), *(F.sum(c).alias(c) for c in aggs)
    ).first()

    def smoothed_share(col_name: str, uniform_weight: float) -> Column:
        uniform_share = lit(1 / max(totals["size"], 1))
        observed_share = (
            col(col_name) / totals[col_name] if totals[col_name] else uniform_share
        )
        return (1 - uniform_weight) * observed_share + uniform_weight * uniform_share

    param_grid = list(product(HALF_LIVES, UNIFORM_WEIGHTS))
    likelihood_terms = (
        col("held_out") * log(smoothed_share(f"trial_{h}", w)) for h, w in param_grid
    )
    log_likelihoods = np.array(
        features_df.agg(*(or_zero(F.sum(term)) for term in likelihood_terms)).first()
    )
    # Round so that floating-point summation order across tasks does not break ties.
    best_half_life, best_weight = param_grid[
        np.argmax(np.round(log_likelihoods / (totals["held_out"] or 1), 9))
    ]
    return features_df.select(
        *PRODUCT_KEY,
        smoothed_share(f"final_{best_half_life}", best_weight).alias("share"),
    )


def product_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cutoff: datetime = DEFAULT_CUTOFF,
    weeks: int = 4,
) -> DataFrame:
    """Forecast weekly units per product for the next `weeks` weeks, alongside actual sales.

    Weeks start on Monday. The first forecast week contains `cutoff`, and only earlier weeks are
    used for training. The summary compares the forecast error with a naive last-week baseline.
    """
    if weeks < 1:
        raise ValueError("weeks must be at least 1")
    shop = Shop.open(spark, data_dir)
    start_date = cutoff.date() - timedelta(days=cutoff.weekday())
    demand_df = materialize(aggregate_weekly_demand(shop, start_date))
    history_df = demand_df.filter(col("week") < 0)
    weekly_totals = (
        history_df.filter(col("week") >= -LEVEL_WEEKS)
        .groupBy("week")
        .sum("units")
        .collect()
    )
    forecast_totals = constant_array(
        forecast_total_demand(dict(weekly_totals), weeks), "double"
    )

    last_week_df = (
        demand_df.filter(col("week") == -1)
        .drop("week")
        .withColumnRenamed("units", "last")
    )
    comparison_df = materialize(
        estimate_demand_shares(
            history_df, select_with_product_key(shop.products), weeks
        )
        .join(last_week_df, PRODUCT_KEY, "left")
        .select("*", posexplode(forecast_totals).alias("week", "level"))
        .join(demand_df.filter(col("week") >= 0), [*PRODUCT_KEY, "week"], "left")
        .select(
            *PRODUCT_KEY,
            date_add(lit(start_date), col("week") * 7).alias("week_start"),
            or_zero("units").alias("actual"),
            (col("share") * col("level")).alias("forecast"),
            or_zero("last").alias("last_week"),
        )
    )
    prediction_cols = ("forecast", "last_week")
    summary_df = comparison_df.agg(
        *(F.sum(c).alias(f"{c}_units") for c in ("actual", *prediction_cols)),
        *(
            F.sum((log1p(c) - log1p("actual")) ** 2).alias(f"{c}_error")
            for c in prediction_cols
        ),
    )
    tables = {
        "demand_forecast": comparison_df.drop("last_week"),
        "demand_forecast_summary": summary_df,
    }
    return shop.publish(output_dir, tables).table("demand_forecast")
