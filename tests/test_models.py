"""Evaluate the ML models on a time-based holdout of small datasets with known patterns."""

import random
from collections import Counter, defaultdict
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.ml import PipelineModel

from haberdash.models.recommendations import PRIOR, SMOOTHING
from tests.support.tables import values

EARLY = datetime(2025, 2, 28, 23, 59)
LATE = datetime(2025, 3, 1)
PRODUCTS, BRANDS, USERS = 150, 10, 200


@pytest.fixture(scope="module")
def history() -> dict[str, list[dict]]:
    """Generate orders where each user favours one brand and one category has a high return rate."""
    rng, orders, lines = random.Random(5), [], []
    for id in range(3_000):
        user = rng.randrange(USERS)
        brand = user % BRANDS if rng.random() < 0.6 else rng.randrange(BRANDS)
        product = rng.randrange(PRODUCTS // BRANDS) * BRANDS + brand
        returned = rng.random() < (0.5 if product % 3 == 0 else 0.08)
        created_at = rng.choice([EARLY] * 12 + [LATE] * 7 + [None])
        orders.append(
            {"id": id, "user_id": user, "status": "delivered", "created_at": created_at}
        )
        line = {"id": id, "order_id": id, "quantity": id % 3, "price": Decimal(id % 90)}
        line["product_id"] = rng.choice([product] * 30 + [None, 9_999])
        lines.append(line | {"return_status": "approved" if returned else None})
    products = [
        {
            "id": id,
            "source_table": "products",
            "category_id": id % 3,
            "active": id % 17 > 0,
        }
        | {"brand_id": id % BRANDS if id % 23 else None}
        for id in range(PRODUCTS)
    ]
    users = [{"id": id} for id in range(USERS)]
    return {
        "shop_orders": orders,
        "order_items": lines,
        "shop_products": products,
        "shop_users": users,
    }


@pytest.fixture(scope="module")
def shop(history, make_shop) -> str:
    return make_shop(**history)


def get_period_lines(history: dict, created_at: datetime) -> list[dict]:
    pairs = zip(history["shop_orders"], history["order_items"], strict=True)
    return [order | line for order, line in pairs if order["created_at"] == created_at]


def with_later_lines_changed(history: dict, **changes) -> dict:
    holdout_ids = set(values(get_period_lines(history, LATE), "id"))
    lines = [
        line | changes if line["id"] in holdout_ids else line
        for line in history["order_items"]
    ]
    return history | {"order_items": lines}


def test_return_risk_auc_and_calibration_on_holdout(run, shop, history):
    result = run("return_risk_model", shop)
    assert values(result.rows, "order_item_id") == values(
        get_period_lines(history, LATE), "id"
    )
    positives = [row["risk"] for row in result.rows if row["returned"]]
    negatives = [row["risk"] for row in result.rows if not row["returned"]]
    u_statistic = sum(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    )
    auc = u_statistic / (len(positives) * len(negatives))
    assert auc > 0.7
    assert abs(sum(positives + negatives) - len(positives)) / len(result.rows) < 0.04
    assert result.shop.table(
        "return_risk_summary"
    ).first().area_under_roc == pytest.approx(auc)
    assert PipelineModel.load(result.shop.marks["return_risk_model"]).stages


def test_return_risk_has_no_label_leakage(run, shop, history, make_shop):
    changed = with_later_lines_changed(
        history, return_status="rejected", is_refunded=True
    )
    risks = dict(values(run("return_risk_model", shop).rows, "order_item_id", "risk"))
    rescored = run("return_risk_model", make_shop(**changed)).rows
    assert dict(values(rescored, "order_item_id", "risk")) == pytest.approx(
        risks, abs=1e-9
    )


def test_return_risk_is_valid_probability_on_messy_data(run, messy):
    risks = values(run("return_risk_model", messy).rows, "risk")
    assert risks and all(0 <= risk <= 1 for risk in risks)


def test_recommendations_match_brute_force_top_k(run, shop, history):
    products = {row["id"]: row for row in history["shop_products"]}
    purchases = defaultdict(set)
    for line in get_period_lines(history, EARLY):
        if line["product_id"] in products:
            purchases[line["user_id"]].add(line["product_id"])
    weights = {
        id: SMOOTHING + sum(id in bought for bought in purchases.values())
        for id in products
    }
    brand_weights = Counter()
    for id, weight in weights.items():
        brand_weights[products[id]["brand_id"]] += weight

    recommendations = defaultdict(list)
    rows = run("product_recommendations", shop).rows
    for user, *entry in values(rows, "user_id", "position", "product_id", "score"):
        recommendations[user].append(entry)
    assert recommendations.keys() == purchases.keys()
    for user, bought in purchases.items():
        brand_counts, scores = Counter(products[id]["brand_id"] for id in bought), {}
        for id in (
            id for id in products if products[id]["active"] and id not in bought
        ):
            brand = products[id]["brand_id"]
            affinity = (
                0 if brand is None else brand_counts[brand] / brand_weights[brand]
            )
            smoothed_affinity = affinity + PRIOR / brand_weights.total()
            scores[id] = weights[id] * smoothed_affinity / (len(bought) + PRIOR)
        positions, ids, actual_scores = zip(*recommendations[user], strict=True)
        assert positions == tuple(range(1, 11)) and len(set(ids)) == 10
        assert list(actual_scores) == pytest.approx([scores[id] for id in ids])
        assert list(actual_scores) == pytest.approx(
            sorted(scores.values(), reverse=True)[:10]
        )


def test_recommendations_beat_best_seller_baseline_on_holdout(run, shop, history):
    result = run("product_recommendations", shop)
    holdout = set(values(get_period_lines(history, LATE), "user_id", "product_id"))
    hits = dict(values(result.shop.table("recommendations_summary"), "method", "hits"))
    assert hits["brand_taste"] == len(
        holdout & set(values(result.rows, "user_id", "product_id"))
    )
    assert hits["brand_taste"] > 2 * hits["best_sellers"] > 0


def test_recommendations_ignore_holdout_orders_and_feedback(
    run, shop, history, make_shop
):
    favorites = [
        {
            "id": user,
            "kind": "favorite",
            "user_id": user,
            "product_id": 1,
            "created_at": LATE,
        }
        for user in range(USERS)
    ]
    changed = make_shop(
        **with_later_lines_changed(history, product_id=1), product_feedback=favorites
    )
    columns = ("user_id", "position", "product_id", "score")
    before, after = (
        run("product_recommendations", data_dir).rows for data_dir in (shop, changed)
    )
    assert values(after, *columns) == values(before, *columns)


def test_small_catalog_yields_fewer_recommendations(run, history, make_shop):
    products = [
        {"id": id, "source_table": "products", "active": True} for id in (1, 2, 500)
    ]
    rows = run(
        "product_recommendations", make_shop(**history | {"shop_products": products})
    ).rows
    assert set(Counter(values(rows, "user_id")).values()) <= {1, 2}
    assert (
        values(rows, "product_id").count(500) == len(set(values(rows, "user_id"))) > 0
    )
