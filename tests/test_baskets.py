from collections import defaultdict
from random import Random

import pytest
from pyspark.sql.functions import lit

from haberdash.reports import baskets
from haberdash.reports.baskets import (
    count_pairs,
    group_products_by_basket_set,
    rank_co_purchased_products,
)
from tests.support.tables import values


@pytest.mark.parametrize("digests_collide", [False, True])
def test_co_purchase_ranking_matches_brute_force(spark, monkeypatch, digests_collide):
    if digests_collide:
        monkeypatch.setattr(baskets, "_basket_digest", lambda: lit(0))
    rng = Random(3)
    k = 3
    orders_by_product = defaultdict(set)
    patterns = [rng.sample(range(7), rng.randint(1, 5)) for _ in range(14)]
    for product in range(70):
        orders_by_product[product].update(rng.choice(patterns))
    expected = []
    basket_count = len(set().union(*orders_by_product.values()))
    for product, orders in orders_by_product.items():
        ranked = sorted(
            (-len(orders & orders_by_product[other]), other)
            for other in orders_by_product
            if other != product
        )
        for position, (neg_pair_count, other) in enumerate(ranked[:k], 1):
            if -neg_pair_count >= 2:
                lift = (
                    -neg_pair_count
                    / len(orders)
                    / (len(orders_by_product[other]) / basket_count)
                )
                expected.append(
                    (product, position, other, -neg_pair_count, pytest.approx(lift))
                )
    rows = [
        (order, product)
        for product, orders in orders_by_product.items()
        for order in orders
    ]
    ranked = rank_co_purchased_products(
        spark.createDataFrame(rows, "order_id bigint, product bigint"), k
    )
    assert (
        values(ranked, "product", "position", "partner", "together", "lift") == expected
    )


def test_products_in_identical_large_baskets_share_one_representative(spark):
    items_df = spark.range(60_000).selectExpr(
        "id % 2 AS order_id", "id DIV 2 AS product"
    )
    assert values(
        group_products_by_basket_set(items_df).select("leader").distinct(), "leader"
    ) == [0]
    top_partners = values(
        rank_co_purchased_products(items_df, 1), "product", "partner", "together"
    )
    assert top_partners == [
        (product, int(product == 0), 2) for product in range(30_000)
    ]


def test_salting_counts_each_pair_once_per_large_basket(spark):
    items_df = spark.range(1_200).selectExpr(
        "id % 2 AS order_id", "id DIV 2 AS product"
    )
    counts_df = count_pairs(items_df).groupBy("together").count()
    assert values(counts_df, "together", "count") == [(2, 600 * 599)]
