"""Test reports, reconciliation and provider sync on synthetic data with hand-computed results."""

import json
from datetime import datetime
from decimal import Decimal

import pytest

from haberdash.payments.events import EVENT_KINDS
from haberdash.vocabulary import CORNER, MAIN
from tests.support.tables import table, values


@pytest.fixture(scope="module")
def small(make_shop) -> str:
    ten, five = Decimal(10), Decimal(5)
    return make_shop(
        brands=table("id name", (1, "Alder"), (2, "Birch")),
        shop_users=table("id username", (1, "ann"), (2, "bo"), (3, "cy")),
        shop_products=table(
            "source_table id name brand price active",
            (MAIN, 1, "Cap", "Alder", ten, True),
            (MAIN, 2, "Tee", "birch", five, True),
            (MAIN, 3, "Gift", None, Decimal(0), True),
            (CORNER, 1, "Bag", "Birch", Decimal(30), True),
        ),
        product_variants=table(
            "id source_table product_id price active",
            (11, MAIN, 1, None, None),
            (12, MAIN, 1, Decimal("12.50"), True),
            (21, MAIN, 2, None, False),
            (31, CORNER, 1, None, False),
        ),
        shop_orders=table(
            "id user_id total_amount status created_at",
            (1, 1, Decimal("50.10"), "paid", datetime(2025, 5, 31, 23, 59, 59)),
            (2, 1, Decimal("15.05"), None, datetime(2025, 6, 1)),
            (3, 2, Decimal(99), "cancelled", datetime(2025, 6, 2)),
            (4, None, Decimal(7), "paid", datetime(2025, 6, 3)),
            (5, 9, Decimal(1), "paid", datetime(2024, 6, 14, 23, 59, 59)),
            (6, None, Decimal(2), "paid", None),
        ),
        order_items=table(
            "id order_id product_id corner_product_id quantity price return_status return_quantity",
            (1, 1, 1, None, 2, ten, "approved", 5),
            (2, 1, None, 1, 1, Decimal(30), "requested", 1),
            (3, 2, 2, 1, 3, five, "approved", 1),
            (4, 3, 1, None, 1, Decimal(9), None, None),
            (5, 4, None, None, 1, Decimal(7), "approved", None),
        ),
        discount_codes=table(
            "id code discount_type discount_value max_uses active",
            (1, "TEN", "percentage", ten, 0, True),
            (2, "FIVE", "fixed", Decimal("5.25"), 3, True),
            (3, "OLD", "fixed", five, 3, False),
        ),
        provider_objects=[
            *table(
                "object_id object_type product_key", ("cap", "product", "regular_1")
            ),
            *table(
                "object_id object_type code",
                ("c2", "coupon", "TEN"),
                ("c3", "coupon", "five"),
            ),
            *table(
                "object_id object_type parent_id variant_id unit_amount active created_at",
                ("stale", "price", "cap", 11, 900, True, datetime(2025, 1, 1)),
                ("same", "price", "cap", 11, 1000, True, datetime(2025, 2, 1)),
                ("low", "price", "cap", 12, 1000, True, datetime(2025, 1, 1)),
                ("retired", "price", "cap", 12, 1250, False, datetime(2025, 3, 1)),
            ),
        ],
    )


def test_dashboard_counts_all_orders_and_rounds_linked_percent(run, small):
    (totals,) = run("admin_dashboard", small).rows
    assert totals == {
        "total_orders": 6,
        "total_revenue": Decimal("174.15"),
        "total_products": 3,
        "total_users": 3,
        "linked_orders": 4,
        "guest_orders": 2,
        "linked_percent": Decimal("66.7"),
    }


def test_monthly_sales_include_guest_and_cancelled_orders_within_window(run, small):
    cols = ("month", "order_count", "revenue", "unique_customers")
    assert values(run("monthly_sales", small).rows, *cols) == [
        ("2025-05-01", 1, Decimal("50.10"), 1),
        ("2025-06-01", 3, Decimal("121.05"), 2),
    ]


def test_net_sales_count_distinct_orders_and_cap_returns_at_purchased_quantity(
    run, small
):
    cols = ("month", "store", "order_count", "units", "gross", "returned", "net")
    assert values(run("store_net_sales", small).rows, *cols) == [
        ("2025-05", "all", 1, 3, 50, 20, 30),
        ("2025-05", CORNER, 1, 1, 30, 0, 30),
        ("2025-05", MAIN, 1, 2, 20, 20, 0),
        ("2025-06", "all", 2, 4, 22, 5, 17),
        ("2025-06", "none", 1, 1, 7, 0, 7),
        ("2025-06", MAIN, 1, 3, 15, 5, 10),
        ("all", "all", 3, 7, 72, 25, 47),
        ("all", CORNER, 1, 1, 30, 0, 30),
        ("all", "none", 1, 1, 7, 0, 7),
        ("all", MAIN, 2, 5, 35, 25, 10),
    ]


def test_brand_sales_include_only_main_products_with_exact_brand_match(run, small):
    rows = run("brand_sales", small).rows
    assert values(rows, "name", "order_count", "total_sold", "sales_value") == [
        ("Alder", 2, 3, 29),
        ("Birch", 0, 0, 0),
    ]


def test_rankings_break_ties_by_lowest_id_and_exclude_unknown_users(run, small):
    products = run("top_products", small).rows
    customers = run("top_customers", small).rows
    assert values(products, "position", "name", "total_sold") == [
        (1, "Cap", 3),
        (2, "Tee", 3),
    ]
    assert values(customers, "position", "username", "orders_count", "total_spent") == [
        (1, "ann", 2, Decimal("65.15")),
        (2, "bo", 1, 99),
    ]


def test_price_sync_compares_against_latest_active_price(run, small):
    cols = ("product_key", "variant_id", "unit_amount", "price_id", "action")
    assert values(run("provider_price_sync", small).rows, *cols) == [
        ("corner_1", None, 3000, None, "create"),
        ("regular_1", 11, 1000, "same", "keep"),
        ("regular_1", 12, 1250, "low", "replace"),
    ]


def test_coupon_sync_matches_active_codes_case_sensitively(run, small):
    cols = (
        "code",
        "action",
        "remote_id",
        "percent_off",
        "amount_off",
        "max_redemptions",
    )
    assert values(run("provider_coupon_sync", small).rows, *cols) == [
        ("FIVE", "create", None, None, 525, 3),
        ("TEN", "update", "c2", 10, None, None),
    ]


def test_payment_reconciliation_classifies_each_outcome(run, make_shop):
    events = [
        ("success", "pay_a", None, 2000),
        ("checkout", "pay_a", "PAID-FIRST", 2000),
        ("failure", "pay_a", "PAID-FIRST", 2000),
        ("checkout", "pay_b", "UNPAID", 500),
        ("checkout", "pay_b", "UNPAID", 900),
        ("checkout", "pay_c", "STORED", 1999),
        ("success", "pay_c", "STORED", 1999),
        ("success", "pay_c", "STORED", 2000),
        ("checkout", "pay_d", "TWICE", 1000),
        ("success", "pay_d", "TWICE", 1000),
        ("success", "pay_e", "TWICE", 1000),
        ("success", "pay_f", "UNKNOWN", 300),
    ]
    event_types = {kind: name for name, kind in EVENT_KINDS.items()}
    deliveries = []
    for seq, (kind, intent, order_number, cents) in enumerate(events):
        payment = {
            "id": intent,
            "payment_intent": intent,
            "amount": cents,
            "amount_total": cents,
        }
        data = {"object": payment | {"metadata": {"order_number": order_number}}}
        body = {
            "id": f"evt_{seq}",
            "type": event_types[kind],
            "created": seq,
            "data": data,
        }
        deliveries.append({"seq": seq, "body": json.dumps(body)})
    existing_orders = [{"id": 1, "order_number": "STORED", "total_amount": Decimal(20)}]
    shop = make_shop(payment_events=deliveries, shop_orders=existing_orders)
    cols = ("order_number", "expected", "payments", "captured", "verdict")
    assert values(run("payment_reconciliation", shop).rows, *cols) == [
        ("PAID-FIRST", 20, 1, 20, "ok"),
        ("STORED", 20, 1, Decimal("19.99"), "mismatch"),
        ("TWICE", 10, 2, 20, "charged_twice"),
        ("UNKNOWN", None, 1, 3, "no_order"),
        ("UNPAID", 5, 0, 0, "unpaid"),
    ]
