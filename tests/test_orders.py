"""Tests for order search and the tables published by the order and stock jobs."""

from decimal import Decimal

import pytest

from haberdash import Shop
from haberdash.orders.addresses import DEFAULT_MODES, fill_default_addresses
from haberdash.orders.search import register_order_search, search_orders
from haberdash.payments.checkouts import orders_from_events
from haberdash.payments.events import get_order_events, parse_deliveries
from tests.support.one_by_one import PlainShop, get_nested_string
from tests.support.published import assert_same_orders, assert_same_stock
from tests.support.tables import assert_same_rows, read_shop, collect_rows, values

REQUEST_KINDS = {
    "order_allocation": "order",
    "order_cancellation": "cancel",
    "order_status_updates": "status",
    "return_requests": "return",
    "return_decisions": "decide",
    "refund_marking": "refund",
    "stock_deduction": "deduct",
}


@pytest.mark.parametrize("job", REQUEST_KINDS)
def test_published_tables_match_sequential_reference(run, messy, job):
    reference = PlainShop(read_shop(messy))
    reference.handle_all(REQUEST_KINDS[job])
    assert_same_orders(run(job, messy).shop, reference)
    assert_same_stock(run(job, messy).shop, reference)


@pytest.mark.parametrize("job", ["order_allocation", "stock_deduction"])
def test_rerun_does_not_deduct_stock_twice(run, messy, job):
    first = run(job, messy)
    second = run(job, first.shop.root)
    assert_same_rows(second.rows, first.rows)
    for table in ("shop_products", "shop_orders", "order_items"):
        assert_same_rows(
            second.shop.table(table), collect_rows(first.shop.table(table))
        )


def test_rejected_requests_are_recorded_with_reasons(run, messy):
    result = run("order_allocation", messy)
    rejected = [row for row in result.rows if row["outcome"] != "accepted"]
    written = result.shop.table("order_allocation_refused")
    assert values(written, "seq", "reason") == values(rejected, "seq", "outcome")
    assert set(values(rejected, "outcome")) == {
        "invalid",
        "no_product",
        "no_variant",
        "no_stock",
    }


@pytest.mark.parametrize("job", ["return_requests", "return_decisions"])
def test_accepted_return_steps_create_notifications_for_orders_with_email(
    run, messy, job
):
    orders = PlainShop(read_shop(messy)).orders
    result = run(job, messy)
    accepted = (row for row in result.rows if row["outcome"] == "accepted")
    emails = {
        id: get_nested_string(order, "shipping_info.email")
        for id, order in orders.items()
    }
    expected = [(row["seq"], emails[row["order_id"]]) for row in accepted]
    expected = sorted(notification for notification in expected if notification[1])
    assert (
        expected
        and values(result.shop.table("order_notices"), "seq", "recipient") == expected
    )


def test_priced_carts_become_pending_orders_with_lines(run, messy):
    initial = PlainShop(read_shop(messy))
    result = run("cart_pricing", messy)
    priced = [
        r for r in result.rows if (r["outcome"], r["units"]) == ("priced", "as_written")
    ]
    orders = {row["id"]: row for row in collect_rows(result.shop.orders)}
    lines = collect_rows(result.shop.lines)
    assert priced and len(orders) == len(initial.orders) + len(priced)
    carts = values(priced, "seq", "subtotal", "total")
    for id, (_, subtotal, total) in enumerate(carts, start=initial.last_order + 1):
        assert (orders[id]["status"], orders[id]["total_amount"] * 100) == (
            "pending",
            total,
        )
        order_lines = [line for line in lines if line["order_id"] == id]
        assert (
            sum(line["price"] * line["quantity"] for line in order_lines) * 100
            == subtotal
        )


def test_rerun_does_not_double_count_discount_code_usage(run, sample):
    first = run("discount_code_usage", sample)
    second = run("discount_code_usage", first.shop.root)
    assert (
        sum(values(first.rows, "new_uses")) > 0 == sum(values(second.rows, "new_uses"))
    )
    counts = values(first.rows, "code", "usage_count")
    assert values(second.shop.discount_codes, "code", "usage_count") == counts


def test_guest_linking_only_fills_user_ids_and_is_idempotent(run, sample):
    result = run("guest_order_linking", sample)
    orders = PlainShop(read_shop(sample)).orders
    for row in result.rows:
        orders[row["order_id"]]["user_id"] = row["user_id"]
    assert any(values(result.rows, "linked"))
    assert_same_rows(result.shop.orders, orders.values())
    assert not any(values(run("guest_order_linking", result.shop.root).rows, "linked"))


def test_address_repair_preserves_other_fields_and_is_idempotent(run, messy):
    result = run("shipping_address_repair", messy)
    orders = PlainShop(read_shop(messy)).orders
    empty_info = dict.fromkeys(
        result.shop.orders.schema["shipping_info"].dataType.names
    )
    for row in (row for row in result.rows if row["repaired"]):
        info = orders[row["order_id"]]["shipping_info"] or empty_info
        repaired = {name: row.get(name, original) for name, original in info.items()}
        orders[row["order_id"]]["shipping_info"] = repaired
    assert_same_rows(result.shop.orders, orders.values())
    assert not any(
        values(run("shipping_address_repair", result.shop.root).rows, "repaired")
    )


@pytest.mark.parametrize("mode", DEFAULT_MODES)
def test_address_defaults_preserve_other_fields_and_are_idempotent(run, messy, mode):
    shop = run("shipping_address_defaults", messy).shop
    filled = shop.table(f"shop_orders_{mode}")
    preserved_cols = ["id", "shipping_info.email", "payment_data"]
    assert_same_rows(
        filled.select(preserved_cols), collect_rows(shop.orders.select(preserved_cols))
    )
    assert fill_default_addresses(filled, mode).filter("changed").isEmpty()


def test_guest_checkout_is_linked_by_email(spark, sample):
    shop = Shop.open(spark, sample)
    guests = get_order_events(parse_deliveries(shop.deliveries)).filter(
        "user_id IS NULL"
    )
    user_ids_by_email = dict(values(shop.users, "email", "id"))
    orders = orders_from_events(guests, shop.users)
    linked = orders.select("shipping_info.email", "user_id").collect()
    assert any(user_id for _, user_id in linked)
    assert all(user_id == user_ids_by_email.get(email) for email, user_id in linked)


@pytest.fixture(scope="module")
def search_function(spark, make_shop):
    amounts = {1: "20", 2: "100", 31: "3"}
    orders = [
        {"id": id, "total_amount": Decimal(amount), "order_number": f"Ord-{amount}%"}
        for id, amount in amounts.items()
    ]
    register_order_search(Shop.open(spark, make_shop(shop_orders=orders)))


@pytest.mark.parametrize(
    ("arguments", "ids"),
    [
        ("'ORD'", [1, 2, 31]),
        ("NULL, 2, 2", [31]),
        ("'31'", [31]),
        ("'0%'", [1, 2]),
        ("'o%0'", []),
        ("'', 1, 10, 'total_amount', 'ASC'", [2, 1, 31]),
        ("'', sort_field => 'total_amount', typed_sort => true", [2, 1, 31]),
        ("'', 1, 10, 'total_amount', 'asc', true", [31, 1, 2]),
        ("'', 1, 10, 'id'", [31, 2, 1]),
    ],
)
def test_search_is_callable_from_sql(spark, search_function, arguments, ids):
    page = spark.sql(f"SELECT id FROM search_orders({arguments}) ORDER BY position")
    assert [row.id for row in page.collect()] == ids


@pytest.mark.parametrize(
    ("field", "direction"), [("status", "ASC"), ("user_email", "DESC")]
)
def test_deep_pagination_preserves_sort_order(
    spark, make_shop, monkeypatch, field, direction
):
    monkeypatch.setattr("haberdash.orders.search.SLICE_BITS", 4)
    emails = {1: "ann@example.com", 2: "paige@example.com"}
    statuses = ["paid", None, "unpaid", "shipped"]
    orders = [
        {"id": n - 9, "user_id": n % 3, "status": statuses[n % 4]} for n in range(2_400)
    ]
    users = [{"id": id, "email": email} for id, email in emails.items()]
    register_order_search(
        Shop.open(spark, make_shop(shop_orders=orders, shop_users=users)), "deep"
    )

    joined = (order | {"user_email": emails.get(order["user_id"])} for order in orders)
    matches = [
        order for order in joined if "pai" in f"{order['status']} {order['user_email']}"
    ]
    matches.sort(key=lambda order: order[field] or "~", reverse=direction == "DESC")
    page = search_orders(spark, "PAI", 2, 900, field, direction, name="deep")
    expected = [
        (pos, order["id"], 1_600) for pos, order in enumerate(matches[900:], start=1)
    ]
    assert values(page, "position", "id", "total_count") == expected


def test_search_is_safe_from_sql_injection(spark, search_function):
    assert search_orders(spark, "') OR true --").isEmpty()


def test_unknown_sort_field_falls_back_to_created_at(run, messy):
    searches = (("e", 1, "created_at", "ASC"), ("e", 1, "nonsense", "ASC"))
    rows = run("order_search", messy, searches=searches).rows
    pages = values(rows, "call_no", "position", "order_id")
    assert len(pages) == 20 and [row[1:] for row in pages[:10]] == [
        row[1:] for row in pages[10:]
    ]
