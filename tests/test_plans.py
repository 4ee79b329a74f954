"""Tests for pipelines that chain multiple jobs."""

from datetime import datetime

import pytest

from haberdash import Shop
from haberdash.inventory.variant_repair import audit_variants
from haberdash.inventory.variant_tables import explode_variants
from haberdash.plans import changeover, lifecycle
from haberdash.plans.lifecycle import (
    JOURNAL_TABLE,
    ORDER_KINDS,
    STOCK_KINDS,
    SUCCESS_OUTCOMES,
)
from haberdash.vocabulary import VARIANT_KEY
from tests.support.feeds import delivery
from tests.support.one_by_one import PlainShop, read_events
from tests.support.published import assert_same_orders, assert_same_stock
from tests.support.tables import assert_same_rows, read_shop, collect_rows, values

ADULT_STORE_FILTER = "source_table = 'products' AND store_type <=> 'adult'"


def replay_sequentially(model: PlainShop) -> list[tuple]:
    feeds = {
        "request": model.requests(*ORDER_KINDS, *STOCK_KINDS),
        "payment": read_events(model.tables["payment_events"]),
        "service": model.requests(*ORDER_KINDS, feed="service_requests"),
    }
    events = {(row["seq"], feed): row for feed, rows in feeds.items() for row in rows}
    steps = []
    sorted_events = sorted(events.items(), key=lambda item: item[0][0])
    for step, ((seq, feed), row) in enumerate(sorted_events, start=1):
        if row["kind"] in ("order", "checkout", "success"):
            lines = model.checkout_lines(row) if feed == "payment" else row["entries"]
            row["reserved"] = model.reserve_ids(len(lines or []))
        outcome = (
            model.on_event(row)[0]
            if feed == "payment"
            else model.handle(row)["outcome"]
        )
        steps.append((step, feed, seq, row["kind"], outcome))
    return steps


@pytest.mark.parametrize("shop", ["messy", "sample"])
@pytest.mark.parametrize("job", ["order_lifecycle_replay"])
def test_lifecycle_replay_matches_sequential_reference(run, job, data_dir):
    result = run(job, data_dir)
    model = PlainShop(read_shop(data_dir))
    steps = values(
        result.shop.table(JOURNAL_TABLE), "step", "feed", "seq", "kind", "outcome"
    )
    assert steps == replay_sequentially(model)
    rejected = values(result.shop.table(f"{JOURNAL_TABLE}_refused"), "step", "reason")
    assert rejected == [
        (step[0], step[-1]) for step in steps if step[-1] not in SUCCESS_OUTCOMES
    ]
    assert_same_orders(result.shop, model)
    assert_same_stock(result.shop, model)

    orders, lines = (
        [row for row in result.rows if row["entity"] == e] for e in ("order", "line")
    )
    cols = ("id", "user_id", "status", "payment_status")
    assert values(orders, *cols, "amount") == values(
        result.shop.orders, *cols, "total_amount"
    )
    cols = ("id", "order_id", "quantity", "return_status", "is_refunded")
    assert values(lines, *cols, "amount") == values(result.shop.lines, *cols, "price")
    variants = [row for row in result.rows if row["entity"] not in ("order", "line")]
    stock = values(explode_variants(result.shop.products), *VARIANT_KEY, "stock")
    assert values(variants, "entity", "id", "pos", "quantity") == stock


def test_cancellation_releases_order_number_and_payment_intent(run, make_shop):
    def make_cancel_request(seq: int, order_id: int) -> dict:
        return {"seq": seq, "kind": "cancel", "user_id": 1, "order_id": order_id}

    shop = make_shop(
        shop_users=[{"id": 1, "is_admin": True}],
        shop_requests=[
            make_cancel_request(3, 1),
            make_cancel_request(5, 2),
            make_cancel_request(7, 4),
        ],
        payment_events=[
            delivery(1, "checkout", "pay_a", "ORD-1"),
            delivery(2, "checkout", "pay_a", "ORD-2"),
            delivery(3, "success", "pay_a"),
            delivery(4, "failure", "pay_b", "ORD-1"),
            delivery(6, "checkout", "pay_c", "ORD-1"),
            delivery(8, "success", "pay_d", "ORD-1"),
        ],
    )
    after = run("order_lifecycle_replay", shop).shop
    rejected = values(after.table(f"{JOURNAL_TABLE}_refused"), "seq", "reason")
    assert rejected == [(4, "unknown_order"), (5, "not_pending")]
    orders = values(after.orders, "id", "order_number", "payment_status")
    assert orders == [(2, "ORD-2", "paid"), (5, "ORD-1", "paid")]


def test_requests_apply_to_orders_created_in_same_replay(run, make_shop):
    def make_order_fields(quantity: int) -> dict:
        return {
            "entries": [
                {"product_id": 1, "size": "M", "color": "Noir", "quantity": quantity}
            ]
        }

    return_entry = {"order_item_id": 3, "quantity": 2, "approved": True}
    steps = [
        ("cancel", {"order_id": 1}, "not_found"),
        ("order", make_order_fields(5), "accepted"),
        ("order", make_order_fields(1), "no_stock"),
        ("cancel", {"order_id": 2}, "not_found"),
        ("cancel", {"order_id": 1}, "cancelled"),
        ("order", make_order_fields(4), "accepted"),
        ("status", {"order_id": 3, "args": {"status": "delivered"}}, "applied"),
        ("return", {"order_id": 3, "entries": [return_entry]}, "accepted"),
        ("decide", {"order_id": 3, "entries": [return_entry]}, "accepted"),
        ("refund", {"order_id": 3}, "refunded"),
    ]
    variants_json = '[{"size": "M", "color": "Noir", "stock": 5}]'
    shop = make_shop(
        shop_users=[{"id": 1, "is_admin": True}],
        shop_products=[
            {
                "id": 1,
                "source_table": "products",
                "price": 10,
                "variants": variants_json,
            }
        ],
        shop_requests=[
            {
                "seq": seq,
                "received_at": datetime(2025, 6, 15),
                "kind": kind,
                "user_id": 1,
                **fields,
            }
            for seq, (kind, fields, _) in enumerate(steps)
        ],
    )
    result = run("order_lifecycle_replay", shop)
    outcomes = values(result.shop.table(JOURNAL_TABLE), "seq", "outcome")
    assert outcomes == list(enumerate(step[2] for step in steps))
    orders = values(result.shop.orders, "id", "total_amount", "payment_status")
    assert orders == [(3, 40, "refunded")]
    assert values(result.shop.lines, "id", "is_refunded") == [(3, True)]
    assert values(explode_variants(result.shop.products), "stock") == [3]


def test_replay_recomputes_only_rows_affected_by_cancellations_and_rejections(
    run, make_shop, monkeypatch
):
    def spy_on_row_counts(name: str, arg_index: int) -> list[int]:
        original = getattr(lifecycle, name)
        row_counts = []

        def spy(*args):
            row_counts.append(args[arg_index].count())
            return original(*args)

        monkeypatch.setattr(lifecycle, name, spy)
        return row_counts

    def make_request(
        seq: int, kind: str, order_id: int | None = None, **args: str
    ) -> dict:
        return {
            "seq": seq,
            "kind": kind,
            "user_id": 1,
            "order_id": order_id,
            "args": args,
        }

    reassigned_counts = spy_on_row_counts("assign_between_deletions", 0)
    evaluated_line_counts = spy_on_row_counts("request_returns", 1)
    order_ids = range(1, 51)
    shop = make_shop(
        shop_users=[{"id": 1, "is_admin": True}],
        shop_orders=[
            {
                "id": n,
                "order_number": f"ORD-{n}",
                "status": "pending",
                "payment_data": {"payment_intent_id": f"pay_{max(n, 2)}"},
            }
            for n in order_ids
        ],
        # The last line item references the ID reserved by the rejected order.
        order_items=[{"id": n, "order_id": n} for n in range(2, 52)],
        shop_requests=[
            make_request(1, "cancel", 1),
            make_request(2, "order"),
            make_request(3, "cancel", 51),
            make_request(4, "status", 3, status="shipped"),
        ],
        payment_events=[
            delivery(5, "success", "pay_2"),
            *(
                delivery(10 + n, "failure", f"pay_{n}", f"ORD-{n}")
                for n in order_ids[3:]
            ),
        ],
    )
    after = run("order_lifecycle_replay", shop).shop
    failed = [(n, "cancelled") for n in order_ids[3:]]
    assert values(after.orders, "id", "status") == [
        (2, "processing"),
        (3, "shipped"),
        *failed,
    ]
    assert values(after.lines, "id") == list(range(2, 52))
    rejected = values(after.table(f"{JOURNAL_TABLE}_refused"), "seq", "reason")
    assert rejected == [(2, "invalid"), (3, "not_found")]
    assert (reassigned_counts, evaluated_line_counts) == ([1], [1, 0])


def test_changeover_with_empty_import_preserves_products(run, messy):
    adult = run("collection_changeover", messy).shop
    kids = run("collection_changeover", adult.root, store="kids").shop
    assert_same_rows(
        kids.products.filter(ADULT_STORE_FILTER),
        collect_rows(adult.products.filter(ADULT_STORE_FILTER)),
    )
    for shop in (kids, run("product_import", messy).shop):
        rerun = run("collection_changeover", shop.root)
        assert rerun.rows == []
        assert_same_rows(rerun.shop.products, collect_rows(shop.products))


def test_lifecycle_replay_is_idempotent(run, messy):
    first = run("order_lifecycle_replay", messy).shop
    second = run("order_lifecycle_replay", first.root)
    for table in ("shop_orders", "order_items", "shop_products", JOURNAL_TABLE):
        assert_same_rows(second.shop.table(table), collect_rows(first.table(table)))


def test_changeover_replaces_one_store_and_keeps_tables_consistent(spark, run, messy):
    before = Shop.open(spark, messy)
    after = run("collection_changeover", messy).shop
    old_ids = values(before.products.filter(ADULT_STORE_FILTER), "id")
    new_df = after.products.filter(ADULT_STORE_FILTER)
    new_ids = values(new_df, "id")
    assert new_ids == values(
        after.table("product_import").dropna(subset="new_id"), "new_id"
    )
    assert min(new_ids) > max(
        values(before.products.filter("source_table = 'products'"), "id")
    )
    other_stores = [
        shop.products.filter(f"NOT ({ADULT_STORE_FILTER})") for shop in (before, after)
    ]
    assert_same_rows(other_stores[1], collect_rows(other_stores[0]))

    main_variants = after.variant_rows.filter("source_table = 'products'")
    for dependent_df in (main_variants, after.lines, after.feedback):
        assert not set(values(dependent_df, "product_id")) & set(old_ids)
    assert set(values(audit_variants(new_df), "action")) == {"kept"}
    cols = ("product_id", "size", "color", "stock")
    new_variants = main_variants.filter(main_variants.product_id.isin(new_ids))
    assert values(new_variants, *cols) == values(explode_variants(new_df), *cols)
    row_ids = values(after.variant_rows, "source_table", "id")
    assert len(set(row_ids)) == len(row_ids)

    old_keys = {f"regular_{id}" for id in old_ids}
    objects = before.provider_objects.distinct()
    remote_products = collect_rows(objects.filter("active AND object_type = 'product'"))
    archived = after.table("changeover_withdrawal_actions").filter(
        "action = 'archive_product'"
    )
    stale = [row for row in remote_products if row["product_key"] in old_keys]
    assert stale and values(archived, "target") == values(stale, "object_id")
    sync_keys = set(values(after.table("changeover_product_actions"), "product_key"))
    assert {
        f"regular_{id}" for id in values(new_df.filter("price > 0"), "id")
    } <= sync_keys - old_keys


def test_failed_changeover_publishes_nothing_and_can_resume(
    spark, run, messy, tmp_path, monkeypatch
):
    def fail(*_):
        raise RuntimeError("stage failed")

    uninterrupted = run("collection_changeover", messy)
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="stage failed"
    ):
        patch.setitem(changeover.STAGES, "repair", fail)
        changeover.collection_changeover(spark, messy, str(tmp_path))
    assert Shop.open(spark, str(tmp_path)).version == 0

    monkeypatch.setitem(changeover.STAGES, "purge", fail)
    monkeypatch.setitem(changeover.STAGES, "import", fail)
    resumed = changeover.collection_changeover(spark, messy, str(tmp_path))
    assert_same_rows(resumed, uninterrupted.rows)
    # Rerunning the job on its own output must not purge the newly imported collection.
    changeover.collection_changeover(spark, str(tmp_path), str(tmp_path))
    assert_same_rows(
        Shop.open(spark, str(tmp_path)).products,
        collect_rows(uninterrupted.shop.products),
    )
