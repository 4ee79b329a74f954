"""Test that streaming output is unaffected by batching, input order, duplicates and restarts."""

import random
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import StreamingQueryException

from haberdash import Shop
from haberdash.jobs import all_jobs
from haberdash.streaming import feed, memory, scopes, upserts, webhooks
from haberdash.streaming.feed import StreamOptions
from haberdash.streaming.inbox import StagingQueue
from haberdash.streaming.upserts import read_current_rows
from tests.support.expected import REFERENCE_IMPLEMENTATIONS
from tests.support.feeds import FEEDS, delivery, append_feed_file
from tests.support.one_by_one import PlainShop
from tests.support.tables import assert_same_rows, read_shop, collect_rows, values


@pytest.fixture(scope="module")
def piecemeal(request, spark, messy, make_shop, tmp_path_factory) -> dict:
    """Run jobs on shuffled, overlapping files with restarts, and return output futures by job."""

    def run_incrementally(name: str, data_dir: str, output_dir: str) -> Shop:
        rows = read_shop(messy)[FEEDS[name]]
        random.Random(name).shuffle(rows)
        mid = len(rows) // 2
        tail_start = len(rows) * 9 // 10
        for batches in (
            [rows[:mid]],
            [rows[mid - 20 : tail_start]],
            [rows[tail_start:], rows[:5]],
        ):
            for batch in batches:
                append_feed_file(data_dir, FEEDS[name], batch)
            all_jobs()[name](
                spark, data_dir, output_dir, pace=StreamOptions(files_per_batch=1)
            )
        return Shop.open(spark, output_dir)

    selected_tests = (
        test for test in request.session.items if "piecemeal" in test.fixturenames
    )
    futures = {}
    with ThreadPoolExecutor(len(FEEDS)) as pool:
        for name in (test.callspec.params["job"] for test in selected_tests):
            data_dir = make_shop(**read_shop(messy) | {FEEDS[name]: None})
            futures[name] = pool.submit(
                run_incrementally, name, data_dir, str(tmp_path_factory.mktemp(name))
            )
    return futures


@pytest.mark.parametrize("shop", ["messy"])
@pytest.mark.parametrize("job", FEEDS)
def test_output_is_independent_of_batching_row_order_and_restarts(
    run, data_dir, piecemeal, job
):
    baseline = run(job, data_dir).shop
    incremental = piecemeal[job].result()
    for table in baseline.parts:
        # New orders are assigned IDs in arrival order, so only the IDs may differ.
        expected = collect_rows(read_current_rows(baseline, table).drop("id"))
        assert_same_rows(read_current_rows(incremental, table).drop("id"), expected)


@pytest.mark.parametrize(
    "pushed_keys, rows_per_key", [(0, 1), (scopes.PUSHED_KEYS, 100)]
)
def test_late_events_revise_results_for_other_orders(
    spark, make_shop, tmp_path, monkeypatch, pushed_keys, rows_per_key
):
    monkeypatch.setattr(memory, "ROWS_PER_KEY", rows_per_key)
    monkeypatch.setattr(scopes, "PUSHED_KEYS", pushed_keys)
    early = [
        delivery(10, "checkout", "pay_a", "ORD-1"),
        delivery(20, "checkout", "pay_a", "ORD-2"),
        delivery(50, "success", "pay_a"),
        delivery(60, "checkout", "pay_c", "ORD-3"),
    ]
    late = [
        delivery(30, "failure", "pay_b", "ORD-1"),
        delivery(5, "failure", "pay_x", event=60),
    ]
    data_dir = make_shop(payment_events=early)
    orders = webhooks.payment_webhook_processing(spark, data_dir, str(tmp_path))
    assert values(orders, "payment_status") == ["authorized", "authorized", "paid"]
    append_feed_file(data_dir, webhooks.FEED, late)
    webhooks.payment_webhook_processing(spark, data_dir, str(tmp_path))
    orders = read_current_rows(Shop.open(spark, str(tmp_path)), "orders")
    assert values(orders, "id", "order_number", "payment_status", "last_seq") == [
        (1, "ORD-1", "failed", 30),
        (2, "ORD-2", "paid", 50),
    ]


@pytest.mark.parametrize("after_publishing", [False, True])
def test_rows_are_processed_exactly_once_after_crash(
    spark, make_shop, tmp_path, monkeypatch, after_publishing
):
    def crash(*args):
        if after_publishing:
            upserts.publish_upserts(*args)
        raise RuntimeError("power cut")

    data_dir = make_shop(payment_events=[delivery(1, "checkout", "pay_a", "ORD-1")])
    webhooks.checkout_orders(spark, data_dir, str(tmp_path))
    batch = [
        delivery(2, "checkout", "pay_b", "ORD-1"),
        delivery(3, "checkout", "pay_b", "ORD-2"),
    ]
    append_feed_file(data_dir, webhooks.FEED, batch)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(feed, "publish_upserts", crash)
        webhooks.checkout_orders(spark, data_dir, str(tmp_path))
    webhooks.checkout_orders(spark, data_dir, str(tmp_path))
    state = Shop.open(spark, str(tmp_path))
    staged = StagingQueue(spark, f"{tmp_path}/_progress/orders/inbox").history()
    assert values(staged.select("row.seq"), "seq") == [1, 2, 3]
    assert values(state.table("checkout_orders"), "order_number") == ["ORD-1", "ORD-2"]


def test_checkpoint_loss_does_not_double_count(spark, make_shop, tmp_path):
    data_dir = make_shop(payment_events=None)
    output_dir = str(tmp_path / "output")
    for seq in range(3):
        totals = webhooks.live_payment_totals(
            spark, data_dir, output_dir, str(tmp_path / str(seq))
        )
        assert sum(values(totals, "captured")) == 20 * seq
        append_feed_file(
            data_dir, webhooks.FEED, [delivery(seq + 1, "success", "pay_a")]
        )


def test_table_is_compacted_after_repeated_batches(
    spark, make_shop, tmp_path, monkeypatch
):
    monkeypatch.setattr(upserts, "COMPACT_AFTER", 2)
    data_dir = make_shop(payment_events=None)
    for seq in (1, 2, 4_000):
        append_feed_file(data_dir, webhooks.FEED, [delivery(seq, "success", "pay_a")])
        webhooks.live_payment_totals(spark, data_dir, str(tmp_path))
    state = Shop.open(spark, str(tmp_path))
    assert values(state.table("hourly_totals"), "successes") == [1, 2]
    assert values(state.table("hourly_totals_withdrawn"), "withdrawn_in") == [2, 3]


def test_streams_cannot_share_output_dir(spark, run, messy):
    with pytest.raises(ValueError, match="live_payment_totals"):
        webhooks.checkout_orders(
            spark, messy, run("live_payment_totals", messy).shop.root
        )


def test_ingest_deduplicates_events_and_quarantines_invalid_bodies_unchanged(
    run, messy
):
    result = run("payment_event_ingest", messy)
    bodies = {row["seq"]: row["body"] for row in read_shop(messy)[webhooks.FEED]}
    routes = values(result.rows, "seq", "route")
    logged = [
        (seq, bodies[seq])
        for seq, route in routes
        if route not in ("invalid", "replay")
    ]
    invalid = [(seq, bodies[seq]) for seq, route in routes if route == "invalid"]
    assert (
        values(read_current_rows(result.shop, "event_log"), "seq", "payload") == logged
    )
    assert (
        values(read_current_rows(result.shop, "quarantine"), "seq", "body") == invalid
    )


def test_orders_table_preserves_unaffected_orders_and_unique_ids(run, messy):
    orders = collect_rows(
        read_current_rows(run("payment_webhook_processing", messy).shop, "orders")
    )
    model = PlainShop(read_shop(messy))
    REFERENCE_IMPLEMENTATIONS["payment_webhook_processing"](model)
    cols = ("id", "order_number", "status", "payment_status", "user_id")
    assert values(orders, *cols) == values(list(model.orders.values()), *cols)


def test_favorites_table_matches_final_reference_state(run, messy):
    model = PlainShop(read_shop(messy))
    model.handle_all("favorite", "unfavorite")
    favorites = read_current_rows(run("favorite_intake", messy).shop, "favorites")
    expected = sorted(key for key in model.favorites if None not in key)
    assert values(favorites, "user_id", "source_table", "product_id") == expected
