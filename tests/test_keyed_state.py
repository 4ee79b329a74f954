"""Streams use keyed state: they never rescan history or load a hot key into a single task."""

import random
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql.functions import col, isnull, lit, when

from haberdash import Shop
from haberdash.jobs import all_jobs
from haberdash.payments.events import get_order_events, parse_deliveries
from haberdash.payments.state import assign_events, dead_letters, compute_order_states
from haberdash.sources.storage import Folder
from haberdash.streaming import memory, webhooks
from haberdash.streaming.feed import StreamOptions
from haberdash.streaming.inbox import StagingQueue
from haberdash.streaming.upserts import read_current_rows
from tests.support.expected import REFERENCE_IMPLEMENTATIONS
from tests.support.feeds import FEEDS, delivery, append_feed_file
from tests.support.one_by_one import PlainShop
from tests.support.tables import assert_same_rows, read_shop, collect_rows, values


def make_colliding_deliveries() -> list[dict]:
    """Generate shuffled events with overlapping order numbers, intents and event IDs."""
    rng = random.Random(3)
    rows = [
        delivery(
            seq,
            rng.choice(["checkout", "success", "success", "failure"]),
            f"pay_{min(rng.randrange(25), rng.randrange(25))}",
            rng.choice([None, f"ORD-{min(rng.randrange(25), rng.randrange(25))}"]),
            event=rng.randrange(1, 400),
        )
        for seq in range(1, 300)
    ]
    rng.shuffle(rows)
    return rows


def test_state_machines_match_batch_results_with_hot_keys(
    spark, messy, make_shop, tmp_path, monkeypatch
):
    monkeypatch.setattr(memory, "ROWS_PER_KEY", 4)

    def run_two_batches(job: str, tables: dict, rows: list[dict], output: str) -> tuple:
        data_dir = make_shop(**tables | {FEEDS[job]: rows[::2]})
        all_jobs()[job](spark, data_dir, f"{tmp_path}/{output}")
        append_feed_file(data_dir, FEEDS[job], rows[1::2])
        return data_dir, all_jobs()[job](spark, data_dir, f"{tmp_path}/{output}")

    tables = read_shop(messy)
    payment_job = "payment_webhook_processing"
    with ThreadPoolExecutor() as pool:
        collision_future = pool.submit(
            run_two_batches, payment_job, {}, make_colliding_deliveries(), "tangled"
        )
        jobs = (
            payment_job,
            "payment_notice_outbox",
            "favorite_intake",
            "order_notice_outbox",
        )
        futures = {
            job: pool.submit(run_two_batches, job, tables, tables[FEEDS[job]], job)
            for job in jobs
        }
    for job, future in futures.items():
        assert_same_rows(
            future.result()[1],
            REFERENCE_IMPLEMENTATIONS[job](PlainShop(read_shop(messy))),
        )

    data_dir, orders = collision_future.result()
    shop = Shop.open(spark, data_dir)
    output = Shop.open(spark, f"{tmp_path}/tangled")
    assigned = assign_events(
        get_order_events(parse_deliveries(shop.deliveries)), shop.orders
    )
    assert_same_rows(
        orders, collect_rows(compute_order_states(assigned).select(orders.columns))
    )
    assert_same_rows(
        read_current_rows(output, "dead_letters"), collect_rows(dead_letters(assigned))
    )
    for step in ("orders", "intents", "payments"):
        state = spark.read.format("statestore").load(f"{output.root}/_progress/{step}")
        is_hot_key = isnull("value.groupState.rows").alias("is_crowded")
        assert set(values(state.select(is_hot_key), "is_crowded")) == {False, True}


def test_large_batch_does_not_read_earlier_files(spark, make_shop, tmp_path):
    numbers = range(10, 10_010)
    checkouts = [delivery(n, "checkout", f"pay_{n}", f"ORD-{n}") for n in numbers]
    data_dir = make_shop(payment_events=checkouts)
    webhooks.payment_webhook_processing(spark, data_dir, str(tmp_path))

    # Temporarily corrupt the feed, staging and output files so that rereading them would fail.
    files = [
        *tmp_path.rglob("part-*"),
        Path(data_dir, "payment_events.parquet", "rows.parquet"),
    ]
    contents = {file: file.read_bytes() for file in files}
    for file, content in contents.items():
        file.write_bytes(bytes(len(content)))
    payments = [delivery(20_000 + n, "success", f"pay_{n}") for n in numbers]
    append_feed_file(
        data_dir, webhooks.FEED, [*payments, delivery(1, "failure", "pay_x", event=10)]
    )
    orders = webhooks.payment_webhook_processing(spark, data_dir, str(tmp_path))
    for file, content in contents.items():
        file.write_bytes(content)

    paid = [(20_000 + n, "paid") for n in numbers[1:]]
    assert values(orders, "last_seq", "payment_status") == paid
    output = Shop.open(spark, str(tmp_path))
    routes = read_current_rows(output, "delivery_routes").filter("seq <= 11")
    assert values(routes, "seq", "route") == [
        (1, "failure"),
        (10, "replay"),
        (11, "checkout"),
    ]
    dead_letter_rows = values(
        read_current_rows(output, "dead_letters"), "seq", "reason"
    )
    assert dead_letter_rows == [(1, "no_number"), (20_010, "unknown_intent")]


def test_large_backlog_keeps_shared_slots_across_restarts(
    spark, make_shop, tmp_path, monkeypatch
):
    sizes = {"LARGE_BACKLOG": 20, "FEWEST_SLOTS": 6, "ROWS_PER_KEY": 20}
    for name, size in sizes.items():
        monkeypatch.setattr(memory, name, size, raising=False)
    rows = make_colliding_deliveries()
    data_dir = make_shop(payment_events=rows[::2])
    webhooks.payment_webhook_processing(spark, data_dir, str(tmp_path))
    monkeypatch.setattr(memory, "FEWEST_SLOTS", 1_000)
    append_feed_file(data_dir, webhooks.FEED, rows[1::2])
    orders = webhooks.payment_webhook_processing(spark, data_dir, str(tmp_path))

    shop = Shop.open(spark, data_dir)
    output = Shop.open(spark, str(tmp_path))
    assigned = assign_events(
        get_order_events(parse_deliveries(shop.deliveries)), shop.orders
    )
    assert_same_rows(
        orders, collect_rows(compute_order_states(assigned).select(orders.columns))
    )
    assert_same_rows(
        read_current_rows(output, "dead_letters"), collect_rows(dead_letters(assigned))
    )
    overflow_flags = []
    for step in ("orders", "intents", "payments"):
        state = spark.read.format("statestore").load(f"{output.root}/_progress/{step}")
        slots = values(
            state.select(isnull("value.groupState.rows").alias("full")), "full"
        )
        assert len(slots) <= 6
        overflow_flags += slots
    assert set(overflow_flags) == {False, True}


def test_existing_checkpoint_keeps_per_key_state_layout(spark, tmp_path):
    order_number = col("id").cast("string").alias("order_number")
    entries = spark.range(memory.LARGE_BACKLOG).select(
        order_number, lit(1).alias("weight")
    )
    queue = StagingQueue(spark, f"{tmp_path}/inbox")
    queue.deliver(0, webhooks.ORDER_STATE_MACHINE.admit(entries))
    (tmp_path / "begun" / "offsets").mkdir(parents=True)
    existing_dir, new_dir = (
        Folder(spark, f"{tmp_path}/{name}") for name in ("begun", "new")
    )
    assert webhooks.ORDER_STATE_MACHINE.sized_for(queue, existing_dir).slots is None
    assert (
        webhooks.ORDER_STATE_MACHINE.sized_for(queue, new_dir).slots
        == memory.FEWEST_SLOTS
    )


def test_hot_key_in_batch_sends_single_row_to_state_machine(spark):
    key = when(col("id") % 3 == 0, "hot").otherwise(col("id").cast("string"))
    entries = spark.range(9_000).select(
        key.alias("order_number"), lit(1).alias("weight")
    )
    admitted = webhooks.ORDER_STATE_MACHINE.admit(entries)
    sent_keys = values(admitted.filter(~col("is_held_back")), "key")
    assert (len(sent_keys), sent_keys.count("hot"), admitted.count()) == (
        6_001,
        1,
        9_001,
    )


def test_parse_deliveries_extracts_each_json_path_once(spark, make_shop, plan_of):
    shop = Shop.open(
        spark, make_shop(payment_events=[delivery(1, "checkout", "pay_a", "ORD-A")])
    )
    parsed = parse_deliveries(shop.deliveries)
    plan = plan_of(parsed)
    assert values(parsed, "order_number", "email") == [("ORD-A", "sam@example.com")]
    assert (plan.count("$.metadata.order_number"), plan.count("$.customer_email")) == (
        1,
        1,
    )


def test_dead_letter_stream_does_not_forward_applied_events(spark, make_shop, tmp_path):
    events = [
        delivery(1, "checkout", "pay_a", "ORD-A"),
        delivery(2, "checkout", "pay_b", "ORD-A"),
        delivery(3, "success", "pay_a"),
        delivery(4, "success", "pay_b"),
    ]
    result = webhooks.payment_dead_letters(
        spark, make_shop(payment_events=events), str(tmp_path)
    )
    assert values(result, "seq", "reason") == [(2, "duplicate"), (4, "unknown_intent")]
    forwarded = (
        StagingQueue(spark, f"{tmp_path}/_progress/intents/inbox")
        .history()
        .select("row.*")
    )
    kinds = ["hold", "checkout", "success", "success"]
    assert values(forwarded, "seq", "kind") == list(enumerate(kinds, start=1))


def test_deduplication_keeps_lowest_seq_across_out_of_order_batches(
    spark, make_shop, tmp_path
):
    data_dir = make_shop(payment_events=None)
    seen = set()
    for seqs in ([50, 60], [70, 50], [30, 40, 20], [10]):
        append_feed_file(
            data_dir,
            webhooks.FEED,
            [delivery(seq, "success", "pay_a", event=1) for seq in seqs],
        )
        routes = webhooks.payment_event_ingest(spark, data_dir, str(tmp_path))
        seen.update(seqs)
        expected = [
            (seq, "success" if seq == min(seen) else "replay") for seq in sorted(seen)
        ]
        assert values(routes, "seq", "route") == expected
    assert values(
        read_current_rows(Shop.open(spark, str(tmp_path)), "event_log"), "seq"
    ) == [10]
    state = spark.read.format("statestore").load(f"{tmp_path}/_progress/events")
    assert values(state.select("key.event_id", "value.min"), "event_id", "min") == [
        ("evt_1", 10)
    ]


def test_state_rebuild_preserves_order_ids_and_publishes_only_changes(
    spark, make_shop, tmp_path
):
    data_dir = make_shop(payment_events=[delivery(20, "checkout", "pay_a", "ORD-A")])
    webhooks.payment_webhook_processing(
        spark, data_dir, f"{tmp_path}/out", f"{tmp_path}/lost"
    )
    append_feed_file(
        data_dir, webhooks.FEED, [delivery(10, "checkout", "pay_b", "ORD-B")]
    )
    webhooks.payment_webhook_processing(
        spark, data_dir, f"{tmp_path}/out", f"{tmp_path}/new"
    )
    written = Shop.open(spark, f"{tmp_path}/out").table("orders")
    assert values(written, "id", "order_number") == [(1, "ORD-A"), (2, "ORD-B")]


def test_polling_stream_processes_new_files_until_stopped(spark, make_shop, tmp_path):
    def wait_for(condition) -> None:
        deadline = time.monotonic() + 120
        while not condition():
            if stream_future.done() or time.monotonic() > deadline:
                pytest.fail(f"the stream did not get there: {stream_future}")
            time.sleep(0.5)

    def get_success_counts() -> list[int]:
        return values(
            read_current_rows(Shop.open(spark, str(tmp_path)), "hourly_totals"),
            "successes",
        )

    data_dir = make_shop(payment_events=[delivery(1, "success", "pay_a")])
    with ThreadPoolExecutor() as pool:
        job = webhooks.live_payment_totals
        options = StreamOptions(poll_seconds=1)
        stream_future = pool.submit(job, spark, data_dir, str(tmp_path), pace=options)
        try:
            wait_for(lambda: len(spark.streams.active) == 3)
            append_feed_file(data_dir, webhooks.FEED, [delivery(2, "success", "pay_b")])
            wait_for(lambda: get_success_counts() == [2])
        finally:
            for query in spark.streams.active[:1]:
                query.stop()
    assert (
        values(stream_future.result(), "successes") == [2] and not spark.streams.active
    )
