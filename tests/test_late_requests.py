"""A late-arriving request never overwrites a newer change that has already been published."""

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from random import Random

import pytest

from haberdash import Shop
from haberdash.jobs import all_jobs
from tests.support.feeds import append_feed_file
from tests.support.tables import assert_same_rows, collect_rows, values

STORED = {
    "shop_users": [{"id": 1, "is_admin": True}, {"id": 2, "is_admin": True}],
    "addresses": [{"id": 1, "user_id": 1}],
    "product_feedback": [{"id": 1, "kind": "review", "user_id": 1}],
    "shop_products": [{"id": 1, "source_table": "corner_products", "variants": "[]"}],
    "product_variants": [{"id": 1, "source_table": "corner_products", "product_id": 1}],
    "shop_orders": [{"id": 1, "status": "pending"}],
    "brands": [{"id": 1, "name": "stored"}],
    "collections": [{"id": 1}],
    "archives": [{"id": 1}],
}

# These jobs merge late-arriving updates. All other jobs reject them.
PARTIAL_UPDATE_JOBS = (
    "address_book_upkeep",
    "carousel_upkeep",
    "gallery_upkeep",
    "variant_row_upkeep",
)


def call(seq: int, kind: str, **fields) -> dict:
    return {
        "seq": seq,
        "kind": kind,
        "user_id": 1,
        "received_at": datetime(2025, 7, 1),
    } | fields


def make_update_cases(text: str) -> dict[str, tuple[str, str, dict]]:
    """Map each job to its table, its journal and a test request that writes `text` to one row."""
    address = dict.fromkeys(["street", "city", "postal_code", "country"], text)
    variant = {"size": text, "color": text, "quantity": 1, "stock": 1}
    replacement = {
        "kind": "variant_replace",
        "source_table": "corner_products",
        "product_id": 1,
    }
    replacement["entries"] = [variant]
    role = {"kind": "role", "target_user_id": 2, "is_admin": text == "older"}
    address_change = {"kind": "address_change", "address_id": 1, "address": address}
    review = {
        "kind": "review_edit",
        "review_id": 1,
        "review": {"rating": 3, "text": text},
    }
    collection = {"kind": "collection_update", "collection_id": 1, "fields": ["name"]}
    gallery = {"kind": "archive_update", "archive_id": 1, "archive": {"title": text}}
    brand = {"kind": "brand_update", "brand_id": 1, "label": {"name": text}}
    variant_update = {"kind": "variant_update", "variant_id": 1, "variant": variant}
    collection["collection"] = {"name": text}
    shipped = {"status": "shipped", "tracking_number": text}
    status = {"kind": "status", "order_id": 1, "args": shipped}
    return {
        "user_profile_updates": ("shop_users", "account_updates", role),
        "address_book_upkeep": ("addresses", "address_requests", address_change),
        "review_edits": ("product_feedback", "review_edits", review),
        "variant_edit_replay": ("shop_products", "variant_edits", replacement),
        "variant_row_replacement": (
            "product_variants",
            "variant_row_replacements",
            replacement,
        ),
        "carousel_upkeep": ("collections", "collection_requests", collection),
        "gallery_upkeep": ("archives", "archive_requests", gallery),
        "brand_category_upkeep": ("brands", "brand_requests", brand),
        "variant_row_upkeep": (
            "product_variants",
            "variant_row_requests",
            variant_update,
        ),
        "order_lifecycle_replay": ("shop_orders", "order_lifecycle", status),
    }


@pytest.fixture(scope="module")
def both_runs(request, spark, make_shop) -> dict:
    """Map each job to a future of its shop snapshots after seq 20 and after the late seq 10."""

    def run_twice(job: str, data_dir: str) -> list[Shop]:
        versions = []
        for seq, text in ((20, "newer"), (10, "older")):
            update = call(seq, **make_update_cases(text)[job][2])
            append_feed_file(
                data_dir,
                "shop_requests" if "entries" in update else "service_requests",
                [update],
            )
            all_jobs()[job](spark, data_dir, data_dir)
            versions.append(Shop.open(spark, data_dir))
        return versions

    selected = (
        test for test in request.session.items if "both_runs" in test.fixturenames
    )
    with ThreadPoolExecutor(8) as pool:
        jobs = reversed([test.callspec.params["job"] for test in selected])
        return {job: pool.submit(run_twice, job, make_shop(**STORED)) for job in jobs}


@pytest.mark.parametrize("job", make_update_cases(""))
def test_late_request_is_recorded_without_overwriting_newer_value(both_runs, job):
    table, journal, _ = make_update_cases("")[job]
    first, second = both_runs[job].result()
    assert_same_rows(second.table(table), collect_rows(first.table(table)))
    assert values(second.table(journal), "seq") == [10, 20]
    rejected = values(second.table(f"{journal}_refused"), "seq", "reason")
    assert rejected == ([] if job in PARTIAL_UPDATE_JOBS else [(10, "late")])


def make_random_update(job: str, seq: int, rng: Random) -> dict:
    """Generate a random partial update request for one of twelve rows."""
    row_id = rng.randint(1, 12)
    text = f"text {seq}"
    flag = rng.random() < 0.5

    def sample_fields(**fields) -> dict:
        return {name: value for name, value in fields.items() if rng.random() < 0.4}

    if job == "address_book_upkeep":
        return call(seq, **make_update_cases(text)[job][2]) | {"address_id": row_id}
    if job == "gallery_upkeep":
        archive = sample_fields(title=text, description=text, active=flag)
        return call(seq, "archive_update", archive_id=row_id, archive=archive)
    if job == "carousel_upkeep":
        collection = sample_fields(
            name=text, badge=rng.choice([text, None]), is_active=flag
        )
        kind = rng.choice(["collection_update", "collection_toggle"])
        return call(
            seq,
            kind,
            collection_id=row_id,
            collection=collection,
            fields=list(collection),
        )
    variant = {"size": text, "color": text, "stock": seq} | sample_fields(active=flag)
    kind = rng.choice(["variant_update", "variant_stock"])
    return call(seq, kind, variant_id=row_id, variant=variant)


def after_landing(spark, job: str, data_dir: str, *pieces: list[dict]) -> Shop:
    """Append each batch to the feed, run the job in place after each, and return the shop."""
    for batch in pieces:
        append_feed_file(data_dir, "service_requests", batch)
        all_jobs()[job](spark, data_dir, data_dir)
    return Shop.open(spark, data_dir)


def test_out_of_order_updates_match_in_order_results(spark, make_shop):
    tables = STORED | {"collections": [{"is_active": True}]}
    for table, _, _ in map(make_update_cases("").get, PARTIAL_UPDATE_JOBS):
        tables[table] = [tables[table][0] | {"id": row_id} for row_id in range(1, 13)]
    futures, rng = {}, Random(0)
    with ThreadPoolExecutor(8) as pool:
        for job in PARTIAL_UPDATE_JOBS:
            updates = [
                make_random_update(job, seq, rng) for seq in rng.sample(range(80), 80)
            ]
            futures[job] = [
                pool.submit(after_landing, spark, job, make_shop(**tables), *batches)
                for batches in ([updates], [updates[:40], updates[40:]])
            ]
    for job, (in_order, out_of_order) in futures.items():
        for name in make_update_cases("")[job][:2]:
            assert_same_rows(
                out_of_order.result().table(name),
                collect_rows(in_order.result().table(name)),
            )


def test_replay_keeps_revoked_users_updates_and_does_not_alter_creates_or_deletes(
    spark, make_shop
):
    data_dir = make_shop(**STORED | {"archives": [{"id": 1}, {"id": 2}]})
    new_archive = {"title": "newer", "description": "newer", "category": "event"}
    new_archive["date"] = datetime(2025, 7, 1)
    newer = [
        call(20, "archive_update", archive_id=1, archive={"title": "newer"}, user_id=2),
        call(21, "archive_delete", archive_id=2),
        call(22, "archive_create", archive=new_archive, image_paths=[]),
    ]
    shop = after_landing(spark, "gallery_upkeep", data_dir, newer)
    shop.publish(data_dir, {"shop_users": shop.users.filter("id = 1")})

    older = {"title": "older", "description": "older"}
    late = [
        call(10 + id, "archive_update", archive_id=id, archive=older)
        for id in (1, 2, 3)
    ]
    shop = after_landing(spark, "gallery_upkeep", data_dir, late)
    galleries = values(shop.table("archives"), "id", "title", "description")
    assert galleries == [(1, "newer", "older"), (3, "newer", "newer")]
    rejected = values(shop.table("archive_requests_refused"), "seq", "reason")
    assert rejected == [(12, "late"), (13, "late")]


def test_late_admin_revocation_applies_despite_newer_settings_change(spark, make_shop):
    newer = [call(20, "toggle", user_id=2, setting="push")]
    late = [call(10, "role", target_user_id=2, is_admin=False)]
    shop = after_landing(
        spark, "user_profile_updates", make_shop(**STORED), newer, late
    )
    (account,) = collect_rows(shop.users.filter("id = 2"))
    assert (account["is_admin"], account["notification_settings"]["push"]) == (
        False,
        True,
    )
