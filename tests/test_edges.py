"""Edge cases with hand-computed results: boundary values, late requests and unusual input tables."""

import json
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import explode, lit, sequence, xxhash64

from haberdash import Shop
from haberdash.functions import json_values as js
from haberdash.inventory.variant_tables import explode_variants
from haberdash.jobs import all_jobs
from haberdash.sources.storage import materialize, scratch_scope
from tests.support.tables import assert_same_rows, collect_rows, values, write_table

ADMIN_USERS = [{"id": 1, "is_admin": True}]


def product(id: int = 1, price: str = "10", stock: int = 100) -> dict:
    variants = f'[{{"size": "M", "color": "Noir", "stock": {stock}}}]'
    return dict(
        id=id,
        source_table="products",
        name="Cap",
        price=Decimal(price),
        variants=variants,
    )


def request(seq: int, kind: str, **fields) -> dict:
    return {
        "seq": seq,
        "kind": kind,
        "user_id": 1,
        "received_at": datetime(2025, 6, 15),
        **fields,
    }


def units(quantity: int, product_id: int = 1) -> list[dict]:
    return [
        {"product_id": product_id, "size": "M", "color": "Noir", "quantity": quantity}
    ]


@pytest.mark.parametrize("partitions", ["1", "4", "200"])
def test_all_deductions_are_applied_to_hot_variant(
    spark, make_shop, settings, partitions
):
    settings({"spark.sql.shuffle.partitions": partitions})
    seed_request = request(0, "deduct", entries=units(1))
    shop_dir = make_shop(
        shop_products=[product(stock=1_000_000)], shop_requests=[seed_request]
    )
    copies = Shop.open(spark, shop_dir).table("shop_requests")
    copies = copies.withColumn("seq", explode(sequence(lit(1), lit(449_999))))
    copies = copies.withColumn("seq", xxhash64("seq")).repartition(4)
    copies.write.parquet(f"{shop_dir}/shop_requests.parquet", "append")
    all_jobs()["stock_deduction"](spark, shop_dir, shop_dir)
    assert values(explode_variants(Shop.open(spark, shop_dir).products), "stock") == [
        550_000
    ]


def test_shipping_is_free_only_above_threshold_and_half_cents_round_up(run, make_shop):
    prices = ["50.00", "50.01", "100.00", "100.01", "0.05"]
    methods = ["standard", "standard", "express", "express", "pickup"]
    discount = {
        "id": 1,
        "code": "TEN",
        "discount_type": "percentage",
        "discount_value": 10,
    }
    shop_dir = make_shop(
        shop_products=[product(id, price) for id, price in enumerate(prices)],
        discount_codes=[
            discount | {"active": True, "expires_at": datetime(2030, 1, 1)}
        ],
        shop_requests=[
            request(id, "cart", entries=units(1, id))
            | {
                "args": {
                    "shipping_method": method,
                    "discount_code": "TEN" if id == 4 else None,
                }
            }
            for id, method in enumerate(methods)
        ],
    )
    euro_rows = [
        row for row in run("cart_pricing", shop_dir).rows if row["units"] == "euros"
    ]
    assert values(euro_rows, "seq", "shipping", "discount", "total") == [
        (0, 800, 0, 5_800),
        (1, 0, 0, 5_001),
        (2, 1_500, 0, 11_500),
        (3, 0, 0, 10_001),
        (4, 0, 1, 4),
    ]


@pytest.mark.parametrize(
    ("name", "kind"), [("order_allocation", "order"), ("cart_pricing", "cart")]
)
def test_total_exceeding_price_precision_does_not_overflow(run, make_shop, name, kind):
    requests = [request(1, kind, entries=units(2))]
    shop_dir = make_shop(
        shop_products=[product(price="90000000")], shop_requests=requests
    )
    assert values(run(name, shop_dir).shop.orders, "total_amount") == [180_000_000]


def test_discount_exceeding_price_precision_does_not_overflow(run, make_shop):
    discount = {
        "id": 1,
        "code": "HALF",
        "discount_type": "percentage",
        "discount_value": 50,
    }
    shop_dir = make_shop(
        shop_products=[product(price="90000000")],
        discount_codes=[
            discount | {"active": True, "expires_at": datetime(2099, 1, 1)}
        ],
        shop_requests=[
            request(1, "cart", entries=units(3), args={"discount_code": "HALF"})
        ],
    )
    orders = run("cart_pricing", shop_dir).shop.orders
    assert values(orders, "total_amount", "discount_amount") == [
        (135_000_000, 135_000_000)
    ]


def test_rebuild_preserves_matched_ids_and_assigns_new_ids_to_unmatched_rows(
    run, make_shop
):
    large_id = 2**62
    variants = '[{"size": "M"}, {"size": "L"}, {"size": "M"}, {"size": "M"}]'
    existing = [(7, "M", False), (8, "M", True), (9, "S", True)]
    shop_dir = make_shop(
        shop_products=[product(large_id) | {"variants": variants}],
        product_variants=[
            dict(
                id=id,
                source_table="products",
                product_id=large_id,
                size=size,
                active=active,
            )
            for id, size, active in existing
        ],
    )
    rebuilt = run("variant_table_rebuild", shop_dir).shop
    assert values(rebuilt.variant_rows, "pos", "id") == [
        (0, 8),
        (1, 10),
        (2, 7),
        (3, 11),
    ]
    rerun = run("variant_table_rebuild", rebuilt.root).shop
    assert_same_rows(rerun.variant_rows, collect_rows(rebuilt.variant_rows))


@pytest.mark.parametrize("length", [3, 1_200])
def test_rebuild_reuses_lowest_ids_for_hot_variant_key(run, make_shop, length):
    variants = json.dumps([{"size": "M"}] * length)
    rows = [
        dict(id=id, source_table="products", product_id=1, size="M")
        for id in range(5_000)
    ]
    shop_dir = make_shop(
        shop_products=[product() | {"variants": variants}], product_variants=rows
    )
    rebuilt = run("variant_table_rebuild", shop_dir).shop
    assert values(rebuilt.variant_rows, "pos", "id") == [
        (pos, pos) for pos in range(length)
    ]


def test_series_creation_tries_every_number_and_compares_full_references(
    run, make_shop
):
    existing = [product(n) | {"store_reference": f"VAL{n}1"} for n in range(2, 1_000)]
    brands = [{"id": 1, "name": "Valdorne"}, {"id": 2, "name": "Vallon"}]
    rows = run(
        "product_series_creation", make_shop(shop_products=existing, brands=brands)
    ).rows
    skus = {(row["brand_id"], row["series_no"]): row["sku"] for row in rows}
    assert [skus[1, 1], skus[2, 1], skus[1, 2]] == ["VAL01", "VAL11", "VAL02"]
    assert [skus[1, 11], skus[2, 11]] == ["VAL011", "VAL10011"]


def test_json_with_trailing_content_parses_to_null(spark):
    suffixes = ["", " \n", ',"x":1', "}]}] junk", "] junk", ",1", ',"']
    df = spark.createDataFrame(
        [('{"id":1}' + suffix,) for suffix in suffixes], "text string"
    )
    valid_df = df.filter(js.parse("text").isNotNull())
    assert values(valid_df, "text") == ['{"id":1}', '{"id":1} \n']


@pytest.mark.parametrize(
    ("name", "kind", "table", "field"),
    [
        ("product_patch_merge", "patch", "shop_products", "name"),
        ("order_status_updates", "status", "shop_orders", "status"),
        ("refund_marking", "refund", "shop_orders", "refund_id"),
    ],
)
def test_late_request_does_not_overwrite_newer_update(
    spark, make_shop, name, kind, table, field
):
    shop_dir = make_shop(
        shop_users=ADMIN_USERS, shop_products=[product()], shop_orders=[{"id": 1}]
    )
    for seq, value in ((20, "delivered"), (10, "shipped")):
        req = request(seq, kind, order_id=1, source_table="products", product_id=1)
        req |= {
            "product": {"name": value},
            "args": {"status": value, "refund_id": value},
        }
        write_table(
            Path(shop_dir, f"shop_requests.parquet/{seq}.parquet"),
            "shop_requests",
            [req],
        )
        result = all_jobs()[name](spark, shop_dir, shop_dir)
    assert values(Shop.open(spark, shop_dir).table(table), field) == ["delivered"]
    assert kind != "patch" or values(result, "patches") == [2]


def test_rewrite_preserves_columns_not_in_schema(run, make_shop):
    shop_dir = make_shop(shop_users=None)
    users = pa.table({"id": [1], "avatar_url": ["me.png"]})
    pq.write_table(users, f"{shop_dir}/shop_users.parquet/rows.parquet")
    assert values(run("schema_backfill", shop_dir).shop.users, "avatar_url") == [
        "me.png"
    ]


@pytest.mark.parametrize("name", ["store_purge", "brand_purge", "table_expiry"])
def test_destructive_jobs_require_explicit_options(spark, messy, tmp_path, name):
    with pytest.raises(ValueError, match="must be given"):
        all_jobs()[name](spark, messy, str(tmp_path))


def test_deleted_address_id_is_not_reused(spark, make_shop):
    address = dict.fromkeys(["street", "city", "postal_code", "country"], "x")
    reqs = [
        request(1, "address_add", address=address),
        request(2, "address_delete", address_id=1),
    ]
    shop_dir = make_shop(shop_users=ADMIN_USERS, service_requests=reqs)
    job = "address_book_upkeep"
    assert all_jobs()[job](spark, shop_dir, shop_dir).count() == 0
    batch = [request(3, "address_add", address=address)]
    write_table(
        Path(shop_dir, "service_requests.parquet/late.parquet"),
        "service_requests",
        batch,
    )
    assert values(all_jobs()[job](spark, shop_dir, shop_dir), "id") == [2]


def test_scratch_scope_removes_only_its_own_tables(spark):
    outer_df = materialize(spark.range(1))
    with scratch_scope():
        files = [*materialize(spark.range(1)).inputFiles()]
    assert files and not any(
        Path(file.removeprefix("file://")).exists() for file in files
    )
    assert outer_df.count() == 1
