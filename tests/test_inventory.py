"""Tests for variant JSON parsing and the output tables of the variant jobs."""

import json

import pytest

from haberdash import Shop
from haberdash.functions.variants import parse_variants
from haberdash.inventory.variant_edits import (
    ADD,
    CHANGE,
    REMOVE,
    REPLACE,
    edit_variants,
)
from haberdash.inventory.variant_repair import audit_variants
from haberdash.inventory.variant_tables import explode_variants, find_drift
from tests.support.expected import variant_edit_replay
from tests.support.one_by_one import PlainShop
from tests.support.tables import assert_same_rows, read_shop, collect_rows, values


def collect_variants_json(products) -> dict[tuple, str]:
    rows = values(products, "source_table", "id", "variants")
    return {(table, id): text for table, id, text in rows}


def test_variant_fields_are_parsed_by_json_type(spark):
    # Synthetic inputs, intentionally malformed.
    cases = {
        '[{"size": 38, "color": " Noir ", "stock": "-3"}]': [("38", " Noir ", -3)],
        '[{"size": 38.5, "color": true, "stock": 2147483648}]': [("38.5", None, None)],
        '[{"size": ["M"], "Color": "x", "stock": "3\\n"}]': [(None, None, None)],
        '[{"size": "S", "size": "M", "stock": 2.5}, null]': [
            ("M", None, None),
            (None, None, None),
        ],
        '{"size": "M"}': [],
        '"[{}]"': [],
        "[{}] and more": [],
        "[{}]}": [],
        "[{'size': 'M'}]": [],
    }
    df = spark.createDataFrame([(text,) for text in cases], "variants string")
    parsed = df.select("variants", parse_variants()).collect()
    assert {text: list(map(tuple, variants)) for text, variants in parsed} == cases


def test_invalid_deduction_does_not_affect_later_deductions(run, make_shop):
    variant = {"size": "M", "color": "Noir"}
    variants = json.dumps([variant | {"stock": 5}])
    product = {"id": 1, "source_table": "products", "variants": variants}
    entries = [
        variant | {"product_id": 1, "quantity": quantity} for quantity in (2, -4, 1, 9)
    ]
    request = {"seq": 1, "kind": "deduct", "entries": entries}
    rows = run(
        "stock_deduction", make_shop(shop_products=[product], shop_requests=[request])
    ).rows
    assert values(rows, "entry_no", "stock_after") == [
        (0, 3),
        (1, None),
        (2, 2),
        (3, 0),
    ]


def test_repair_maps_french_keys_and_is_idempotent(run, messy):
    result = run("variant_json_repair", messy)
    before = collect_variants_json(read_shop(messy)["shop_products"])
    after = collect_variants_json(result.shop.products)
    changed = []
    for table, id, action in values(
        result.rows, "source_table", "product_id", "action"
    ):
        if action == "mapped":
            (variant,) = json.loads(after[table, id])
            assert (variant["color"], variant["size"] or variant["taille"]) == (
                "Noir",
                " M ",
            )
        else:
            assert after[table, id] == (before[table, id] if action == "kept" else "[]")
        changed += [] if action == "kept" else [before[table, id]]
    assert values(result.shop.table("malformed_variants"), "original") == sorted(
        changed
    )
    assert set(values(audit_variants(result.shop.products), "action")) == {"kept"}


def test_variants_with_french_keys_are_reset_without_aliases(spark, messy):
    audit = audit_variants(Shop.open(spark, messy).products, aliases={})
    assert set(values(audit.filter("shape = 'bad_keys'"), "action")) == {"reset"}


def test_flatten_and_nest_round_trip_preserves_variants(spark, run, messy):
    flattened = run("variant_table_rebuild", messy).shop
    drift = find_drift(
        flattened.products.filter("active"), flattened.variant_rows.filter("active")
    )
    assert set(values(drift, "problem")) <= {"repeated"}
    nested = run("variant_json_rebuild", flattened.root).shop
    original = collect_rows(explode_variants(Shop.open(spark, messy).products))
    assert_same_rows(explode_variants(nested.products), original)
    (summary,) = flattened.table("variant_table_rebuild_summary").collect()
    assert summary.rows_written == len(original)
    product_keys = set(values(original, "source_table", "product_id"))
    assert summary.products_with_variants == len(product_keys)


def test_edits_are_persisted_and_unedited_variant_json_is_unchanged(run, messy):
    result = run("variant_edit_replay", messy)
    before = collect_variants_json(read_shop(messy)["shop_products"])
    after = collect_variants_json(result.shop.products)
    for row in (row for row in result.rows if row["applied"]):
        assert (
            json.loads(after.pop((row["source_table"], row["product_id"])))
            == row["variants"]
        )
    assert after.items() <= before.items()


def test_product_edits_accumulate_across_arrow_batches(spark, messy, settings):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "2"})
    shop = Shop.open(spark, messy)
    requests = shop.requests(ADD, REPLACE, CHANGE, REMOVE)
    outcomes, edited = edit_variants(requests, shop.products)
    expected = variant_edit_replay(PlainShop(read_shop(messy)))
    assert_same_rows(
        edited, [{name: row[name] for name in edited.columns} for row in expected]
    )
    assert outcomes.filter("outcome = 'applied'").count() == sum(
        values(expected, "applied")
    )


def test_replaced_variant_rows_are_soft_deleted(run, messy):
    result = run("variant_row_replacement", messy)
    before = read_shop(messy)["product_variants"]
    expected = {(row["source_table"], row["id"]): row for row in before}
    for row in result.rows:
        new_row = {
            "source_table": "corner_products",
            "id": row["variant_id"],
            "price": None,
        }
        expected_row = expected.setdefault(
            ("corner_products", row["variant_id"]), new_row
        )
        for name in ("product_id", "size", "color", "stock", "active"):
            expected_row[name] = row[name]
    assert_same_rows(result.shop.variant_rows, expected.values())
    flagged = result.shop.products.filter("has_variants")
    assert values(flagged, "id") == sorted(set(values(result.rows, "product_id")))


@pytest.mark.parametrize("job", ["brand_size_restock", "brand_size_addition"])
def test_brand_change_updates_json_and_preserves_other_variants(spark, run, messy, job):
    def index_by_position(variants) -> dict[tuple, tuple]:
        rows = values(variants, "source_table", "product_id", "pos", "color", "stock")
        return {row[:3]: row[3:] for row in rows}

    result = run(job, messy)
    before = explode_variants(Shop.open(spark, messy).products)
    after = explode_variants(result.shop.products)
    assert index_by_position(after) == index_by_position(before) | index_by_position(
        result.rows
    )
