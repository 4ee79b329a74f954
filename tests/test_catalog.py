"""Tests for the output tables and options of the catalog jobs."""

import json
import re
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import lit

from haberdash import Shop
from haberdash.catalog import migration, search
from haberdash.catalog.brands import BrandChange, bulk_update_brand, normalize_brand
from haberdash.catalog.browse import filter_catalog, search_catalog
from haberdash.catalog.images import migrate_galleries, repair_images
from haberdash.catalog.showcase import refresh_carousel
from haberdash.crosscheck import load_statement
from haberdash.operators import paging
from haberdash.sources.storage import materialize
from tests.support.messy import SEARCH_TERMS
from tests.support.tables import (
    assert_same_rows,
    read_shop,
    collect_rows,
    run_sql,
    values,
)


def index_by_key(products: list[dict]) -> dict[tuple, dict]:
    rows_by_key = {
        (row.get("source_table", "products"), row["id"]): row for row in products
    }
    assert len(rows_by_key) == len(products)
    return rows_by_key


@pytest.fixture
def stored(messy) -> dict[tuple, dict]:
    return index_by_key(read_shop(messy)["shop_products"])


@pytest.mark.parametrize(
    "job",
    [
        "brand_repricing",
        "brand_name_cleanup",
        "product_image_repair",
        "product_patch_merge",
    ],
)
def test_output_catalog_contains_only_reported_changes(run, messy, stored, job):
    result = run(job, messy)
    for key, row in index_by_key(result.rows).items():
        stored[key].update((name, row[name]) for name in row if name in stored[key])
    assert_same_rows(result.shop.products, stored.values())


def test_imported_products_are_active_and_trimmed(run, make_shop):
    product = {
        "name": " Veste ",
        "price": Decimal(5),
        "store_reference": " R1 ",
        "images": "a, b",
    }
    entry = {"size": " M", "color": "Noir ", "quantity": 2}
    request = {
        "seq": 1,
        "kind": "create",
        "source_table": "corner_products",
        "product": product,
    }
    shop = run(
        "product_import", make_shop(shop_requests=[request | {"entries": [entry]}])
    ).shop
    (imported,) = collect_rows(shop.products)
    actual = [
        imported[name] for name in ("id", "name", "store_reference", "active", "images")
    ]
    assert actual == [1, "Veste", "R1", True, ["a", "b"]]
    assert json.loads(imported["variants"]) == [
        {"size": "M", "color": "Noir", "stock": 2}
    ]


def test_series_creation_assigns_unused_store_references(run, messy, stored):
    result = run("product_series_creation", messy)
    brands = {brand["id"]: brand["name"] for brand in read_shop(messy)["brands"]}
    main_rows = [row for (table, _), row in stored.items() if table == "products"]
    used_refs = set(values(main_rows, "store_reference"))
    max_id = max(values(main_rows, "id"))
    rows = sorted(result.rows, key=lambda row: (row["brand_id"], row["series_no"]))
    assert len(rows) == 20 * len(brands)
    for new_id, row in enumerate(rows, start=max_id + 1):
        series_no = row["series_no"]
        assert (row["new_id"], row["price"]) == (new_id, 49 + series_no)
        assert row["name"] == f"Produit {brands[row['brand_id']]} {series_no}"
        assert re.fullmatch(f"{row['prefix']}[0-9]{{1,3}}{series_no}", row["sku"])
        assert row["sku"] == row["store_reference"] not in used_refs
        used_refs.add(row["sku"])
    prefixes = {brands[row["brand_id"]]: row["prefix"] for row in rows}
    assert [prefixes[name] for name in ("Élvarin", "7043", "Zq")] == [
        "LVA",
        "PRD",
        "ZQX",
    ]
    assert len(index_by_key(collect_rows(result.shop.products))) == len(stored) + len(
        rows
    )


def test_deletion_cascades_and_soft_deletes_ordered_corner_products(run, messy, stored):
    result = run("product_deletion", messy)
    before = read_shop(messy)
    assert {"deleted", "deactivated", "refused"} <= set(values(result.rows, "outcome"))
    for table, id, outcome in values(
        result.rows, "source_table", "product_id", "outcome"
    ):
        if outcome == "deleted":
            del stored[table, id]
        elif outcome == "deactivated":
            stored[table, id].update(active=False, action_type="delete")
    assert_same_rows(result.shop.products, stored.values())
    for table, prefix in (
        ("product_variants", "variants"),
        ("product_feedback", "feedback"),
    ):
        deleted_count = sum(values(result.rows, f"{prefix}_deleted"))
        assert result.shop.table(table).count() == len(before[table]) - deleted_count


@pytest.mark.parametrize("job", ["store_purge", "brand_purge"])
def test_purge_output_matches_reported_remaining_counts(run, messy, job):
    result = run(job, messy)
    for table in set(values(result.rows, "table_name")):
        remaining = min(
            row["remaining"] for row in result.rows if row["table_name"] == table
        )
        assert result.shop.table(table).count() == remaining


def test_purge_rejects_unknown_store(run, messy):
    with pytest.raises(ValueError, match="stores must be"):
        run("store_purge", messy, stores=("everything",))


def test_seasonal_cleanup_is_idempotent(run, messy, stored):
    result = run("seasonal_catalog_cleanup", messy)
    for key, row in index_by_key(result.rows).items():
        stored[key].update(
            stock_status="archived", last_stock_update=datetime(2025, 6, 15)
        )
        if row["action"] == "deleted":
            del stored[key]
    assert_same_rows(result.shop.products, stored.values())
    assert sum(values(result.shop.table("seasonal_cleanup_summary"), "total")) == len(
        stored
    )
    assert run("seasonal_catalog_cleanup", result.shop.root).rows == []


def test_store_split_is_complete_and_idempotent(run, messy, stored):
    result = run("store_split_migration", messy)
    before = read_shop(messy)
    for move in result.rows:
        original = stored["products", move["id"]]
        fk_column = move["new_table"][:-1] + "_id"
        copy = original | {"source_table": move["new_table"]}
        stored.setdefault((move["new_table"], move["id"]), copy)
        original["active"] = False
        for line in before["order_items"]:
            line[fk_column] = (
                move["id"] if line["product_id"] == move["id"] else line[fk_column]
            )
    assert_same_rows(result.shop.products, stored.values())
    assert_same_rows(result.shop.lines, before["order_items"])
    variant_rows = index_by_key(collect_rows(result.shop.variant_rows))
    copied_count = sum(values(result.rows, "variants_copied"))
    assert len(variant_rows) == len(before["product_variants"]) + copied_count
    relinked = result.shop.feedback.filter(
        "product_id IN (sneakers_product_id, minots_product_id)"
    )
    counts = values(result.rows, "reviews_relinked", "favorites_relinked")
    assert relinked.count() == sum(map(sum, counts))

    rerun = run("store_split_migration", result.shop.root)
    assert set(values(rerun.rows, "outcome")) == {"exists"}
    assert_same_rows(rerun.shop.variant_rows, variant_rows.values())
    assert rerun.shop.table("migration_log").count() == len(result.rows)
    assert values(run("store_migration_check", rerun.shop.root).rows, "missing_id") == [
        None,
        None,
    ]


def test_store_split_does_not_publish_if_products_are_missing(
    spark, messy, tmp_path, monkeypatch
):
    monkeypatch.setattr(migration, "split_catalog", lambda products, *_: products)
    with pytest.raises(RuntimeError, match="missing"):
        migration.store_split_migration(spark, messy, str(tmp_path))
    assert Shop.open(spark, str(tmp_path)).version == 0


def test_store_split_can_move_only_active_products_and_drop_originals(spark, messy):
    products = Shop.open(spark, messy).products
    moves = migration.plan_moves(products, active_only=True)
    split = migration.split_catalog(products, moves, keep_originals=False)
    remaining = split.filter(
        "source_table = 'products' AND store_type IN ('kids', 'sneakers')"
    )
    assert not remaining.isEmpty() and remaining.filter("active").isEmpty()


def test_search_pagination_is_exact_beyond_top_k_limit(
    spark, messy, many_tasks, monkeypatch
):
    monkeypatch.setattr(paging, "TOP_K_LIMIT", 4)
    monkeypatch.setattr(search, "TOP_K_LIMIT", 4)
    expected = run_sql(messy, load_statement("storefront_search"))
    assert_same_rows(search.storefront_search(spark, messy), expected)


def test_search_materializes_only_counts_and_top_k_for_broad_terms(
    spark, make_shop, monkeypatch
):
    shoe = {"source_table": "sneakers_products", "active": True, "price": Decimal(50)}
    names = [None, "", "a", "ab", *(f"Basket {n}" for n in range(400))]
    terms = [
        "",
        "%",
        "%%",
        "_",
        "%_%_",
        "_%_%",
        "___",
        "%BASKET%",
        "basket",
        "b%%t",
        "%b%t",
        "a_",
    ]
    requests = [
        {
            "seq": seq,
            "kind": "search",
            "criteria": {"term": term, "page": 2, "page_size": 2},
        }
        for seq, term in enumerate(terms)
    ]
    products = [shoe | {"id": id, "name": name} for id, name in enumerate(names)]
    shop_dir = make_shop(shop_products=products, shop_requests=requests)
    materialized = []

    def materialize_spy(df):
        materialized.append(materialize(df))
        return materialized[-1]

    monkeypatch.setattr(search, "materialize", materialize_spy)
    expected = run_sql(shop_dir, load_statement("storefront_search"))
    # Unlike a single %, an empty term also matches the product whose text columns are null.
    expected = [row for row in expected if row["seq"]]
    actual = collect_rows(search.storefront_search(spark, shop_dir))
    assert_same_rows([row for row in actual if row["seq"]], expected)
    assert values(actual, "seq", "total_items")[:2] == [(0, 404), (1, 403)]
    scanned, aggregated = (df for df in materialized if "count" in df.columns)
    distinct_terms, top_k = 7, 4
    assert (
        scanned.count()
        == distinct_terms * top_k * spark.sparkContext.defaultParallelism
    )
    assert aggregated.count() == 1 + top_k


@pytest.mark.parametrize("term", SEARCH_TERMS)
def test_search_catalog_treats_only_percent_and_underscore_as_wildcards(
    spark, messy, term
):
    actual = search_catalog(Shop.open(spark, messy).products, term).select(
        "source_table", "id"
    )
    predicate = f"name ILIKE '%{term}%' OR description ILIKE '%{term}%'"
    expected = run_sql(
        messy, f"SELECT source_table, id FROM shop_products WHERE {predicate}"
    )
    assert_same_rows(actual, expected)


def test_price_bounds_are_inclusive_and_brand_id_overrides_brand_name(spark, messy):
    filters = {"brand_id": 1, "brand": "Zq", "featured": False, "active_only": False}
    price_bounds = {"min_price": Decimal(0), "max_price": Decimal(20)}
    actual = filter_catalog(Shop.open(spark, messy).products, **filters, **price_bounds)
    predicate = "brand_id = 1 AND NOT featured AND price <= 20"
    expected = run_sql(messy, f"FROM shop_products WHERE {predicate}")
    assert expected
    assert_same_rows(actual, expected)


def test_listing_can_sort_by_unselected_column(run, messy, stored):
    options = {"fields": "sku", "sort_by": "price", "descending": True, "page_size": 7}
    rows = sorted(
        run("storefront_listing", messy, **options).rows,
        key=lambda row: row["position"],
    )
    prices = [stored[row["source_table"], row["id"]]["price"] for row in rows]
    assert prices == sorted(prices, reverse=True)
    assert "price" not in rows[0] and [row["page"] for row in rows[6:8]] == [1, 2]


def test_listing_can_sort_names_with_french_collation(run, make_shop):
    names = ["écharpe", "Étole", "gilet", "Veste"]
    shoe = {"source_table": "sneakers_products", "active": True}
    shop_dir = make_shop(
        shop_products=[shoe | {"id": id, "name": n} for id, n in enumerate(names)]
    )
    rows = run("storefront_listing", shop_dir, collation="fr").rows
    assert values(rows, "position", "name") == list(enumerate(names, start=1))


def test_brand_update_changes_only_specified_fields(spark, messy):
    shop = Shop.open(spark, messy)
    change = BrandChange(active=False, store_type="kids", tags=["sale"])
    updated = bulk_update_brand(shop.products, shop.brands, "Valdorne", change)
    changed = updated.dropna(subset="matched_by")
    assert set(values(changed, "active", "store_type")) == {(False, "kids")}
    assert changed.filter(
        "price != previous_price OR NOT tags <=> array('sale')"
    ).isEmpty()


def test_brand_normalization_rules_apply_sequentially(spark):
    rules = [("b", "Third"), ("first", "B-side"), ("SIDE", "Last")]
    results = [
        normalize_brand(lit("FIRST"), rule_set) for rule_set in (rules, rules[:2], [])
    ]
    assert tuple(spark.range(1).select(results).first()) == ("Last", "B-side", "FIRST")


def test_missing_main_image_is_filled_only_when_enabled(spark, make_shop):
    product = {
        "id": 1,
        "source_table": "products",
        "images": ["https://cdn.example.com/a/b.c.jpg"],
    }
    products = Shop.open(spark, make_shop(shop_products=[product])).products
    assert values(repair_images(products), "repaired", "asset_id") == [(False, None)]
    filled = repair_images(products, fill_missing=True)
    assert values(filled, "repaired", "asset_id") == [(True, "b")]


def test_collections_link_to_brands_by_first_shared_pattern(spark, make_shop, tmp_path):
    brands = [
        {"id": id, "name": name}
        for id, name in enumerate(["x Sport", "NORD b", "Nord a"])
    ]
    products = [{"id": id, "brand_id": 1, "active": id > 0} for id in range(3)]
    rows = [
        (1, "Sport du Nord, atelier", None, 2, True),
        (2, "Nord", 0, 1, True),
        (3, None, None, None, True),
        (4, "Sport", None, 0, False),
    ]
    collections = spark.createDataFrame(
        rows,
        "id bigint, name string, brand_id bigint, sort_order int, is_active boolean",
    ).withColumn("created_at", lit(None).cast("timestamp"))
    shop = Shop.open(spark, make_shop(brands=brands, shop_products=products))
    carousel = refresh_carousel(
        shop, collections, str(tmp_path), ["atelier", "nord", "sport"]
    )
    assert values(
        carousel, "position", "collection_id", "brand_name", "product_count"
    ) == [
        (1, 2, "x Sport", 0),
        (2, 1, "NORD b", 2),
        (3, 3, None, 0),
    ]
    assert (4, 0) in values(
        Shop.open(spark, str(tmp_path)).table("collections"), "id", "brand_id"
    )


def test_gallery_migration_preserves_galleries_without_images(spark, tmp_path):
    rows = [(1, "a.jpg"), (2, None), (3, ""), (4, "a.jpg")]
    galleries = spark.createDataFrame(rows, "archive_id bigint, image_path string")
    images = migrate_galleries(
        Shop.open(spark, str(tmp_path)), galleries, str(tmp_path)
    )
    assert values(images, "image_id", "archive_id") == [(1, 1), (2, 3), (3, 4)]
    assert values(images, "display_order") == [0, 0, 0]
    archives = Shop.open(spark, str(tmp_path)).table("archives")
    assert archives.columns == ["archive_id"] and archives.count() == 4
