"""Tests for schema backfills, constraint audits, export/restore and payment provider sync."""

from collections import Counter
from datetime import date
from decimal import Decimal

from haberdash import Shop
from haberdash.maintenance.backfill import backfill_table
from haberdash.maintenance.transfer import (
    EXPORTED_TABLES,
    restore_catalog,
    shop_csv_export,
)
from haberdash.provider.sync import provider_product_sync
from haberdash.sources.text_files import export_csv
from tests.support.tables import (
    arrow_schema,
    assert_same_rows,
    read_shop,
    collect_rows,
    values,
)


def test_backfill_adds_missing_columns(spark):
    legacy = spark.createDataFrame(
        [(7, "x"), (123456789, "y")], "id bigint, legacy string"
    )
    upgraded, filled_cells = backfill_table(legacy, "shop_orders")
    assert values(upgraded, "order_number", "discount_amount", "legacy", "carrier") == [
        ("ORDER-00000007", Decimal(0), "x", None),
        ("ORDER-123456789", Decimal(0), "y", None),
    ]
    assert dict(upgraded.dtypes)["discount_amount"] == "decimal(10,2)"
    assert filled_cells.count() == 8


def test_backfill_is_idempotent(run, messy):
    upgraded = run("schema_backfill", messy).shop
    assert upgraded.orders.count() == len(read_shop(messy)["shop_orders"])
    assert run("schema_backfill", upgraded.root).rows == []


def test_audit_counts_violations_per_table_and_rule(run, messy):
    result = run("constraint_audit", messy)
    summary = result.shop.table("constraint_violations_summary").collect()
    counts = Counter(values(result.rows, "table_name", "rule"))
    assert {(table, rule): count for table, rule, count in summary} == counts


def test_export_profile_matches_source_tables(run, messy):
    tables, expected = read_shop(messy), []
    for table in EXPORTED_TABLES:
        for column in arrow_schema(table):
            cells = [row[column.name] for row in tables[table]]
            strings = [cell for cell in cells if isinstance(cell, str)]
            counts = (
                len(cells),
                cells.count(None),
                strings.count(""),
                sum(map(len, strings)),
            )
            expected.append((table, column.name, *counts))
    rows = run("shop_csv_export", messy).rows
    assert values(rows, *rows[0]) == sorted(expected)


def test_export_overwrites_previous_export(spark, messy, make_shop, tmp_path):
    shop_csv_export(spark, messy, str(tmp_path), tables=["categories"])
    shop_csv_export(
        spark, make_shop(categories=[{"id": 9}]), str(tmp_path), tables=["categories"]
    )
    assert values(Shop.open(spark, str(tmp_path)).table("categories_csv"), "id") == [9]
    (export_dir,) = values(
        Shop.open(spark, str(tmp_path)).table("csv_export_summary"), "folder"
    )
    assert values(
        spark.read.csv(export_dir, header=True, recursiveFileLookup=True), "id"
    ) == ["9"]


def test_restore_replaces_catalog_and_resets_id_counters(
    spark, messy, make_shop, tmp_path
):
    products = read_shop(messy)["shop_products"]
    dump_dir = str(tmp_path / "dump")
    export_csv(Shop.open(spark, messy).products, dump_dir, database_style=True)
    target = make_shop(shop_products=[{"id": 999, "source_table": "products"}])
    for _ in range(2):
        restored = restore_catalog(Shop.open(spark, target), dump_dir, target)
        assert_same_rows(restored.drop("next_id"), products)
    max_ids = dict(values(products, "source_table", "id"))
    counters = values(
        Shop.open(spark, target).table("id_counters"), "source_table", "next_id"
    )
    assert counters == [(table, id + 1) for table, id in max_ids.items()]


def test_capped_sync_prioritizes_corner_products(run, messy):
    keys = values(run("provider_product_sync", messy).rows, "product_key")
    sorted_keys = sorted(
        keys, key=lambda key: (key.split("_")[0], int(key.split("_")[1]))
    )
    cap = sum(key.startswith("corner") for key in keys) + 2
    capped = run("provider_product_sync", messy, max_products=cap)
    assert values(capped.rows, "product_key") == sorted(sorted_keys[:cap])
    assert sum(capped.shop.table("provider_product_actions_summary").first()) == cap


def test_sync_keeps_one_plan_per_run_date(spark, messy, tmp_path):
    output_dir = str(tmp_path)
    for day in (1, 2, 2):
        plan = provider_product_sync(
            spark, messy, output_dir, run_date=date(2025, 7, day)
        )
    counts = Counter(
        values(
            Shop.open(spark, output_dir).table("provider_product_actions"), "run_date"
        )
    )
    assert counts == {date(2025, 7, 1): plan.count(), date(2025, 7, 2): plan.count()}


def test_price_replacement_includes_old_price_id_and_new_amount(run, sample):
    actions = run("provider_price_sync", sample).shop.table("provider_price_actions")
    replaced = collect_rows(actions.filter("action = 'replace'"))
    changes = values(replaced, "deactivate_price_id", "new_unit_amount")
    assert replaced and changes == values(replaced, "price_id", "unit_amount")
    assert set(values(replaced, "currency")) == {"eur"}
