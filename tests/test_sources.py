"""Tests for versioned publishing, materialization, CSV import/export and JDBC reads."""

from datetime import datetime
from unittest.mock import MagicMock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error

from haberdash import Shop
from haberdash.catalog.tables import union_product_tables
from haberdash.sources.database import read_database_table
from haberdash.sources.schemas import TABLES
from haberdash.sources.shop import Output
from haberdash.sources.storage import materialize, get_checkpoint_dir
from haberdash.sources.text_files import export_csv, import_csv
from tests.support.tables import assert_same_rows, collect_rows, values

# Synthetic strings that exercise CSV parsing edge cases.
EDGE_CASE_STRINGS = [
    *(
        "",
        " ",
        " outer ",
        "\t",
        "\n",
        "\r",
        "\r\n",
        "a\rb\nc\r\n",
        '"',
        '""',
        '"a"',
        'a"',
        '",',
    ),
    *(
        "\\",
        '\\"',
        "\\\\",
        "a\\",
        ",",
        "NULL",
        "null",
        "\\N",
        "#note",
        "{}",
        "{a,b}",
        "t",
    ),
    *("\x00", "a\x00b", "\ufeffmark", "é🧦\u2028", "x" * 70_000, '"\\' * 9_000),
]


def test_published_version_contains_changed_and_unchanged_tables(
    spark, make_shop, tmp_path
):
    shop = Shop.open(
        spark, make_shop(brands=[{"id": 1, "name": "A"}], categories=[{"id": 5}])
    )
    new_brands = shop.brands.withColumn("id", col("id") + 1)
    shop.publish(str(tmp_path), {"extra": spark.range(2)}, {"brands": new_brands})
    published = Shop.open(spark, str(tmp_path))
    assert values(published.brands, "id") == [1, 2]
    assert values(published.categories, "id") == [5]
    assert values(published.table("extra"), "id") == [0, 1]
    assert values(Shop.open(spark, shop.root).brands, "id") == [1]


def test_nothing_is_published_if_one_table_fails(spark, tmp_path):
    shop = Shop.open(spark, str(tmp_path)).publish(
        str(tmp_path), {"good": spark.range(1)}
    )
    failing_df = spark.range(1).select(raise_error("disk full").cast("int").alias("id"))
    with pytest.raises(PySparkException, match="disk full"):
        shop.publish(shop.root, {"good": spark.range(9), "broken": failing_df})
    reopened = Shop.open(spark, shop.root)
    assert reopened.table("good").count() == 1 and "broken" not in reopened


def test_nothing_is_published_if_verification_fails(spark, tmp_path):
    def fail_verification(staged: Shop) -> None:
        raise RuntimeError(f"only {staged.table('rows').count()} rows")

    shop = Shop.open(spark, str(tmp_path))
    with pytest.raises(RuntimeError, match="only 3 rows"):
        shop.publish(shop.root, {"rows": spark.range(3)}, verify=fail_verification)
    assert Shop.open(spark, shop.root).version == 0


def test_publish_from_stale_version_is_rejected(spark, tmp_path):
    shop = Shop.open(spark, str(tmp_path))
    shop.publish(shop.root, {"rows": spark.range(1)})
    with pytest.raises(FileExistsError):
        shop.publish(shop.root, {"rows": spark.range(2)})
    assert Shop.open(spark, shop.root).table("rows").count() == 1


def test_publish_appends_to_partitioned_table(spark, tmp_path):
    shop = Shop.open(spark, str(tmp_path))
    for day in ("007", "008"):
        df = spark.range(1).withColumn("day", lit(day))
        shop = shop.publish(
            shop.root, append={"rows": Output(df, partition_by=["day"])}
        )
    assert values(shop.table("rows"), "day") == ["007", "008"]


def test_superseded_paths_are_listed_but_not_deleted(spark, tmp_path):
    first = Shop.open(spark, str(tmp_path)).publish(
        str(tmp_path), {"rows": spark.range(1)}
    )
    second = first.publish(first.root, {"rows": spark.range(2)})
    assert first.superseded_paths() == []
    assert second.superseded_paths() == first.paths("rows")
    assert Shop.open(spark, first.root, version=1).table("rows").count() == 1


def test_missing_table_error_includes_table_name(spark, tmp_path):
    shop = Shop.open(spark, str(tmp_path))
    assert shop.table_or_empty("shop_orders").isEmpty()
    with pytest.raises(LookupError, match="shop_orders"):
        shop.table("shop_orders")


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = get_checkpoint_dir(spark).removeprefix("file:")
    assert all(
        checkpoint_dir in path for path in materialize(spark.range(3)).inputFiles()
    )


def test_cluster_requires_checkpoint_dir():
    mock_spark = MagicMock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(mock_spark)


@pytest.mark.parametrize("database_style", [False, True])
def test_csv_round_trip_preserves_edge_case_strings(spark, tmp_path, database_style):
    rows = [(text, [text, None, text], text) for text in [*EDGE_CASE_STRINGS, None]]
    rows += [
        ("no elements", [], None),
        ("no list", None, ""),
        ("one empty", [""], None),
    ]
    df = spark.createDataFrame(rows, "first string, list array<string>, last string")
    export_csv(df, str(tmp_path / "csv"), database_style)
    restored = import_csv(spark, str(tmp_path / "csv"), df.schema, database_style)
    assert_same_rows(restored, collect_rows(df))


@pytest.mark.parametrize("table", ["shop_orders", "shop_products", "shop_requests"])
def test_csv_round_trip_preserves_tables_across_time_zones(
    spark, messy, tmp_path, settings, table
):
    df = Shop.open(spark, messy).table(table)
    settings({"spark.sql.session.timeZone": "Europe/Paris"})
    export_csv(df, str(tmp_path / "csv"), database_style=True)
    settings({"spark.sql.session.timeZone": "Asia/Tokyo"})
    assert_same_rows(
        import_csv(spark, str(tmp_path / "csv"), TABLES[table], True), collect_rows(df)
    )


def test_import_csv_reads_database_dump(spark, tmp_path, settings):
    settings({"spark.sql.session.timeZone": "Asia/Tokyo"})
    (tmp_path / "dump.csv").write_text(
        "tags,shown,at,note\n"
        '"{""a, b"",NULL,c,""NULL"",""\\""""}",t,2025-06-15 08:00:00.5,""\n'
        "{},f,,\n"
    )
    schema = "tags array<string>, shown boolean, at timestamp, note string"
    restored = import_csv(spark, str(tmp_path), schema, database_style=True)
    assert values(restored, "shown", "tags", "at", "note") == [
        (False, [], None, None),
        (
            True,
            ["a, b", None, "c", "NULL", '"'],
            datetime(2025, 6, 15, 8, 0, 0, 500_000),
            "",
        ),
    ]


def test_jdbc_read_is_partitioned_by_id_range():
    spark = MagicMock()
    spark.read.jdbc.return_value.first.return_value = (5, 900)
    read_database_table(spark, "jdbc:example", "orders", connections=4)
    options = spark.read.jdbc.call_args.kwargs
    assert (options["lowerBound"], options["upperBound"], options["numPartitions"]) == (
        5,
        901,
        4,
    )


def test_product_tables_are_unioned_into_one_catalog(spark):
    main_df = spark.createDataFrame([(1, "adult")], "id int, store_type string")
    catalog = union_product_tables(
        {"products": main_df, "corner_products": spark.range(1, 2)}
    )
    assert values(catalog, "source_table", "id", "store_type", "name") == [
        ("corner_products", 1, None, None),
        ("products", 1, "adult", None),
    ]
