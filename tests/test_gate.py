"""Tests for data quality rules that are evaluated during a write and can block publishing."""

import pytest
from pyspark.sql.functions import lit

from haberdash import Shop
from haberdash.maintenance.gate import DataQualityError, validate_and_publish
from haberdash.operators.changes import conform_to_schema
from haberdash.sources.schemas import TABLES
from haberdash.sources.shop import Output
from tests.support.tables import values


def feedback(spark, *rows: tuple):
    df = spark.createDataFrame(list(rows), "id bigint, kind string, rating int")
    return conform_to_schema(df, TABLES["product_feedback"])


def test_null_in_required_column_blocks_publishing_all_tables(spark, tmp_path):
    df = feedback(spark, (1, "review", 5), (2, None, 5))
    tables = {"product_feedback": df, "sound": spark.range(1)}
    with pytest.raises(
        DataQualityError, match="^1 in product_feedback break null:kind$"
    ):
        validate_and_publish(Shop.open(spark, str(tmp_path)), str(tmp_path), tables)
    assert Shop.open(spark, str(tmp_path)).version == 0


def test_check_violations_block_append_only_above_tolerance(spark, make_shop):
    shop = Shop.open(
        spark, make_shop(product_feedback=[{"id": 1, "kind": "review", "rating": 9}])
    )
    df = feedback(
        spark, *((id, "review", rating) for id, rating in enumerate([0, 1, 5, None], 2))
    )
    appended = {"product_feedback": Output(df, partition_by=["kind"])}
    with pytest.raises(DataQualityError, match="check:rating"):
        validate_and_publish(shop, shop.root, appended=appended, tolerated_share=0.24)
    result = validate_and_publish(
        shop, shop.root, appended=appended, tolerated_share=0.25
    )
    counts = {
        metric.rule: (metric.rows_written, metric.rows_broken)
        for metric in result.readings
    }
    assert counts == {"null:id": (4, 0), "null:kind": (4, 0), "check:rating": (4, 1)}
    assert values(result.shop.feedback, "id") == [1, 2, 3, 4, 5]


def test_write_and_validation_run_in_single_pass(spark, tmp_path):
    row_counter = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            row_counter.add(len(batch))
            yield batch

    df = (
        spark.range(1000)
        .mapInArrow(count_rows, "id bigint")
        .withColumn("name", lit("Brand"))
    )
    result = validate_and_publish(
        Shop.open(spark, str(tmp_path)), str(tmp_path), {"brands": df}
    )
    assert row_counter.value == result.readings[0].rows_written == 1000
