"""Tests for parallel reads of large CSV files and database restores from CSV dumps."""

import csv
import io
import re
from random import Random

import pytest
from pyspark.errors import PySparkException

from haberdash import Shop
from haberdash.maintenance import restore
from haberdash.maintenance.gate import DataQualityError
from haberdash.maintenance.restore import DUMPED_TABLES, restore_database
from haberdash.sources import csv_records, storage
from haberdash.sources.csv_records import read_records
from haberdash.sources.text_files import export_csv, import_csv
from tests.support.tables import arrow_schema, assert_same_rows, read_shop, values


def split_records_sequentially(text: str) -> list[str]:
    records, is_quoted = [""], False
    for character in text:
        is_quoted ^= character == '"'
        if character == "\n" and not is_quoted:
            records.append("")
        else:
            records[-1] += character
    return records if records[-1] else records[:-1]


def write_dump(dump_dir, **records_by_table: str) -> str:
    """Write one CSV per dumped table, containing its header and any given test records."""
    dump_dir.mkdir()
    for name, destination in DUMPED_TABLES.items():
        header = ",".join(arrow_schema(destination.table).names)
        text = f"{header}\n{records_by_table.get(name, '')}"
        (dump_dir / f"{name}.csv").write_bytes(text.encode(errors="surrogateescape"))
    return str(dump_dir)


@pytest.mark.parametrize("range_bytes", [1, 2, 3, 7, 50, 333, 10_000])
def test_parallel_read_matches_sequential_read_for_any_range_size(
    spark, tmp_path, settings, range_bytes
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "5"})
    spark.conf.set("spark.sql.files.maxPartitionNum", 6)
    rng = Random(range_bytes)
    texts = {"empty.csv": ""}
    for name, ending in (("a.csv", ""), ("b.csv", "\n")):
        text = "".join(
            rng.choices(['"', '""', "\n", "\n", "\r\n", ",", "é😀", "text"], k=200)
        )
        texts[name] = text + '"' * (text.count('"') % 2) + "end" + ending
    for name, text in texts.items():
        (tmp_path / name).write_bytes(text.encode())
    try:
        actual = read_records(spark, [str(tmp_path)], range_bytes)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionNum")
    expected = [
        (name, *entry)
        for name in texts
        for entry in enumerate(split_records_sequentially(texts[name]))
    ]
    assert values(actual, "file", "record_no", "record") == expected


def test_parallel_read_handles_multiline_values_that_resemble_records(spark, tmp_path):
    rows = [
        (n, f'"{n}",x\n{n + 1},"fake"\r\n' * (n % 7) + "end") for n in range(20_000)
    ]
    buffer = io.StringIO(newline="")
    csv.writer(buffer).writerows([("id", "note"), *rows])
    (tmp_path / "dump.csv").write_bytes(buffer.getvalue().encode())
    restored = import_csv(
        spark, str(tmp_path), "id int, note string", range_bytes=100_000
    )
    assert values(restored, "id", "note") == rows
    assert len(restored.inputFiles()) > 16


def test_header_mismatch_malformed_record_and_unclosed_quote_raise(
    spark, tmp_path, monkeypatch
):
    (tmp_path / "dump.csv").write_text(
        'id,note\n1,fine\nx,"open\n' + "2,swallowed\n" * 50
    )
    with pytest.raises(ValueError, match="instead of"):
        import_csv(spark, str(tmp_path), "note string, id int")
    with pytest.raises(PySparkException, match="bad_shape in record 2 of dump.csv"):
        import_csv(spark, str(tmp_path), "id int, note string").collect()
    monkeypatch.setattr(csv_records, "LONGEST_RECORD", 100)
    with pytest.raises(ValueError, match="record 2 of dump.csv opens a quote"):
        read_records(spark, [str(tmp_path)])


def test_restore_overwrites_dumped_tables_but_not_other_stores(
    spark, messy, make_shop, tmp_path
):
    source = Shop.open(spark, messy)
    tables = read_shop(messy)
    for name, destination in DUMPED_TABLES.items():
        df = source.table(destination.table)
        df = (
            df.filter(df[destination.column] == destination.value)
            if destination.column
            else df
        )
        export_csv(df.coalesce(1), str(tmp_path / name), database_style=True)
        (part_file,) = (tmp_path / name).glob("part-*")
        (tmp_path / f"{name}.csv").write_bytes(part_file.read_bytes())

    other_products = [
        row for row in tables["shop_products"] if row["source_table"] != "products"
    ]
    stale_row = {"id": 99_999, "source_table": "products"}
    target = make_shop(
        shop_products=[*other_products, stale_row], shop_orders=[{"id": 99_999}]
    )
    for _ in range(2):
        shop = restore_database(
            spark, str(tmp_path), target, strict=True, range_bytes=20_000
        )
    for table in {destination.table for destination in DUMPED_TABLES.values()}:
        assert_same_rows(shop.table(table), tables[table])
    counters = dict(values(shop.table("id_counters"), "source_table", "next_id"))
    assert (
        counters["orders"] == max(values(tables["shop_orders"], "id")) + 1
        and len(counters) == 8
    )


def test_bad_records_are_quarantined_verbatim_or_fail_strict_restore(spark, tmp_path):
    # These records are corrupted on purpose.
    records = {
        '1,"Hats\n2,Caps,",': "restored",
        "2,Coats,,extra": "bad_shape",
        "n/a,Shoes,": "bad_value",
        ",No id,": "bad_value",
        '1,"Hats ""again""",\r': "duplicate",
        '2,Coats,""': "restored",
        "": "bad_shape",
        "8,Latin \udce9,": "bad_value",
        '9,Open,,"': "bad_shape",
    }
    dump_dir = write_dump(
        tmp_path / "dump",
        categories="\n".join(records),
        users='1,sam,sam@example.com,,,t,"{""email"": tru",\n2,kim,kim@example.com,,,maybe,,\n',
        reviews="1,favorite,,,,,,,\n",
    )
    with pytest.raises(DataQualityError, match="10 records"):
        restore_database(spark, dump_dir, str(tmp_path), strict=True)
    assert Shop.open(spark, str(tmp_path)).version == 0

    shop = restore_database(spark, dump_dir, str(tmp_path))
    restored = values(shop.categories, "id", "name", "description")
    assert restored == [(1, "Hats\n2,Caps,", None), (2, "Coats", "")]
    quarantined = shop.table("restore_quarantine").filter("table_name = 'categories'")
    quarantined = quarantined.withColumn("record", quarantined.record.cast("binary"))
    assert values(quarantined, "record_no", "record", "reason") == [
        (record_no, record.encode(errors="surrogateescape"), outcome)
        for record_no, (record, outcome) in enumerate(records.items(), start=1)
        if outcome != "restored"
    ]
    summary = values(
        shop.table("restore_summary"), "table_name", "restored", "refused", "next_id"
    )
    assert {("categories", 2, 7, 3), ("users", 0, 2, 1), ("orders", 0, 0, 1)} < set(
        summary
    )


def test_restore_deduplicates_without_broadcasting_all_keys(
    spark, tmp_path, monkeypatch, plan_of
):
    def materialize_spy(df):
        plans.append(plan_of(df))
        return storage.materialize(df)

    plans, ids = [], [*range(1, 101), 7, 50, 7]
    monkeypatch.setattr(restore, "materialize", materialize_spy)
    dump_dir = write_dump(
        tmp_path / "dump",
        categories="".join(
            f"{id},Hats {pos},\n" for pos, id in enumerate(ids, start=1)
        ),
        reviews="7,review,,,,,,,\n",
    )
    shop = restore_database(spark, dump_dir, str(tmp_path))

    assert shop.spark is spark
    assert values(shop.categories, "id", "name") == [
        (n, f"Hats {n}") for n in range(1, 101)
    ]
    quarantined = values(
        shop.table("restore_quarantine"), "table_name", "record_no", "reason"
    )
    assert quarantined == [
        ("categories", record_no, "duplicate") for record_no in (101, 102, 103)
    ]
    broadcasts = re.findall(
        r"(?s)BroadcastExchange.*?FileScan parquet \[(.*?)\]", "".join(plans)
    )
    assert broadcasts and not any(
        re.search(r"\bseq#.*\bid#", columns) for columns in broadcasts
    )


def test_partition_count_scales_with_input_size(spark, tmp_path, monkeypatch, settings):
    advisory_size_key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    settings({"spark.sql.shuffle.partitions": "3", advisory_size_key: "1k"})
    monkeypatch.setattr(storage, "SPLIT_BYTES", 100)
    for num_splits in (1, 5, 50):
        path = tmp_path / f"{num_splits}.csv"
        path.write_text("1\n" * 50 * num_splits)
        session = storage.session_with_bounded_splits(
            spark, [str(path), f"{tmp_path}/absent.csv"]
        )
        assert session.read.text(str(path)).rdd.getNumPartitions() == num_splits
        assert session.conf.get("spark.sql.shuffle.partitions") == str(
            max(3, num_splits)
        )
        assert session.conf.get(advisory_size_key) == "1024"
    assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
