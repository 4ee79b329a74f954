import zlib
from collections import Counter, defaultdict
from itertools import accumulate
from random import Random

import pyarrow.parquet as pq
import pytest

from haberdash.llm.mixing import with_use_index
from haberdash.llm.queries import shard_manifest
from haberdash.llm.sharding import find_splitters, shard_documents, write_shards
from tests.llm.texts import (
    make_documents_df,
    make_edge_case_documents,
    generate_text,
    stored,
    make_df,
)
from tests.support.tables import collect_rows, values


def assert_balanced(rows: list[dict], n_shards: int, tolerance: float = 0.001) -> None:
    slots, sizes = defaultdict(list), Counter()
    for row in rows:
        slots[row["shard"]].append(row["slot"])
        sizes[row["shard"]] += row["size"]
    assert set(slots) <= set(range(n_shards))
    assert all(
        sorted(shard_slots) == list(range(len(shard_slots)))
        for shard_slots in slots.values()
    )
    target_size = sizes.total() / n_shards
    max_deviation = max(tolerance * target_size, max(row["size"] for row in rows) / 2)
    for shard in range(n_shards):
        assert (
            abs(sum(sizes[i] for i in range(shard)) - shard * target_size)
            <= max_deviation
        )


def test_manifest_lists_every_document_in_balanced_shards(spark, sample):
    manifest = collect_rows(shard_manifest(spark, sample))
    texts = [
        (row["doc_id"], row["text"].encode()) for row in stored(sample, "documents")
    ]
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in sorted(texts)
    ]
    assert values(manifest, "doc_id", "size", "text_crc32") == expected
    assert_balanced(manifest, 8)


@pytest.mark.parametrize("shards", [1, 3, 20])
def test_shards_stay_balanced_with_many_duplicate_texts(spark, shards):
    rows = [
        (n, generate_text(n, 5 + n % 20) if n % 3 else generate_text(0, 15))
        for n in range(6_000)
    ]
    sharded_df = shard_documents(make_documents_df(spark, rows), shards)
    assert_balanced(collect_rows(sharded_df.select("size", "shard", "slot")), shards)


def test_sharding_preserves_edge_case_rows_and_columns(spark):
    documents_df = make_documents_df(spark, make_edge_case_documents())
    sharded_rows = collect_rows(shard_documents(documents_df, 4))
    assert sorted(sharded_rows[0]) == sorted(documents_df.columns)
    assert Counter((row["doc_id"], row["text"]) for row in sharded_rows) == Counter(
        make_edge_case_documents()
    )
    assert_balanced(sharded_rows, 4)


def test_shards_are_written_in_slot_order_with_one_shuffle(spark, sample, tmp_path):
    sharded_df = shard_documents(spark.read.parquet(f"{sample}/documents.parquet"), 2)
    assert (
        sharded_df._jdf.queryExecution().executedPlan().toString().count("Exchange")
        == 1
    )
    write_shards(sharded_df, str(tmp_path / "shards"))
    for shard in range(2):
        files = sorted(tmp_path.glob(f"shards/shard={shard}/*.parquet"))
        slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert len(files) > 1 and slots == list(range(len(slots)))


def test_zero_tolerance_splitters_match_full_sort(spark):
    rng = Random(0)
    rows = sorted(
        (f"{rng.getrandbits(128):032X}", rng.randint(1, 999)) for _ in range(9_000)
    )
    offsets = list(accumulate((size for _, size in rows), initial=0))
    split_indices = [
        min(range(9_000), key=lambda i: abs(offsets[i] - offsets[-1] * n / 7))
        for n in range(7)
    ]
    actual = find_splitters(make_df(spark, rows, "key string, size bigint"), [0] * 7)
    assert actual == [(rows[i][0], i) for i in split_indices]


def test_repeated_documents_are_spread_across_shards(spark):
    repeated_df = with_use_index(
        make_documents_df(spark, [(n, generate_text(n, 9)) for n in range(200)] * 2)
    )
    assignments = values(
        shard_documents(repeated_df, 8, apart_by=["use"]), "doc_id", "use", "shard"
    )
    assert [use_index for _, use_index, _ in assignments] == [0, 1] * 200
    assert (
        sum(
            first[2] != second[2]
            for first, second in zip(assignments[::2], assignments[1::2])
        )
        > 150
    )


def test_empty_input_returns_no_rows(spark):
    assert shard_documents(make_documents_df(spark, []), 8).count() == 0
