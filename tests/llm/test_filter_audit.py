"""Test radix trie duplicate detection and check the filter audit against every filter order."""

import re
from bisect import bisect_right
from collections import Counter
from itertools import permutations
from random import Random

import pytest
from pyspark.sql.functions import length, lit, spark_partition_id

from haberdash.llm.filter_audit import audit_filters
from haberdash.llm.queries import get_duckdb_sql, filter_interactions
from haberdash.llm.text_tries import (
    RadixTrie,
    flag_exact_duplicates,
    compute_range_boundaries,
)
from tests.llm.texts import (
    make_documents_df,
    make_edge_case_documents,
    generate_text,
    run_sql,
    spell,
    make_df,
    split_words,
)
from tests.support.tables import assert_same_rows, values

LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"


def is_copy(doc_id: int | None, text: str | None, rows: list[tuple]) -> bool:
    matching_ids = (
        row_id for row_id, row_text, *_ in rows if (row_text or "") == (text or "")
    )
    return doc_id is not None and any(
        row_id is not None and row_id < doc_id for row_id in matching_ids
    )


def failed_filters(doc_id: int | None, text: str, rows: list[tuple]) -> set[str]:
    words = split_words(text)
    failures = {
        "A": len(words) < 100,
        "B": 100 * len(set(words)) < 80 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
        "D": re.search(r"[#$%&*|]", text),
        "E": is_copy(doc_id, text, rows),
    }
    return {filter_id for filter_id in failures if failures[filter_id]}


def expected_filter_audit(rows: list[tuple], labels: list[tuple]) -> list[dict]:
    good_ids, toxic_ids = (
        {row[0] for row in labels if row[i] == 1} - {None} for i in (1, 2)
    )
    results, shapley = [], Counter()
    for group in {lang or "" for _, _, lang in rows}:
        group_docs = [
            (doc_id, failed_filters(doc_id, text or "", rows))
            for doc_id, text, lang in rows
            if (lang or "") == group
        ]
        for order in map("".join, permutations("ABCDE")):
            remaining = group_docs
            for step, filter_id in enumerate(order, start=1):
                removed = [
                    doc_id for doc_id, failed in remaining if filter_id in failed
                ]
                remaining = [
                    (doc_id, failed)
                    for doc_id, failed in remaining
                    if filter_id not in failed
                ]
                shapley[group, filter_id] += len(removed)
                results.append(
                    {
                        "part": group,
                        "filter_order": order,
                        "step": step,
                        "kept": len(remaining),
                    }
                    | {
                        "removed": len(removed),
                        "redundant": sum(
                            filter_id in failed for _, failed in group_docs
                        )
                        - len(removed),
                        "unique_fails": sum(
                            failed == {filter_id} for _, failed in group_docs
                        ),
                        "good_lost": sum(doc_id in good_ids for doc_id in removed),
                        "toxic_lost": sum(doc_id in toxic_ids for doc_id in removed),
                    }
                )
    return [
        row | {"shapley": shapley[row["part"], row["filter_order"][row["step"] - 1]]}
        for row in results
    ]


def test_trie_tracks_min_id_when_texts_are_prefixes_of_each_other():
    rng, trie, min_ids = Random(0), RadixTrie(), {}
    rows = [
        (bytes(rng.choices(b"a\0", k=rng.randrange(9))), doc_id)
        for doc_id in range(600)
    ]
    rng.shuffle(rows)
    terminals = [trie.insert(text, doc_id) for text, doc_id in rows]
    for text, doc_id in rows:
        min_ids[text] = min(doc_id, min_ids.get(text, doc_id))
    assert [terminal.least for terminal in terminals] == [
        min_ids[text] for text, _ in rows
    ]


def test_trie_stores_common_prefix_once():
    trie = RadixTrie()
    for doc_id in range(10):
        trie.insert(b"x" * 100_000 + bytes([doc_id]), doc_id)
    assert trie.size < 110_000


@pytest.mark.parametrize("trie_bytes", [0, 1 << 20])
def test_flags_duplicates_regardless_of_trie_size(spark, trie_bytes):
    long_text = generate_text(0, 500)
    rows = make_edge_case_documents() + [
        (300 - n, long_text + "ab"[n % 2] * (n % 7)) for n in range(200)
    ]
    docs_df = make_documents_df(spark, rows)
    flagged_df = flag_exact_duplicates(docs_df, trie_bytes)
    expected = [{"doc_id": row[0], "is_copy": is_copy(*row, rows)} for row in rows]
    assert_same_rows(flagged_df.select("doc_id", "is_copy"), expected)
    assert {*flagged_df.columns, "text"} == set(docs_df.columns)


def test_range_boundaries_extend_past_common_prefix(spark):
    texts = [
        f"Dear customer, {generate_text(n, 8)}" if n % 2 else generate_text(n, 10)
        for n in range(4000)
    ]
    docs_df = make_documents_df(spark, list(enumerate(texts)))
    prefixes = compute_range_boundaries(
        docs_df.selectExpr("binary(text) AS text", "xxhash64(text) AS digest")
    )
    partition_sizes = Counter(
        bisect_right(prefixes, text.encode().hex().upper()) for text in texts
    )
    assert len(partition_sizes) == 8 and max(partition_sizes.values()) < 900
    assert (
        min(map(len, prefixes[1:]))
        < 20
        < 2 * len("Dear customer, ")
        < max(map(len, prefixes))
    )


def test_heavily_duplicated_text_does_not_skew_partitions(spark):
    rows = [(n, generate_text(n, 10) if n % 2 else "the same") for n in range(4000)]
    flagged_df = flag_exact_duplicates(make_documents_df(spark, rows)).withColumn(
        "task", spark_partition_id()
    )
    actual = values(flagged_df, "task", "is_copy")
    assert sum(is_duplicate for _, is_duplicate in actual) == 1999
    assert max(Counter(partition_id for partition_id, _ in actual).values()) < 800


def test_audit_matches_brute_force_for_every_filter_order(spark):
    rng = Random(2)

    def make_text() -> str:
        size = rng.choice([99, 100])
        repeats = rng.choice([0, 20, 21])
        words = " ".join(spell(max(i - repeats, 0)) for i in range(size))
        return rng.choice([str, str.upper])(words) + rng.choice(["", "", "|"])

    texts = [
        *make_edge_case_documents(),
        (1, "Abcdefghi😀"),
        (2, "Abcdefgh😀"),
        *((n, make_text()) for n in range(3, 90)),
    ]
    rows = [(*row, rng.choice(["en", "fr", "", None])) for row in texts]
    labels = [(rng.randrange(90), rng.choice([0, 1, None]), n % 2) for n in range(70)]
    labels.append((None, 1, 1))
    docs_df = make_documents_df(spark, rows, ", lang string")
    audit_df = audit_filters(docs_df, make_df(spark, labels, LABELS_SCHEMA))
    assert_same_rows(audit_df, expected_filter_audit(rows, labels))


def test_audit_supports_custom_filters_and_grouping(spark):
    docs_df = make_documents_df(spark, [(1, "a"), (2, "a"), (3, None)])
    filters = {"S": length("text") < 2}
    audit_df = audit_filters(
        docs_df, make_df(spark, [], LABELS_SCHEMA), filters, "C", lit("all")
    )
    assert values(audit_df, "filter_order", "step", "kept", "redundant", "shapley") == [
        ("CS", 1, 2, 0, 1),
        ("CS", 2, 1, 1, 3),
        ("SC", 1, 1, 0, 3),
        ("SC", 2, 1, 1, 1),
    ]
    with pytest.raises(ValueError, match="letter of its own"):
        audit_filters(docs_df, docs_df, filters, "S")


def test_empty_input_returns_no_rows(spark):
    docs_df = make_documents_df(spark, [], ", lang string")
    assert audit_filters(docs_df, make_df(spark, [], LABELS_SCHEMA)).collect() == []


def test_report_matches_reference_sql(spark, sample):
    expected = run_sql(sample, get_duckdb_sql("filter_interactions"))
    assert_same_rows(filter_interactions(spark, sample), expected)
