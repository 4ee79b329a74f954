from random import Random

import pytest

from haberdash.llm.line_dedup import drop_repeated_lines, compute_keep_bitmaps
from haberdash.llm.queries import get_duckdb_sql, repeated_line_report
from tests.llm.texts import make_documents_df, lower, make_edge_case_documents, run_sql
from tests.support.tables import assert_same_rows, collect_rows, values

FOOTER = "All rights reserved by nobody in particular."


def test_report_matches_reference_sql(spark, sample):
    expected = run_sql(sample, get_duckdb_sql("repeated_line_report"))
    assert any(row["n_dropped"] for row in expected)
    assert_same_rows(repeated_line_report(spark, sample), expected)


def test_dedup_matches_brute_force_on_random_documents(spark):
    rng = Random(0)
    variants = (FOOTER, f" {FOOTER}", FOOTER.upper(), f" {FOOTER.upper()}")
    lines = [f"{variant}{n}" for n in range(25) for variant in variants]
    texts = [
        "\n".join(rng.choices([*lines, "", "short"], k=rng.randrange(6)))
        for _ in range(50)
    ]
    keys = [[lower(line.strip()) for line in text.split("\n")] for text in texts]

    def should_keep(key: str, doc_id: int) -> bool:
        matching_ids = [
            other_id for other_id, doc_keys in enumerate(keys) if key in doc_keys
        ]
        return len(key) < 40 or len(matching_ids) < 5 or doc_id == max(matching_ids)

    expected = [
        (
            n,
            "\n".join(
                line
                for line, key in zip(text.split("\n"), keys[n])
                if should_keep(key, n)
            ),
        )
        for n, text in enumerate(texts)
    ]
    cleaned_df = drop_repeated_lines(make_documents_df(spark, list(enumerate(texts))))
    assert values(cleaned_df, "doc_id", "text") == expected != list(enumerate(texts))


def test_dedup_requires_forty_code_points_and_five_documents(spark):
    short = "é" * 39
    long = "😀" * 40
    rare = "r" * 40
    rows = [
        (n, f"{short}\n {long}\r\n" + f"{rare}\n{rare}" * bool(n)) for n in range(5)
    ]
    rows += [(10 + n, f"{letter}{FOOTER}") for n, letter in enumerate("éééÉÉ")]
    drop_counts = values(
        drop_repeated_lines(make_documents_df(spark, rows)), "doc_id", "n_dropped"
    )
    assert [pair for pair in drop_counts if pair[1]] == [(0, 1), (1, 1), (2, 1), (3, 1)]


@pytest.mark.parametrize("bands", ["2", "100"])
def test_last_document_keeps_all_occurrences_of_shared_line(
    spark, many_tasks, settings, bands
):
    settings({"spark.sql.shuffle.partitions": bands})
    rows = [(n, f"{FOOTER}\n{n}\n\t{FOOTER.upper()}\n{FOOTER}\n") for n in range(300)]
    cleaned = values(
        drop_repeated_lines(make_documents_df(spark, rows)), "doc_id", "text", "n_lines"
    )
    assert cleaned == [*((n, f"{n}\n", 5) for n in range(299)), (*rows[-1], 5)]


def test_bitmap_is_run_length_encoded(spark):
    rows = [(0, "\n".join(["a", "b", *[FOOTER] * 50_000, "c", FOOTER])), (1, FOOTER)]
    bitmaps_df = compute_keep_bitmaps(make_documents_df(spark, rows), min_documents=2)
    assert values(bitmaps_df, "flips") == [[2, 50_002, 50_003, 50_004]]


def test_preserves_edge_case_rows_and_orders_null_ids_first(spark):
    repeated = [(None, FOOTER), (1, FOOTER), (1, FOOTER), (2, FOOTER)]
    docs_df = make_documents_df(spark, make_edge_case_documents() * 3 + repeated)
    cleaned = collect_rows(drop_repeated_lines(docs_df, min_documents=3))
    assert sorted(cleaned[0]) == sorted([*docs_df.columns, "n_dropped"])
    expected = make_edge_case_documents() * 3 + [
        (None, ""),
        (1, ""),
        (1, ""),
        (2, FOOTER),
    ]
    actual = [(row["doc_id"], row["text"]) for row in cleaned]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    assert {row["n_lines"] for row in cleaned if not row["text"]} == {1}


def test_empty_input_returns_no_rows(spark):
    assert drop_repeated_lines(make_documents_df(spark, [])).count() == 0
