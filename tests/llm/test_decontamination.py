import re

import pytest

from haberdash.llm import decontamination
from haberdash.llm.decontamination import drop_contaminated, measure_contamination
from haberdash.llm.queries import contamination_report, get_duckdb_sql
from tests.llm.texts import (
    make_documents_df,
    lower,
    make_edge_case_documents,
    generate_text,
    run_sql,
    make_df,
    with_conflicting_columns,
)
from tests.support.tables import assert_same_rows, values

QUESTION = "Which of these twelve words comes first, and which one comes last?"


def make_benchmark_df(spark, items):
    return with_conflicting_columns(
        make_df(spark, items, "item_id bigint, text string")
    )


def brute_force_contamination(rows, items) -> list[dict]:
    def tokenize(text):
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text)))

    ngram_index = {}
    for item_id, words in ((item_id, tokenize(text)) for item_id, text in items):
        for start in range(max(len(words) - 9, bool(words))):
            ngram_index.setdefault(words[start : start + 10], set()).add(item_id)
    expected = []
    for doc_id, words in ((doc_id, tokenize(text)) for doc_id, text in rows):
        hit_positions, matched_ids = set(), set()
        for size in {len(ngram) for ngram in ngram_index}:
            for start in range(len(words) - size + 1):
                if words[start : start + size] in ngram_index:
                    hit_positions.update(range(start, start + size))
                    matched_ids |= ngram_index[words[start : start + size]]
        ids = sorted(matched_ids, key=lambda item_id: item_id or 0)
        expected.append(
            dict(
                doc_id=doc_id,
                n_words=len(words),
                n_hit=len(hit_positions),
                item_ids=ids,
            )
        )
    return expected


def test_report_matches_reference_sql(spark, sample):
    expected = run_sql(sample, get_duckdb_sql("contamination_report"))
    assert any(row["contaminated"] for row in expected)
    assert_same_rows(contamination_report(spark, sample), expected)


@pytest.mark.parametrize("filter_slots", [1, 1 << 21])
def test_contamination_matches_brute_force_on_edge_cases(
    spark, monkeypatch, filter_slots
):
    monkeypatch.setattr(decontamination, "_FILTER_SLOTS", filter_slots)
    items = [(n, generate_text(n, 3 + n % 12, 3)) for n in range(1, 30)]
    items += [(40, None), (41, "?!"), (42, "ONE"), (43, "σοφοσ"), (44, "ΣΟΦΟΣ-😀")]
    items += [
        (None, generate_text(3)),
        (45, generate_text(3)),
        (45, generate_text(3)),
        (46, QUESTION),
    ]
    rows = make_edge_case_documents() + [
        (n, generate_text(100 + n, n % 40, 3)) for n in range(120)
    ]
    rows += [
        (200, QUESTION.upper().replace(" ", "_\n")),
        (201, QUESTION[9:]),
        (202, QUESTION[15:]),
    ]
    actual_df = measure_contamination(
        make_documents_df(spark, rows), make_benchmark_df(spark, items)
    )
    assert_same_rows(actual_df, brute_force_contamination(rows, items))


def test_drops_only_documents_with_full_ngram_match(spark):
    shuffled = " ".join(sorted(QUESTION.split()))
    rows = [(1, f"Quiz: {QUESTION}"), (1, shuffled), (2, QUESTION[15:])]
    docs_df = make_documents_df(spark, [*rows, (None, QUESTION), (3, None)])
    cleaned_df = drop_contaminated(docs_df, make_benchmark_df(spark, [(1, QUESTION)]))
    assert (
        values(cleaned_df, "doc_id") == [1, 2, 3]
        and cleaned_df.columns == docs_df.columns
    )


def test_handles_empty_input(spark):
    rows = [(1, QUESTION)]
    assert (
        measure_contamination(
            make_documents_df(spark, []), make_benchmark_df(spark, rows)
        ).count()
        == 0
    )
    assert (
        drop_contaminated(
            make_documents_df(spark, rows), make_benchmark_df(spark, [])
        ).count()
        == 1
    )
