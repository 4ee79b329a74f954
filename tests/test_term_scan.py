"""Compare the term-matching automaton with a brute-force search."""

import re
from random import Random

from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from haberdash.catalog import search, term_scan
from haberdash.catalog.term_scan import find_terms, scan_for_terms
from haberdash.crosscheck import load_statement
from tests.support.tables import assert_same_rows, run_sql


def test_finds_overlapping_and_wildcard_terms():
    rng = Random(0)

    def make_word(alphabet: str, length_bound: int) -> str:
        return "".join(rng.choices(alphabet, k=rng.randrange(length_bound)))

    texts = [
        [make_word("aab.\n😀%", 12) for _ in range(rng.randrange(3))]
        for _ in range(300)
    ]
    terms = {make_word("aab.\n😀%_", 6) for _ in range(800)} - {""}
    matches = {term: rows.tolist() for term, rows in find_terms(terms, texts)}
    for term in terms:
        pattern = re.compile(
            re.escape(term).replace("%", ".*").replace("_", "."), re.DOTALL
        )
        expected = [
            row for row, fields in enumerate(texts) if any(map(pattern.search, fields))
        ]
        assert matches.get(term, []) == expected, term


def test_many_wildcards_do_not_cause_catastrophic_backtracking():
    matches = find_terms(["a%" * 40 + "b"], [["b" + "a" * 50_000]])
    assert [rows.tolist() for _, rows in matches] == [[]]


def test_results_are_independent_of_block_and_slice_size(spark, messy, monkeypatch):
    monkeypatch.setattr(term_scan, "BLOCK_LISTINGS", 20)
    monkeypatch.setattr(term_scan, "SLICE_BYTES", 1_000)
    expected = run_sql(messy, load_statement("storefront_search"))
    assert_same_rows(search.storefront_search(spark, messy), expected)


def test_tasks_emit_only_counts_and_top_k_matches(spark):
    products = spark.range(20_000).selectExpr(
        "'products' source_table",
        "id",
        "'Coat' name",
        "'' description",
        "1 price",
        "1 price_point",
    )
    listings = spark.range(50).selectExpr(
        "id listing",
        "if(id < 25, 'oat', '_') term",
        "struct(string(NULL) AS brand) filters",
        *(
            "0 price_from",
            "2 price_end",
            "false by_price",
            "false descending",
            "3 depth",
        ),
    )
    result = scan_for_terms(listings, products.withColumn("brand", lit("x")), 50)
    row_count, match_count = result.agg(count("*"), F.sum("count")).first()
    assert (
        match_count == 50 * 20_000
        and row_count <= 50 * 3 * spark.sparkContext.defaultParallelism
    )
