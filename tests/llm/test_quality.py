import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from haberdash.llm.corpus import read_table
from haberdash.llm.quality import (
    QualityModel,
    assess_quality,
    calibrate_model,
    drop_low_quality,
    train_quality_model,
)
from haberdash.llm.quality_features import BUCKET_BITS
from haberdash.llm.queries import quality_report
from tests.llm.texts import (
    make_documents_df,
    make_edge_case_documents,
    generate_text,
    stored,
    make_df,
    split_words,
)
from tests.support.tables import assert_same_rows, collect_rows, values

NEUTRAL_MODEL = QualityModel(np.zeros(1 << BUCKET_BITS, np.float32), 0.0)
LABELS_SCHEMA = "doc_id bigint, quality int"


def counted(doc_id: int | None, text: str | None) -> dict:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + n
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(5)
    }
    return {
        "doc_id": doc_id,
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 10
        or 100 * len(repeated_positions) > 20 * len(words),
    }


def test_report_matches_brute_force_counts(spark, sample):
    expected = [
        counted(row["doc_id"], row["text"]) for row in stored(sample, "documents")
    ]
    assert_same_rows(quality_report(spark, sample).select(*expected[0]), expected)


def test_edge_case_rows_and_rule_thresholds(spark):
    filler = " ".join(f"w{n}" for n in range(40))
    rows = make_edge_case_documents() + [
        (1, f"a b c d e {filler} a b c d e"),
        (2, f"a b c d e {filler[3:]} a b c d e"),
        (3, "x x x x x x"),
        (4, "a b c d e A b c d e"),
        (5, "<p>\n\n \n \n<p>\n<p> \n<p>"),
    ]
    expected = [counted(*row) for row in rows]
    expected = [{**row, "kept": not row["base_failed"]} for row in expected]
    assert [row["kept"] for row in expected[-5:]] == [True, False, False, True, False]
    assessed_df = assess_quality(make_documents_df(spark, rows), NEUTRAL_MODEL)
    assert_same_rows(assessed_df.select(*expected[0]), expected)


def test_classifier_is_accurate_on_holdout_set(spark, sample):
    corpus_dir = sample.replace("sf0.01", "sf0.1")
    documents_df, labels_df = (
        read_table(spark, corpus_dir, name) for name in ("documents", "labels")
    )
    is_holdout = col("doc_id") % 3 == 0
    model = train_quality_model(
        documents_df, labels_df.filter(~is_holdout), max_rows=1_500
    )
    assessed_df = assess_quality(documents_df.filter(is_holdout), model).join(
        labels_df, "doc_id"
    )
    classified_rows = [
        row for row in collect_rows(assessed_df) if not row["base_failed"]
    ]
    positives_kept, negatives_kept = (
        [row["kept"] for row in classified_rows if row["quality"] == label]
        for label in (1, 0)
    )
    assert (
        np.mean(positives_kept) > 0.99
        and len(negatives_kept) > 50
        and np.mean(negatives_kept) < 0.05
    )
    assert (
        np.mean([(row["probability"] - row["quality"]) ** 2 for row in classified_rows])
        < 0.01
    )


def test_calibration_recovers_true_logistic_parameters():
    rng = np.random.default_rng(0)
    margins = rng.normal(0, 4, 20_000)
    labels = rng.random(len(margins)) < 1 / (1 + np.exp(-(0.5 * margins - 1)))
    model = calibrate_model(QualityModel(np.ones(1), 0.0), margins, labels)
    assert (model.weights[0], model.intercept) == pytest.approx((0.5, -1), abs=0.06)


def test_single_class_labels_fall_back_to_rule_filtering(spark):
    documents_df = make_documents_df(
        spark,
        [
            (1, generate_text(1)),
            (2, generate_text(2)),
            (3, "short"),
            (None, generate_text(4)),
        ],
    )
    labels_df = make_df(
        spark, [(1, 0), (2, 0), (2, 1), (3, None), (None, 1), (77, 1)], LABELS_SCHEMA
    )
    filtered_df = drop_low_quality(
        documents_df, train_quality_model(documents_df, labels_df)
    )
    assert (
        values(filtered_df, "doc_id") == [None, 1, 2]
        and filtered_df.columns == documents_df.columns
    )


def test_empty_input_returns_no_rows(spark):
    documents_df = make_documents_df(spark, [])
    model = train_quality_model(documents_df, make_df(spark, [], LABELS_SCHEMA))
    assert assess_quality(documents_df, model).count() == 0
