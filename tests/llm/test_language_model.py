import math
import zlib
from collections import Counter, defaultdict
from itertools import pairwise
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import current_timestamp, xxhash64

from haberdash.llm import perplexity
from haberdash.llm.language_model import Sampler, train_language_model
from haberdash.llm.perplexity import score_documents
from haberdash.llm.queries import perplexity_report
from haberdash.llm.seating import sample_table_counts
from tests.llm.texts import (
    make_documents_df,
    lower,
    make_edge_case_documents,
    generate_text,
    stored,
    split_words,
)
from tests.support.tables import assert_same_rows, collect_rows, values

SAMPLER = Sampler(discount=0.6, concentration=2.0, burn_in=1, samples=3)
TRAINING_ROWS = [
    (n, generate_text(n, 40, 150) + " ba de fi go") for n in range(150)
] + [(None, None)] * 2


def tokenize(text: str | None) -> list[str]:
    return [*split_words(lower(text)), " "]


class Restaurant:
    """Reference Chinese restaurant process sampler that resamples one customer at a time."""

    def __init__(self, parent: "Restaurant | None", uniform_prob: float, rng: Random):
        self.parent = parent
        self.uniform = uniform_prob
        self.dice = rng
        self.tables = defaultdict(list)
        self.customers = 0
        self.occupied = 0

    def odds(self, word: str) -> list[float]:
        base_prob = self.parent.probability(word) if self.parent else self.uniform
        table_weights = [size - SAMPLER.discount for size in self.tables[word]]
        return [*table_weights, SAMPLER.opening(self.occupied) * base_prob]

    def probability(self, word: str) -> float:
        return sum(self.odds(word)) / (self.customers + SAMPLER.concentration)

    def change(self, word: str, delta: int) -> None:
        tables = self.tables[word]
        weights = self.odds(word) if delta > 0 else tables
        (table_idx,) = self.dice.choices(range(len(weights)), weights)
        sizes = [size + delta * (i == table_idx) for i, size in enumerate([*tables, 0])]
        self.tables[word] = [size for size in sizes if size]
        self.customers += delta
        if len(self.tables[word]) != len(tables):
            self.occupied += delta
            if self.parent:
                self.parent.change(word, delta)


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(make_documents_df(spark, TRAINING_ROWS), SAMPLER)


@pytest.mark.parametrize("discount", [0.3, 0.8])
@pytest.mark.parametrize("customers", [1, 2, 7, 128, 129, 3_000])
@pytest.mark.parametrize("pull", [0.01, 3.0, 80.0, 1e5])
def test_table_counts_follow_stirling_distribution(discount, customers, pull):
    log_weights = np.zeros(1)
    for n_seated in range(1, customers):
        log_existing = log_weights + np.log(
            n_seated - discount * np.arange(1, n_seated + 1)
        )
        log_weights = np.logaddexp(
            np.append(log_existing, -np.inf),
            np.append(-np.inf, log_weights + math.log(pull)),
        )
    counts = np.arange(1, customers + 1)
    weights = np.exp(log_weights - log_weights.max())
    mean = np.average(counts, weights=weights)
    std = np.average((counts - mean) ** 2, weights=weights) ** 0.5
    rng = np.random.default_rng(0)
    samples = sample_table_counts(
        np.full(4_000, customers), np.full(4_000, pull), discount, rng
    )
    assert samples.mean() == pytest.approx(mean, abs=0.25 * std + 0.01)
    assert samples.std() == pytest.approx(std, rel=0.1, abs=0.03)
    exact_sampler = Sampler(discount, exact_customers=None)
    samples = exact_sampler.seat(np.full(2_000, customers), np.full(2_000, pull), rng)
    assert samples.mean() == pytest.approx(mean, abs=0.1 * std + 0.001)


def test_parallel_sampler_matches_reference_sampler(spark, model):
    rng = Random(0)
    bigrams = [p for _, t in TRAINING_ROWS for p in pairwise([" ", *tokenize(t)])]
    parent = Restaurant(None, 1 / (len({word for _, word in bigrams}) + 1), rng)
    contexts = defaultdict(lambda: Restaurant(parent, 0.0, rng))
    held_out = [
        (n, generate_text(1_000 + n, 100, 170) + " ba de fi go") for n in range(10)
    ]
    held_out_bigrams = [list(pairwise([" ", *tokenize(text)])) for _, text in held_out]
    samples = []
    for sweep in range(25):
        for context, word in bigrams:
            if sweep:
                contexts[context].change(word, -1)
            contexts[context].change(word, 1)
        samples.append(
            [[contexts[u].probability(w) for u, w in doc] for doc in held_out_bigrams]
        )
    expected = np.log10(np.mean(samples[15:], axis=0)).sum(axis=1)

    scores = values(
        score_documents(make_documents_df(spark, held_out), model), "doc_id", "score"
    )
    assert [score for _, score in scores] == pytest.approx(expected, rel=0.005)
    assert model.parents[-1].customers == pytest.approx(parent.customers, rel=0.05)
    assert parent.customers > 1.1 * len(set(bigrams))


def test_edge_case_scores_are_independent_of_batching(
    spark, model, monkeypatch, many_tasks
):
    docs_df = make_documents_df(spark, make_edge_case_documents())
    baseline = values(score_documents(docs_df, model), "doc_id", "n_tokens", "score")
    expected = Counter(
        (doc_id, len(tokenize(text))) for doc_id, text in make_edge_case_documents()
    )
    assert Counter(row[:2] for row in baseline) == expected
    assert all(-math.inf < score < 0 for _, _, score in baseline)
    monkeypatch.setattr(perplexity, "BLOCK_BYTES", 100)
    monkeypatch.setattr(perplexity, "_LANE_BYTES", 20_000)
    assert (
        values(score_documents(docs_df, model, 3), "doc_id", "n_tokens", "score")
        == baseline
    )


def test_scores_are_stable_under_nondeterministic_partitioning(spark, model):
    docs_df = make_documents_df(spark, TRAINING_ROWS)
    repartitioned_df = docs_df.repartition(4, xxhash64("doc_id", current_timestamp()))
    expected, actual = (
        collect_rows(score_documents(df, model)) for df in (docs_df, repartitioned_df)
    )
    assert_same_rows(actual, expected)


def test_report_baseline_is_exact_and_model_beats_it_on_held_out_data(spark, sample):
    doc_tokens = {
        row["doc_id"]: tokenize(row["text"]) for row in stored(sample, "documents")
    }
    held_out = {
        doc_id for doc_id in doc_tokens if zlib.crc32(str(doc_id).encode()) % 5 == 1
    }
    counts = Counter(
        token for doc_id in doc_tokens.keys() - held_out for token in doc_tokens[doc_id]
    )
    total = counts.total()
    report = collect_rows(perplexity_report(spark, sample))
    assert values(report, "doc_id") == sorted(doc_tokens)
    for row in report:
        freqs = [counts[token] for token in doc_tokens[row["doc_id"]]]
        base_score = sum(
            math.log10((c + 0.5) / (total + 0.5 * (len(counts) + 1))) for c in freqs
        )
        assert row["base_score"] == pytest.approx(base_score, rel=1e-12)
        expected = row["doc_id"] in held_out, len(freqs), np.count_nonzero(freqs), total
        assert (
            row["held_out"],
            row["n_tokens"],
            row["n_known"],
            row["train_tokens"],
        ) == expected
    assert (
        sum(row["score"] - row["base_score"] for row in report if row["held_out"]) > 0
    )


def test_handles_empty_input(spark, model):
    empty_df = make_documents_df(spark, [])
    assert score_documents(empty_df, model).count() == 0
    empty_model = train_language_model(empty_df, Sampler(burn_in=0, samples=1))
    scored_df = score_documents(
        make_documents_df(spark, [(1, "all unknown")]), empty_model
    )
    assert values(scored_df, "n_tokens", "n_known", "base_score", "score") == [
        (3, 0, 0.0, 0.0)
    ]
