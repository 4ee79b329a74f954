import math
from collections import Counter

import pytest

from haberdash.llm.mixing import MixTarget, mix_sources, plan_mixture
from haberdash.llm.queries import mixture_schedule
from tests.llm.texts import (
    make_documents_df,
    make_edge_case_documents,
    generate_text,
    stored,
    split_words,
)
from tests.support.tables import assert_same_rows, collect_rows

SOURCE_SIZES = {"web": 900, "books": 120, None: 40, "code": 20}


@pytest.fixture(scope="module")
def skewed(spark):
    sources = [source for source, size in SOURCE_SIZES.items() for _ in range(size)]
    rows = [
        (n, generate_text(n, 5 + n % 30), source) for n, source in enumerate(sources)
    ]
    return make_documents_df(spark, rows, ", source string")


@pytest.fixture(scope="module")
def mixture(skewed):
    plan = plan_mixture(skewed, MixTarget(0.9, 1.0, 20.0), block_tokens=200)
    return plan.exponent, collect_rows(plan.sources), collect_rows(plan.draws)


def test_exponent_achieves_target_entropy(mixture):
    exponent, sources, _ = mixture
    powers = [source["tokens"] ** exponent for source in sources]
    weights = [source["weight"] for source in sources]
    assert weights == pytest.approx([power / sum(powers) for power in powers])
    assert -sum(w * math.log(w) for w in weights) == pytest.approx(
        0.9 * math.log(4), abs=1e-5
    )


def test_each_source_has_contiguous_offsets_and_meets_token_budget(mixture):
    _, sources, draws = mixture
    for source in sources:
        offset, source_draws = 0, [
            draw for draw in draws if draw["source"] == source["source"]
        ]
        for draw in sorted(source_draws, key=lambda draw: draw["offset"]):
            assert (
                draw["offset"] == offset and draw["epoch"] == offset // source["tokens"]
            )
            offset += draw["tokens"]
        assert abs(offset - source["budget"]) <= 35 / 2
        draw_counts = Counter(draw["document"]["doc_id"] for draw in source_draws)
        assert max(draw_counts.values()) - min(draw_counts.values()) <= 1


def test_documents_are_reshuffled_each_epoch(mixture):
    code_draws = sorted(
        (d for d in mixture[2] if d["source"] == "code"), key=lambda d: d["offset"]
    )
    first, second = (
        [d["document"]["doc_id"] for d in code_draws if d["epoch"] == e] for e in (0, 1)
    )
    assert (
        sorted(first) == sorted(second) and first != second and first != sorted(first)
    )


def test_max_epochs_overrides_target_evenness(skewed):
    mixed_df = mix_sources(skewed, MixTarget(evenness=1.0, budget=1.0, max_epochs=3.0))
    draw_counts = Counter((row.source, row.doc_id) for row in mixed_df.collect())
    assert [
        count for (source, _), count in draw_counts.items() if source == "code"
    ] == [3] * 20
    assert max(draw_counts.values()) == 3 and mixed_df.columns == skewed.columns


def test_proportional_weights_preserve_edge_case_rows(spark):
    rows = [
        (*row, ["a", None, ""][len(row[1] or "") % 3])
        for row in make_edge_case_documents()
    ]
    docs_df = make_documents_df(spark, rows, ", source string")
    assert_same_rows(
        mix_sources(docs_df, MixTarget(0.0, 1.0, 1.0)), collect_rows(docs_df)
    )


def test_empty_input_returns_no_rows(spark):
    assert mix_sources(make_documents_df(spark, [], ", source string")).count() == 0


def test_rejects_budget_exceeding_max_epochs():
    with pytest.raises(ValueError):
        MixTarget(budget=3.0, max_epochs=2.0)


def test_schedule_meets_corpus_token_budget(spark, sample):
    token_counts = {
        row["doc_id"]: len(split_words(row["text"])) + 1
        for row in stored(sample, "documents")
    }
    draws = collect_rows(mixture_schedule(spark, sample))
    assert all(draw["tokens"] == token_counts[draw["doc_id"]] for draw in draws)
    assert sum(d["tokens"] for d in draws) == pytest.approx(
        sum(token_counts.values()), rel=0.03
    )

    tokens_by_source = Counter()
    for row in stored(sample, "documents"):
        tokens_by_source[row["source"]] += token_counts[row["doc_id"]]

    def entropy(exponent: float) -> float:
        powers = [size**exponent for size in tokens_by_source.values()]
        return -sum(
            power / sum(powers) * math.log(power / sum(powers)) for power in powers
        )

    target_entropy = (entropy(0) + entropy(1)) / 2
    best_exponent = min(
        (step / 1000 for step in range(1001)),
        key=lambda e: abs(entropy(e) - target_entropy),
    )
    assert 0.5 < best_exponent < 0.9 and draws[0]["exponent"] == pytest.approx(
        best_exponent, abs=0.001
    )
    assert any(draw["epoch"] for draw in draws)
