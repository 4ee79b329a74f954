import hashlib
import math
import re
import tracemalloc
from random import Random

import numpy as np
import pytest

from haberdash.llm import pii_examples
from haberdash.llm.pii import (
    default_model,
    detect_pii,
    redact_pii,
    train_span_model,
)
from haberdash.llm.pii_examples import generate_synthetic_examples
from haberdash.llm.queries import personal_data_report
from haberdash.llm.semi_crf import (
    EntityCandidate,
    decode_best_segmentation,
    forward_backward,
    tag_lines,
)
from haberdash.llm.span_features import MAX_SEGMENT_TOKENS, CandidateSegments
from haberdash.llm.span_tokens import join_lines, iter_token_windows
from tests.llm.texts import make_documents_df, make_edge_case_documents, stored
from tests.support.tables import collect_rows, values

# Every address and number in this file is made up for the test.
REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def find_reference_matches(text: str | None) -> list[tuple[str, int, int]]:
    def is_valid(kind: str, candidate: str) -> bool:
        digits = re.findall("[0-9]", candidate)[::-1]
        luhn_digits = "".join(
            str(int(digit) * (1 + i % 2)) for i, digit in enumerate(digits)
        )
        if kind == "ip":
            return all(int(octet) <= 255 for octet in candidate.split("."))
        if kind == "card":
            return 16 <= len(digits) <= 19 and sum(map(int, luhn_digits)) % 10 == 0
        return kind == "email" or 8 <= len(digits) <= 15

    return [
        (kind, *match.span())
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(kind, match[0])
    ]


def test_report_includes_all_regex_matches_without_flagging_prose(spark, sample):
    texts = {row["doc_id"]: row["text"] for row in stored(sample, "documents")}
    report = collect_rows(personal_data_report(spark, sample))
    assert len(report) == len(texts) and any(row["n_email"] for row in report)
    for row in report:
        text = texts[row["doc_id"]]
        expected = [
            f"{kind}:{start}:{end}" for kind, start, end in find_reference_matches(text)
        ]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        assert sum(row[f"n_{kind}"] for kind in REFERENCE_PATTERNS) == len(expected)
        spans = set(filter(None, row["spans"].split(",")))
        assert spans >= set(expected)
        for _, start, end in (span.split(":") for span in spans - set(expected)):
            assert len(re.findall("[0-9]", text[int(start) : int(end)])) >= 10


def test_patterns_match_reference_regexes_on_edge_cases(spark):
    rng = Random(0)
    fragments = [
        *"a@@...-_+ \n(é😀",
        "1",
        "25",
        "256",
        "007",
        "b.c",
        "4111 1111 1111 1111",
        "+33 6 12",
    ]
    rows = make_edge_case_documents() + [
        (n, "".join(rng.choices(fragments, k=60))) for n in range(400)
    ]
    rows += [(500, "a@b.c_d@e.f 1.2.3.4.5.6.7.8 999.1.1.1.1")]
    actual = [
        (
            row["doc_id"],
            sorted(tuple(s.values())[:3] for s in row["spans"] if s["by_pattern"]),
        )
        for row in collect_rows(detect_pii(make_documents_df(spark, rows)))
    ]
    expected = [(doc_id, sorted(find_reference_matches(text))) for doc_id, text in rows]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_redacts_pii_missed_by_regexes(spark):
    cases = {
        "😀 Write to jo.doe@example.com.": "😀 Write to [EMAIL].",
        "jo [at] example [dot] org\nor 06 12 34 56 78": "[EMAIL]\nor [PHONE]",
        "call +1 (202) 555-0143 4111111111111111 now": "call [PHONE] [CARD] now",
        "from 192[.]0[.]2[.]17, paid with 4111-1111-1111-1112": "from [IP], paid with [CARD]",
        "call 0612345678 now": "call [PHONE] now",
    }
    non_pii = [
        "Version 2.0. of 2024-01-15 costs $1,250.00",
        "a" * 300_000 + "@",
        "7" * 300_000,
    ]
    non_pii += ["sizes 06 08 10 12 14", "ts 1718409600123456"]
    cases |= {text: text for text in [*non_pii, "", None]}
    docs_df = make_documents_df(spark, list(enumerate(cases)))
    redacted_df = redact_pii(docs_df)
    assert values(redacted_df, "doc_id", "text") == list(enumerate(cases.values()))
    assert redacted_df.columns == docs_df.columns


def test_tagger_is_accurate_on_held_out_examples():
    examples = generate_synthetic_examples(1_000, seed=99)
    expected = {
        (line_idx, span)
        for line_idx, (_, spans) in enumerate(examples)
        for span in spans
    }
    actual = set(tag_lines([text for text, _ in examples], default_model()))
    assert len(actual & expected) > 0.98 * max(len(actual), len(expected))


@pytest.mark.parametrize("seed", range(5))
def test_dynamic_programming_matches_brute_force_segmentation(seed):
    rng, size = np.random.default_rng(seed), 5
    spans = [
        (start, length)
        for start in range(size)
        for length in range(1, size - start + 1)
    ]
    scores = rng.normal(size=(len(spans), 2))
    transitions = rng.normal(size=(2, 2))

    def iter_paths(pos: int, prev_label: int | None):
        if pos == size:
            yield 0.0, [], []
            return
        yield from iter_paths(pos + 1, None)
        for span_idx, label in np.ndindex(scores.shape):
            if spans[span_idx][0] == pos:
                step_pairs = [] if prev_label is None else [(prev_label, label)]
                step_score = scores[span_idx, label] + sum(
                    transitions[pair] for pair in step_pairs
                )
                for score, entities, label_pairs in iter_paths(
                    sum(spans[span_idx]), label
                ):
                    yield step_score + score, [
                        (span_idx, label),
                        *entities,
                    ], step_pairs + label_pairs

    paths = list(iter_paths(0, None))
    normalizer = sum(math.exp(score) for score, _, _ in paths)
    marginals = np.zeros_like(scores)
    transition_counts = np.zeros_like(transitions)
    for score, entities, label_pairs in paths:
        for counts, indices in (
            (marginals, entities),
            (transition_counts, label_pairs),
        ):
            for idx in indices:
                counts[idx] += math.exp(score) / normalizer
    actual = forward_backward(
        np.zeros(len(spans), int), *np.array(spans).T, scores, transitions
    )
    assert actual[0] == pytest.approx(marginals) and actual[1] == pytest.approx(
        transition_counts
    )

    candidates = [
        (sum(spans[n]), spans[n][0], k, scores[n, k])
        for n, k in np.ndindex(scores.shape)
    ]
    best_path = [
        (spans[span_idx][0], sum(spans[span_idx]), label)
        for span_idx, label in max(paths)[1]
    ]
    entities = decode_best_segmentation(
        sorted(EntityCandidate(*fields, 0, 0) for fields in candidates), transitions
    )
    assert (
        sorted((entity.first, entity.after, entity.label) for entity in entities)
        == best_path
    )


@pytest.mark.parametrize("size", [1, 7, 10**6])
def test_windowed_tokenization_matches_reference_regex(size):
    fragments = [*"ab1 2\t\n_.@[]()é😀٣\0", "at", "[AT]", "(dot)", "[dot", "255"]
    text = "".join(Random(size).choices(fragments, k=3_000))
    actual = [
        span
        for tokens, _, overlap in iter_token_windows(text, size, 5)
        for span in zip(tokens.start[overlap:], tokens.end[overlap:])
    ]
    expected_tokens = re.finditer(r"[\[(](?i:at|dot)[\])]|[0-9]+|[^\W\d_]+|\S|\n", text)
    assert actual == [token.span() for token in expected_tokens]


@pytest.mark.parametrize("size", [1, 50, 10**6])
def test_windowing_and_pruning_match_exhaustive_scoring(size):
    model = default_model()
    line = " ".join(text for text, _ in generate_synthetic_examples(60, seed=5))
    text, (offset,) = join_lines([line])
    tokens = next(iter_token_windows(text, len(text), 1)).tokens
    segments = CandidateSegments(tokens)
    anchors = tokens.are("9@")
    assert list(zip(segments.first, segments.after)) == [
        (start, end)
        for start in range(2, len(anchors))
        for end in range(
            start + 1, min(start + MAX_SEGMENT_TOKENS, len(anchors) - 2) + 1
        )
        if anchors[start:end].any()
    ]
    scores = model.weights[segments.buckets()].sum(axis=1).tolist()
    candidates = sorted(
        EntityCandidate(
            end, start, label, score, tokens.start[start], tokens.end[end - 1]
        )
        for start, end, label_scores in zip(segments.first, segments.after, scores)
        for label, score in enumerate(label_scores)
    )
    expected = [
        (0, (model.kinds[entity.label], entity.start - offset, entity.end - offset))
        for entity in decode_best_segmentation(candidates, model.transitions)
    ]
    assert list(tag_lines([line], model, size)) == expected and len(expected) > 30


def test_peak_memory_growth_is_bounded_by_text_size_on_numeric_lines():
    model, peak_bytes = default_model(), []
    for repeats in (20_000, 200_000):
        line = "1024,77,3," * repeats + " or call 06 12 34 56 78"
        tracemalloc.start()
        actual = list(tag_lines([line], model))
        peak_bytes.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
        assert actual == [(0, ("phone", len(line) - 14, len(line)))]
    assert peak_bytes[1] - peak_bytes[0] < 2 * len(line)


def test_tagger_generalizes_to_unseen_formats(monkeypatch):
    model = default_model()
    templates = {
        "email": ("W-W@W.W.T", "W.W.W@W.T", "W##(at)W.T", "W_W [at] W [dot] T"),
        "phone": (
            "+N# N## ### ###",
            "+N#-###-#######",
            "(0N#) ####-####",
            "0N-##-##-##-##",
        ),
        "card": ("3###-######-#####", "C####### ########"),
        "ip": ("B.B.B[.]B", "B [dot] B [dot] B [dot] B"),
    }
    hard_negatives = (
        "N#x##",
        "N### W",
        "#N###",
        "N#/N#",
        "20##/0N/1#",
        "N.###,##",
        "N#°N#'",
        "N-N",
    )
    monkeypatch.setattr(pii_examples, "FORMS", templates)
    monkeypatch.setattr(pii_examples, "LOOKALIKES", hard_negatives)
    examples = generate_synthetic_examples(1_000, seed=7)
    expected = {
        (line_idx, span)
        for line_idx, (_, spans) in enumerate(examples)
        for span in spans
    }
    actual = set(tag_lines([text for text, _ in examples], model))
    precision = len(actual & expected) / len(actual)
    recall = len(actual & expected) / len(expected)
    assert precision > 0.8 and recall > 0.5


def test_model_learns_new_entity_types_from_labelled_lines(spark):
    schema = "text string, spans array<struct<kind string, start int, end int>>"
    lines = [
        (f"badge B-{n} in room {n}", [("badge", 6, 12)]) for n in range(1000, 1200)
    ]
    model = train_span_model(
        spark.createDataFrame([*lines, (None, []), ("", None)], schema)
    )
    assert list(tag_lines(["badge B-7777 in room 4242"], model)) == [
        (0, ("badge", 6, 12))
    ]
    assert not list(
        tag_lines(["B-7777"], train_span_model(spark.createDataFrame([], schema)))
    )


def test_empty_input_returns_no_rows(spark):
    assert detect_pii(make_documents_df(spark, [])).collect() == []
