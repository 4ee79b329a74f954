"""Detect and redact PII: email and IP addresses, card numbers and phone numbers.

Regexes with validators match the standard formats. A semi-Markov CRF, which scores whole candidate
spans in context, adds what they miss: national phone formats, obfuscated addresses, mistyped card
numbers, and adjacent entities with no separator. Documents are processed within their partitions,
without a shuffle, and only lines that could contain an entity are tokenized.
"""

import re
from collections.abc import Iterator, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, xxhash64

from haberdash.llm.batches import iter_slices
from haberdash.llm.corpus import to_valid_utf8
from haberdash.llm.pii_examples import generate_synthetic_examples
from haberdash.llm.semi_crf import Span, SpanModel, fit_span_model, tag_lines
from haberdash.llm.span_features import ANCHOR_PATTERN

_SLICE_BYTES = 256 << 10
_SPANS_SCHEMA = (
    "array<struct<kind string, start bigint, end bigint, by_pattern boolean>>"
)
_ARROW_SPANS_TYPE = pa.list_(
    pa.struct(
        {"kind": "string", "start": "int64", "end": "int64", "by_pattern": "bool"}
    )
)


def _extract_digits(found: str) -> list[int]:
    return [int(char) for char in found if char.isdigit()]


def _is_valid_ip(found: str) -> bool:
    octets = (octet.lstrip("0") for octet in found.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_valid_card(found: str) -> bool:
    if not 16 <= len(found) - found.count(" ") - found.count("-") <= 19:
        return False
    digits = _extract_digits(found)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return luhn_sum % 10 == 0


# Regex and validator for each entity kind. The email pattern also consumes local parts without a
# domain, and the IP pattern only matches from the start of a number: both keep the search linear.
PATTERNS = {
    "email": (
        r"[A-Za-z0-9._%+-]++(?:@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?",
        lambda found: "@" in found,
    ),
    "ip": (r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_valid_ip),
    "card": (r"[0-9](?:[ -]?[0-9])++", _is_valid_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda found: 8 <= len(_extract_digits(found)) <= 15,
    ),
}


def detect_pii(documents: DataFrame, model: SpanModel | None = None) -> DataFrame:
    """Return doc_id and `spans` (kind, start, end, by_pattern), sorted by start, for each input row.

    Offsets are in code points, with the end exclusive. Spans include every valid regex match, plus
    the model's entities that the matches do not already cover. Null and empty texts have no spans,
    and duplicate rows get identical spans. `model` defaults to one trained on synthetic examples.
    Very long texts and lines are scanned in full, one window at a time; only a single run of
    letters or digits is never split. Empty input gives empty output.
    """
    broadcast_model = _broadcast_model(documents, model)

    @arrow_udf(_SPANS_SCHEMA)
    def detect_spans(texts: pa.Array) -> pa.Array:
        spans_by_row = dict(_scan(texts, SpanModel(*broadcast_model.value)))
        return pa.array(
            [spans_by_row.get(row, []) for row in range(len(texts))], _ARROW_SPANS_TYPE
        )

    return documents.select(
        "doc_id", detect_spans(to_valid_utf8("text")).alias("spans")
    )


def redact_pii(documents: DataFrame, model: SpanModel | None = None) -> DataFrame:
    """Return every input row with each span from `detect_pii` replaced by a tag such as [EMAIL].

    Overlapping spans are merged into one tag. Null texts and all other columns are unchanged.
    """
    broadcast_model = _broadcast_model(documents, model)

    @arrow_udf("string")
    def redact_texts(texts: pa.Array) -> pa.Array:
        detections = _scan(texts, SpanModel(*broadcast_model.value))
        redacted_by_row = {
            row: _redact(texts[row].as_py(), spans) for row, spans in detections
        }
        return pa.array(
            [redacted_by_row.get(row) for row in range(len(texts))], pa.string()
        )

    return documents.withColumn(
        "text", coalesce(redact_texts(to_valid_utf8("text")), "text")
    )


def train_span_model(labelled: DataFrame, max_rows: int = 20_000) -> SpanModel:
    """Fit a tagger for arbitrary entity kinds on a hash-based sample of at most `max_rows` lines.

    `labelled` has one line of `text` per row, and its `spans` of kind, start and end. Rows with
    null text are skipped, and null spans are treated as empty. A model trained without any spans
    detects nothing.
    """
    lines = labelled.select("text", "spans").filter(col("text").isNotNull())
    sample = lines.orderBy(xxhash64("text", "spans")).limit(max_rows).collect()
    return fit_span_model(
        [
            (text, [Span(span.kind, span.start, span.end) for span in spans or []])
            for text, spans in sample
        ]
    )


@cache
def default_model() -> SpanModel:
    return fit_span_model(generate_synthetic_examples())


def find_pattern_spans(line: str) -> Iterator[Span]:
    """Yield each kind's leftmost non-overlapping regex matches, skipping those that fail validation."""
    for kind, (pattern, is_valid) in PATTERNS.items():
        if kind != "email" or "@" in line:
            matches = re.finditer(pattern, line)
            yield from (
                Span(kind, *match.span()) for match in matches if is_valid(match[0])
            )


def _broadcast_model(documents: DataFrame, model: SpanModel | None):
    """Broadcast the model's fields, which feature hashing limits to a megabyte per entity kind."""
    return documents.sparkSession.sparkContext.broadcast(
        tuple(model or default_model())
    )


def _scan(texts: pa.Array, model: SpanModel) -> Iterator[tuple[int, list[tuple]]]:
    """Yield the row index and (kind, start, end, by_pattern) spans of each text that has any."""
    has_anchor = pc.match_substring_regex(texts, ANCHOR_PATTERN)
    candidates = texts.filter(has_anchor)
    row_indices = np.flatnonzero(has_anchor).tolist()
    for row_slice in iter_slices(candidates, _SLICE_BYTES):
        line_locations, lines = [], []
        for row, text in zip(row_indices[row_slice], candidates[row_slice].to_pylist()):
            for line in re.finditer(".+", text):
                if re.search(ANCHOR_PATTERN, line[0]):
                    line_locations.append((row, line.start()))
                    lines.append(line[0])
        entities_by_line = [[] for _ in lines]
        for line_index, span in tag_lines(lines, model):
            entities_by_line[line_index].append(span)

        spans_by_row = {}
        for (row, offset), line, entities in zip(
            line_locations, lines, entities_by_line
        ):
            for (kind, start, end), by_pattern in _merge_spans(line, entities):
                spans_by_row.setdefault(row, []).append(
                    (kind, offset + start, offset + end, by_pattern)
                )
        yield from spans_by_row.items()


def _merge_spans(line: str, entities: Sequence[Span]) -> list[tuple[Span, bool]]:
    matches = list(find_pattern_spans(line))
    covered = np.zeros(len(line), bool)
    for match in matches:
        covered[match.start : match.end] = True
    model_spans = [
        (span, False) for span in entities if not covered[span.start : span.end].all()
    ]
    return sorted(
        [(match, True) for match in matches] + model_spans,
        key=lambda item: item[0].start,
    )


def _redact(text: str, spans: Sequence[tuple]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]
