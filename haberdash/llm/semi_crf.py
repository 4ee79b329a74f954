"""A semi-Markov conditional random field (Sarawagi and Cohen, 2004).

A line is a sequence of segments: entities with a bounded number of tokens, and single tokens outside
any entity. A segmentation's score is the sum of its entities' span-level feature weights, plus a
transition weight for each pair of adjacent entities; outside tokens score zero. Dynamic programming
sums over all segmentations for training and selects the best one for tagging.
Tagging processes one token window at a time and carries the active paths over to the next window.
"""

from bisect import bisect_left
from collections import deque
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np

from haberdash.llm.span_features import (
    BUCKET_BITS,
    MAX_SEGMENT_TOKENS,
    NUM_SHAPE_FEATURES,
    CandidateSegments,
)
from haberdash.llm.span_tokens import (
    CONTEXT_TOKENS,
    TokenWindow,
    join_lines,
    iter_token_windows,
)

_OVERLAP_TOKENS = MAX_SEGMENT_TOKENS + 2 * CONTEXT_TOKENS
_LINES_PER_BATCH = 64
_LEARNING_RATE = 0.5


class Span(NamedTuple):
    """An entity span in code point offsets, with an exclusive end."""

    kind: str
    start: int
    end: int


TrainingExample = tuple[str, Sequence[Span]]


class SpanModel(NamedTuple):
    """Feature weights by hash bucket and entity kind, and transition weights by pair of kinds."""

    kinds: tuple[str, ...]
    weights: np.ndarray
    transitions: np.ndarray


class EntityCandidate(NamedTuple):
    """A scored candidate covering tokens [`first`, `after`) and code points [`start`, `end`)."""

    after: int
    first: int
    label: int
    score: float
    start: int
    end: int


class _Path(NamedTuple):
    """The best segmentation whose last entity ends at token index `after` (exclusive)."""

    score: float
    after: int
    entity: EntityCandidate | None
    before: "_Path | None"


def tag_lines(
    lines: Sequence[str], model: SpanModel, window_size: int = 32 << 10
) -> Iterator[tuple[int, Span]]:
    """Yield (line index, span) for every entity in each line's best segmentation.

    `window_size` code points are scored at once. It bounds memory and never changes the result.
    """
    text, line_starts = join_lines(lines)
    max_shape_score = NUM_SHAPE_FEATURES * model.weights.max(initial=0)
    windows = iter_token_windows(text, window_size, _OVERLAP_TOKENS)
    candidates = (
        entity
        for window in windows
        for entity in _prune_candidates(window, model, max_shape_score)
    )
    for entity in decode_best_segmentation(candidates, model.transitions):
        line_idx = int(line_starts.searchsorted(entity.start, "right")) - 1
        offset = int(line_starts[line_idx])
        yield line_idx, Span(
            model.kinds[entity.label], entity.start - offset, entity.end - offset
        )


def _prune_candidates(
    window: TokenWindow, model: SpanModel, max_shape_score: float
) -> list[EntityCandidate]:
    """Return a window's new candidates that could be part of a best segmentation, in sorted order.

    A candidate is pruned if its score is too low for its two transitions to offset. Most are pruned
    before their shape features are computed, because they miss the threshold even with
    `max_shape_score` added.
    """

    def score_features(features: np.ndarray) -> np.ndarray:
        return model.weights.take(features, 0).sum(axis=0)

    segments = CandidateSegments(window.tokens, window.repeated - CONTEXT_TOKENS + 1)
    count_features, count_idx = segments.counts()
    scores = score_features(count_features).take(count_idx, 0)
    scores += score_features(segments.openings()).take(segments.first, 0)
    scores += score_features(segments.closings()).take(segments.after - 1, 0)

    threshold = -2 * model.transitions.max(initial=0)
    idx, label = np.unravel_index(
        np.flatnonzero(scores > threshold - max_shape_score), scores.shape
    )
    starts = segments.first[idx]
    ends = segments.after[idx]
    score = scores[idx, label] + model.weights[
        segments.shapes(starts, ends), label
    ].sum(axis=0)
    char_offsets = window.tokens.start[starts], window.tokens.end[ends - 1]
    columns = (
        ends + window.skipped,
        starts + window.skipped,
        label,
        score,
        *char_offsets,
    )
    return sorted(
        map(
            EntityCandidate, *(column[score > threshold].tolist() for column in columns)
        )
    )


def decode_best_segmentation(
    entities: Iterable[EntityCandidate], transitions: np.ndarray
) -> Iterator[EntityCandidate]:
    """Run Viterbi over a sorted stream of entities and yield the selected ones in reverse order.

    Only the paths that a later entity could still extend are kept.
    """
    transition_scores = transitions.T.tolist()
    paths_by_end, best_paths = {}, deque([_Path(0.0, -1, None, None)])
    for entity in entities:
        if entity.after not in paths_by_end:
            cutoff = entity.after - MAX_SEGMENT_TOKENS
            paths_by_end = {
                end: paths for end, paths in paths_by_end.items() if end >= cutoff
            }
            while len(best_paths) > 1 and best_paths[1].after < cutoff:
                best_paths.popleft()
        nonadjacent = best_paths[
            bisect_left(best_paths, entity.first, key=lambda path: path.after) - 1
        ]
        adjacent = [
            (path.score + transition_scores[entity.label][path.entity.label], path)
            for path in paths_by_end.get(entity.first, ())
        ]
        prev_score, prev_path = max(
            [(nonadjacent.score, nonadjacent), *adjacent], key=lambda x: x[0]
        )
        path = _Path(prev_score + entity.score, entity.after, entity, prev_path)
        paths_by_end.setdefault(entity.after, []).append(path)
        if path.score > best_paths[-1].score:
            best_paths.append(path)
    path = best_paths[-1]
    while path.before:
        yield path.entity
        path = path.before


def fit_span_model(examples: Sequence[TrainingExample], epochs: int = 3) -> SpanModel:
    """Fit a model by maximising the likelihood of the labelled lines with AdaGrad.

    A labelled span that is not a candidate (too long, missing an anchor or not aligned with token
    boundaries) is treated as outside any entity.
    """
    kinds = tuple(sorted({span.kind for _, spans in examples for span in spans}))
    shapes = (1 << BUCKET_BITS, len(kinds)), (len(kinds), len(kinds))
    weights, transitions = (np.zeros(shape, np.float32) for shape in shapes)
    if not kinds:
        return SpanModel(kinds, weights, transitions)
    weight_sq_sum, transition_sq_sum = (np.ones(shape, np.float32) for shape in shapes)
    batches = [
        _TrainingBatch(examples[start : start + _LINES_PER_BATCH], kinds)
        for start in range(0, len(examples), _LINES_PER_BATCH)
    ]
    for batch in batches * epochs:
        weight_grad, transition_grad = batch.gradient(weights, transitions)
        weight_sq_sum[batch.buckets] += weight_grad**2
        transition_sq_sum += transition_grad**2
        weights[batch.buckets] += (
            _LEARNING_RATE * weight_grad / weight_sq_sum[batch.buckets] ** 0.5
        )
        transitions += _LEARNING_RATE * transition_grad / transition_sq_sum**0.5
    return SpanModel(kinds, weights, transitions)


def forward_backward(
    line_idx: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    scores: np.ndarray,
    transitions: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each segment's marginal probability per kind, and the expected transition counts.

    `starts` holds token offsets within the line. The backward pass is a forward pass over the
    reversed sequence.
    """
    ends = starts + lengths
    seq_len = ends.max(initial=0)
    alpha_start, alpha_end = _forward_pass(
        line_idx, ends, lengths, scores, transitions, seq_len
    )
    beta_end, beta_start = _forward_pass(
        line_idx, seq_len - starts, lengths, scores, transitions.T, seq_len
    )
    log_z = np.logaddexp.reduce(
        alpha_end.reshape(len(alpha_end), -1), axis=1, initial=0
    )
    log_marginals = (
        alpha_start[line_idx, starts]
        + scores
        + beta_end[line_idx, seq_len - ends]
        - log_z[line_idx, None]
    )
    log_pairwise = (
        alpha_end[..., None]
        + transitions
        + beta_start[:, ::-1, None]
        - log_z[:, None, None, None]
    )
    return np.exp(log_marginals), np.exp(log_pairwise).sum(axis=(0, 1))


def _forward_pass(
    line_idx, ends, lengths, scores, transitions, seq_len
) -> tuple[np.ndarray, np.ndarray]:
    """Return the forward log scores for an entity starting and ending, by line, token and kind."""
    shape = (line_idx.max(initial=0) + 1, seq_len + 1, len(transitions))
    scores_by_end = np.full((*shape[:2], MAX_SEGMENT_TOKENS, shape[2]), -np.inf)
    scores_by_end[line_idx, ends, MAX_SEGMENT_TOKENS - lengths] = scores
    alpha_start = np.zeros(shape)
    alpha_end = np.full(shape, -np.inf)
    outside = np.zeros((shape[0], 1))
    for t in range(1, seq_len + 1):
        max_len = min(t, MAX_SEGMENT_TOKENS)
        outside = np.logaddexp(
            outside, np.logaddexp.reduce(alpha_end[:, t - 1], 1, keepdims=True)
        )
        alpha_end[:, t] = np.logaddexp.reduce(
            alpha_start[:, t - max_len : t] + scores_by_end[:, t, -max_len:], 1
        )
        adjacent = np.logaddexp.reduce(alpha_end[:, t, :, None] + transitions, 1)
        alpha_start[:, t] = np.logaddexp(outside, adjacent)
    return alpha_start, alpha_end


class _TrainingBatch:
    """The candidate segments and ground-truth labels for a mini-batch of labelled lines."""

    def __init__(self, examples: Sequence[TrainingExample], kinds: Sequence[str]):
        text, line_starts = join_lines([text for text, _ in examples])
        tokens = next(iter_token_windows(text, len(text), _OVERLAP_TOKENS)).tokens
        segments = CandidateSegments(tokens)
        starts = segments.first
        self.length = segments.after - segments.first
        self.buckets, self.features = np.unique(segments.buckets(), return_inverse=True)
        self.line = line_starts.searchsorted(tokens.start[starts], "right") - 1
        min_start_by_line = np.full(len(examples), len(tokens.start))
        np.minimum.at(min_start_by_line, self.line, starts)
        self.first = starts - min_start_by_line[self.line]

        offset = line_starts[self.line]
        key_columns = (
            self.line,
            tokens.start[starts] - offset,
            tokens.end[segments.after - 1] - offset,
        )
        idx_by_span = {
            key: idx
            for idx, key in enumerate(zip(*(col.tolist() for col in key_columns)))
        }
        self.entities = np.zeros((len(starts), len(kinds)))
        self.touching = np.zeros((len(kinds), len(kinds)))
        label_by_end = {}
        for line_idx, (_, spans) in enumerate(examples):
            for span in sorted(spans, key=lambda span: span.start):
                if (
                    idx := idx_by_span.get((line_idx, span.start, span.end))
                ) is not None:
                    label = label_by_end[starts[idx] + self.length[idx]] = kinds.index(
                        span.kind
                    )
                    self.entities[idx, label] = 1
                    if starts[idx] in label_by_end:
                        self.touching[label_by_end[starts[idx]], label] += 1

    def gradient(
        self, weights: np.ndarray, transitions: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return observed minus expected counts for the `buckets` weights and the transitions."""
        scores = weights[self.buckets][self.features].sum(axis=1, dtype=np.float64)
        marginals, expected_transitions = forward_backward(
            self.line, self.first, self.length, scores, transitions
        )
        residuals = np.repeat(
            (self.entities - marginals).T, self.features.shape[1], axis=1
        )
        grads = [np.bincount(self.features.ravel(), residual) for residual in residuals]
        return np.column_stack(grads), self.touching - expected_transitions
