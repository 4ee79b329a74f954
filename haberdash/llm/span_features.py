"""Candidate segment generation and hashed segment-level features for a token sequence.

Features are split into four groups so that those shared by many segments are scored only once:
start features, end features, count features and exact shape features.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from haberdash.llm.span_tokens import (
    CONTEXT_TOKENS,
    NUMBER,
    WORD,
    RollingHash,
    Tokens,
    prefix_sums,
)

MAX_SEGMENT_TOKENS = 16
BUCKET_BITS = 18
NUM_SHAPE_FEATURES = 2

# An entity must contain an anchor: a digit or an at sign, possibly obfuscated as [at] or (at).
ANCHOR_PATTERN = r"[0-9@]|[\[(][aA][tT][\])]"

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_COUNT_BITS = MAX_SEGMENT_TOKENS.bit_length()

# Each number's digit count is capped at this value so that the packed counts fit in 64 bits.
_LONG_NUMBER_DIGITS = 1000


class _Counts(NamedTuple):
    """Additive segment counts. `steps` counts numbers that continue a series, as in 8 10 12."""

    gaps: np.ndarray | int = 0
    word_gaps: np.ndarray | int = 0
    lead: np.ndarray | int = 0
    numbers: np.ndarray | int = 0
    over_255: np.ndarray | int = 0
    steps: np.ndarray | int = 0
    words: np.ndarray | int = 0
    ats: np.ndarray | int = 0
    dots: np.ndarray | int = 0
    oddities: np.ndarray | int = 0
    digits: np.ndarray | int = 0

    def packed(self) -> np.ndarray:
        """Bit-pack the counts so that one prefix sum subtraction gives all of a segment's counts."""
        fields = (np.asarray(count, np.uint64) for count in self)
        return sum(
            field << np.uint64(_COUNT_BITS * i) for i, field in enumerate(fields)
        )

    @classmethod
    def unpack(cls, packed: np.ndarray) -> "_Counts":
        *low_fields, high_field = (
            packed >> np.uint64(_COUNT_BITS * i) for i in range(len(cls._fields))
        )
        return cls(*(field % (1 << _COUNT_BITS) for field in low_fields), high_field)


class CandidateSegments:
    """The token ranges [`first`, `after`) that contain an anchor and do not cross a line break.

    Ranges that lack context tokens, or end before `min_end`, are handled by an adjacent window.
    """

    def __init__(self, tokens: Tokens, min_end: int = 0):
        self.first, self.after = _enumerate_candidates(tokens, min_end)
        self._tokens = tokens
        lengths = tokens.end - tokens.start
        is_newline = tokens.are("\n")
        self._spaced = (
            (tokens.start != np.roll(tokens.end, 1))
            | is_newline
            | np.roll(is_newline, 1)
        )
        self._kind = _hash_columns(tokens.sign, tokens.are("@.") & (lengths > 1))
        self._shape = _hash_columns(self._kind, lengths * tokens.are(NUMBER))

    def buckets(self) -> np.ndarray:
        """Return the hash buckets of all features, with one row per segment."""
        count_features, count_idx = self.counts()
        boundary_features = (
            self.openings()[:, self.first],
            self.closings()[:, self.after - 1],
        )
        return np.vstack(
            [
                *boundary_features,
                count_features[:, count_idx],
                self.shapes(self.first, self.after),
            ]
        ).T

    def openings(self) -> np.ndarray:
        """Return the features of any segment starting at each token, with one column per token."""
        kind, has_space = self._kind, self._spaced
        return _hash_features(
            "opening",
            (np.zeros_like(kind),),
            (np.roll(kind, 1), has_space, self._shape),
            (np.roll(kind, 2), np.roll(has_space, 1), np.roll(kind, 1), has_space),
            (np.roll(self._tokens.cue, 1),),
        )

    def closings(self) -> np.ndarray:
        """Return the features of any segment ending at each token, with one column per token."""
        tokens = self._tokens
        next_kind = np.roll(self._kind, -1)
        has_space_after = np.roll(self._spaced, -1)
        return _hash_features(
            "closing",
            (self._shape, has_space_after, next_kind),
            (
                has_space_after,
                next_kind,
                np.roll(has_space_after, -1),
                np.roll(next_kind, -1),
            ),
            (np.roll(tokens.are("."), 1), tokens.cue * tokens.are(WORD)),
        )

    def counts(self) -> tuple[np.ndarray, np.ndarray]:
        """Return one feature column per distinct set of counts, and each segment's column index."""
        encoded = pa.array(self._packed_counts()).dictionary_encode()
        counts = _Counts.unpack(encoded.dictionary.to_numpy())
        has_words = counts.words > 0
        has_dots = counts.dots > 0
        features = _hash_features(
            "counts",
            (counts.digits, has_words),
            (counts.digits, counts.numbers, counts.words, has_dots),
            (counts.digits, counts.lead, has_words),
            (counts.digits, counts.lead, counts.numbers, counts.gaps),
            (counts.numbers, counts.over_255, counts.dots, counts.words),
            (counts.steps > 1,),
            (counts.steps, counts.numbers),
            (counts.ats, has_dots, has_words),
            (counts.ats, counts.word_gaps),
            (counts.oddities,),
            (counts.gaps, counts.dots, has_words),
        )
        return features, encoded.indices.to_numpy()

    def shapes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash each segment's token sequence with and without number lengths, one column each."""
        sequences = (
            (
                symbols[starts],
                RollingHash(_hash_columns(symbols, self._spaced)).of(starts + 1, ends),
            )
            for symbols in (self._shape, self._kind)
        )
        return _hash_features("shapes", *sequences)

    def _packed_counts(self) -> np.ndarray:
        tokens = self._tokens
        lengths = self._tokens.end - self._tokens.start
        is_number = tokens.are(NUMBER)
        is_word = tokens.are(WORD)
        is_short = is_number & (lengths <= 3)
        delta = tokens.head - np.roll(tokens.head, 1)
        in_series = (
            is_short
            & np.roll(is_short, 1)
            & np.roll(is_short, 2)
            & (delta == np.roll(delta, 1))
        )
        token_counts = _Counts(
            numbers=is_number,
            over_255=is_number & ((lengths > 3) | (tokens.head > 255)),
            steps=in_series & (delta > 0) & (delta <= 10),
            words=is_word,
            ats=tokens.are("@"),
            dots=tokens.are("."),
            oddities=~tokens.are(NUMBER + WORD + ".@-+_()"),
            digits=np.minimum(lengths, _LONG_NUMBER_DIGITS) * is_number,
        ).packed()
        gap_counts = _Counts(
            self._spaced, self._spaced & (is_word | np.roll(is_word, 1))
        ).packed()
        cumulative = prefix_sums(token_counts + gap_counts)
        # Exclude the gap before a segment, and take `lead` from its first token only.
        baseline = (
            cumulative[:-1]
            + gap_counts
            - _Counts(lead=np.minimum(tokens.lead, 2) + 1).packed()
        )
        return cumulative[self.after] - baseline[self.first]


def _enumerate_candidates(
    tokens: Tokens, min_end: int
) -> tuple[np.ndarray, np.ndarray]:
    indices = np.arange(len(tokens.start))

    def find_next(symbols: str) -> np.ndarray:
        return np.minimum.accumulate(
            np.where(tokens.are(symbols), indices, len(indices))[::-1]
        )[::-1]

    earliest_end = np.maximum(find_next(NUMBER + "@") + 1, min_end)
    latest_end = np.minimum(indices + MAX_SEGMENT_TOKENS, find_next("\n"))
    latest_end = np.minimum(latest_end, len(indices) - CONTEXT_TOKENS)
    counts = np.maximum(latest_end - earliest_end + 1, 0) * (indices >= CONTEXT_TOKENS)
    return indices.repeat(counts), np.arange(counts.sum()) + (
        latest_end + 1 - counts.cumsum()
    ).repeat(counts)


def _hash_features(group: str, *features: tuple) -> np.ndarray:
    """Return one row of hash buckets per feature."""
    salt = int.from_bytes(group.encode())
    hashes = np.array(
        [_hash_columns(*columns, salt + i) for i, columns in enumerate(features)]
    )
    return (hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int32)


def _hash_columns(*columns: np.ndarray | int) -> np.ndarray:
    """Combine several columns into an element-wise 64-bit hash. The first must be an array."""
    hashes = np.uint64(1)
    for column in columns:
        hashes = (hashes + np.asarray(column, np.uint64)) * _HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(29)
    return hashes
