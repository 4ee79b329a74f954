"""Tokenizer for the span tagger, which reads text in windows of bounded size.

A token is a run of ASCII digits, a run of letters, an "at" or "dot" in brackets, a line break, or
any other non-whitespace character.
"""

import re
import sys
from collections.abc import Iterator, Sequence
from functools import cache
from typing import NamedTuple

import numpy as np

# Number of tokens on each side of a segment that its features use as context.
CONTEXT_TOKENS = 2

# Class symbols that represent any number and any word.
NUMBER, WORD = "9", "a"

_OBFUSCATED_SYMBOL_PATTERN = re.compile(r"[\[(](?i:(at)|dot)[\])]")

# Positions that are always token boundaries, regardless of the surrounding text.
_TOKEN_BOUNDARY_PATTERN = re.compile(r"[^\w\])]|_|(?<=\d)[^0-9]|(?<=[\])])")

_HASH_BASE = 0xD1342543DE82EF95


class Tokens(NamedTuple):
    """Token attributes in columnar form, with one array element per token.

    `start` and `end` are code point offsets, `sign` is the class symbol, and `cue` is the hash of
    the last word or line break at or before the token. `lead` and `head` are the first digit and
    the first three digits of a number, or -1 for other tokens.
    """

    start: np.ndarray
    end: np.ndarray
    sign: np.ndarray
    cue: np.ndarray
    lead: np.ndarray
    head: np.ndarray

    def are(self, symbols: str) -> np.ndarray:
        return np.logical_or.reduce([self.sign == ord(symbol) for symbol in symbols])


class TokenWindow(NamedTuple):
    """The tokens starting at index `skipped`. The first `repeated` overlap the previous window."""

    tokens: Tokens
    skipped: int
    repeated: int


class RollingHash:
    """A polynomial rolling hash that hashes any slice of a sequence in constant time."""

    def __init__(self, symbols: np.ndarray):
        powers, self._falling = (
            np.full(len(symbols), base, np.uint64).cumprod()
            for base in (_HASH_BASE, pow(_HASH_BASE, -1, 1 << 64))
        )
        self._sums = prefix_sums(symbols * powers)

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return (self._sums[end] - self._sums[start]) * self._falling[start]


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Return the exclusive prefix sums followed by the total, modulo 2**64."""
    return np.append(np.uint64(0), values.cumsum(dtype=np.uint64))


def join_lines(lines: Sequence[str]) -> tuple[str, np.ndarray]:
    """Join lines, padded with line breaks as context, and return the text and line start offsets."""
    padding = "\n" * CONTEXT_TOKENS
    starts = np.cumsum(
        [CONTEXT_TOKENS, *(len(line) + CONTEXT_TOKENS for line in lines)]
    )
    return padding + padding.join(lines) + padding, starts[:-1]


def iter_token_windows(
    text: str, window_size: int, overlap: int
) -> Iterator[TokenWindow]:
    """Yield windows of about `window_size` code points, prefixed by the last `overlap` tokens."""
    carryover = _tokenize_range(text, 0, 0)
    pos = 0
    token_count = 0
    while pos < len(text):
        boundary = _TOKEN_BOUNDARY_PATTERN.search(text, pos + window_size)
        stop = boundary.start() if boundary else len(text)
        new_tokens = _tokenize_range(text, pos, stop)
        tokens = Tokens(*map(np.concatenate, zip(carryover, new_tokens)))
        last_cue_idx = np.maximum.accumulate(
            np.where(tokens.cue, np.arange(len(tokens.cue)), 0)
        )
        tokens = tokens._replace(cue=tokens.cue[last_cue_idx])
        yield TokenWindow(
            tokens, token_count - len(carryover.start), len(carryover.start)
        )
        carryover = Tokens(*(column[-overlap:] for column in tokens))
        pos = stop
        token_count = token_count + len(new_tokens.start)


def _tokenize_range(text: str, offset: int, stop: int) -> Tokens:
    """Tokenize `text[offset:stop]`, setting `cue` only for words and line breaks."""
    chunk = text[offset:stop]
    code_points = np.frombuffer(chunk.encode("utf-32-le"), np.uint32)
    char_classes = _char_class_table()[code_points]
    is_alnum = (char_classes == ord(NUMBER)) | (char_classes == ord(WORD))
    is_continuation = np.zeros(len(code_points) + 1, bool)
    is_continuation[1:-1] = is_alnum[1:] & (char_classes[1:] == char_classes[:-1])
    for match in _OBFUSCATED_SYMBOL_PATTERN.finditer(chunk):
        is_continuation[match.start() + 1 : match.end()] = True
        char_classes[match.start()] = ord("@" if match[1] else ".")

    in_token = char_classes != ord(" ")
    start = np.flatnonzero(in_token & ~is_continuation[:-1])
    end = np.flatnonzero(in_token & ~is_continuation[1:]) + 1
    symbol = char_classes[start]
    # Uppercase and lowercase Latin letters differ only in this bit, so setting it folds case.
    cue = RollingHash(code_points | 0x20).of(start, end) * (
        (symbol == ord(WORD)) | (symbol == ord("\n"))
    )
    digits = [
        code_points.take(start + n, mode="clip").astype(np.int64) - ord("0")
        for n in range(3)
    ]
    prefix_value = digits[0]
    for i in (1, 2):
        prefix_value = np.where(
            start + i < end, 10 * prefix_value + digits[i], prefix_value
        )
    first_digit, prefix_value = np.where(
        symbol == ord(NUMBER), [digits[0], prefix_value], -1
    )
    return Tokens(start + offset, end + offset, symbol, cue, first_digit, prefix_value)


@cache
def _char_class_table() -> np.ndarray:
    """Build a lookup table from code point to class symbol.

    ASCII digits, letters and whitespace other than the line feed each map to one shared symbol.
    Every other code point maps to itself.
    """
    table = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    table[np.char.isalpha(table.view("U1"))] = ord(WORD)
    table[np.char.isspace(table.view("U1")) & (table != ord("\n"))] = ord(" ")
    table[ord("0") : ord("9")] = ord(NUMBER)
    return table
