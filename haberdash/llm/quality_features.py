"""Batch feature extraction for the quality filter: exact counts and hashed n-grams."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from haberdash.llm.batches import TokenizedTexts, hash_words

# Characters that are typical of markup and spam, and rare in prose.
SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_WINDOW_SIZE = 5

WORD_NGRAMS = (1, 2)
CHARACTER_NGRAMS = (2, 3)
BUCKET_BITS = 18

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


class SparseFeatures(NamedTuple):
    """A sparse COO matrix sorted by row, with one row per text and one column per hash bucket."""

    rows: np.ndarray
    buckets: np.ndarray
    values: np.ndarray


def compute_quality_counts(
    texts: pa.Array, words: TokenizedTexts
) -> dict[str, np.ndarray]:
    """Compute n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words for each text."""

    def sum_per_text(values: np.ndarray | None) -> np.ndarray:
        return np.bincount(words.rows, values, len(texts)).astype(np.int64)

    symbol_counts = pc.count_substring_regex(words.vocabulary, SYMBOL_PATTERN)
    return {
        "n_words": sum_per_text(None),
        "word_chars": sum_per_text(
            pc.utf8_length(words.vocabulary).to_numpy()[words.ids]
        ),
        "n_symbols": sum_per_text(symbol_counts.to_numpy()[words.ids]),
        "n_dup_lines": np.array(
            [_count_duplicate_lines(t.as_py()) for t in texts.cast(pa.binary())]
        ),
        "n_repeat_words": sum_per_text(_flag_repeated_windows(words)),
    }


def hash_ngram_features(texts: pa.Array, words: TokenizedTexts) -> SparseFeatures:
    """Count word and character n-grams per hash bucket, L2-normalized per text.

    Accepts at most `batches.MAX_SLICE_ROWS` texts, so a row index and bucket fit in a 32-bit key.
    """
    code_points = np.frombuffer(
        "".join(texts.to_pylist()).encode("utf-32-le"), np.uint32
    )
    char_rows = np.repeat(
        np.arange(len(texts), dtype=np.uint32), pc.utf8_length(texts).to_numpy()
    )
    word_hashes = hash_words(words.vocabulary)[words.ids]
    keys, counts = np.unique(
        np.concatenate(
            [
                _hash_ngrams(word_hashes, words.rows.astype(np.uint32), ngram_size)
                for ngram_size in WORD_NGRAMS
            ]
            + [
                _hash_ngrams(code_points, char_rows, ngram_size)
                for ngram_size in CHARACTER_NGRAMS
            ]
        ),
        return_counts=True,
    )
    rows = (keys >> BUCKET_BITS).astype(np.intp)
    norms = np.sqrt(np.bincount(rows, np.square(counts, dtype=np.float64)))
    return SparseFeatures(rows, keys & ((1 << BUCKET_BITS) - 1), counts / norms[rows])


def _hash_ngrams(
    tokens: np.ndarray, row_indices: np.ndarray, ngram_size: int
) -> np.ndarray:
    n_ngrams = max(len(tokens) - ngram_size + 1, 0)
    hashes = np.full(n_ngrams, ngram_size, np.uint32)
    for offset in range(ngram_size):
        hashes *= _HASH_MULTIPLIER
        hashes ^= tokens[offset : offset + n_ngrams]
    hashes *= _HASH_MULTIPLIER
    hashes >>= 32 - BUCKET_BITS
    hashes |= row_indices[:n_ngrams] << BUCKET_BITS
    return hashes[row_indices[:n_ngrams] == row_indices[ngram_size - 1 :]]


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _flag_repeated_windows(words: TokenizedTexts) -> np.ndarray:
    """Flag the words in windows that occur more than once in their text, using exact matching."""
    last_offset = REPEAT_WINDOW_SIZE - 1
    starts = np.flatnonzero(words.rows[:-last_offset] == words.rows[last_offset:])
    columns = [
        words.rows[starts],
        *(words.ids[starts + offset] for offset in range(REPEAT_WINDOW_SIZE)),
    ]
    windows = pa.FixedSizeBinaryArray.from_buffers(
        pa.binary(4 * len(columns)),
        len(starts),
        [None, pa.py_buffer(np.column_stack(columns))],
    )
    window_ids = windows.dictionary_encode().indices.to_numpy()
    repeated_starts = starts[np.bincount(window_ids)[window_ids] > 1]
    is_repeated = np.zeros(len(words.ids), bool)
    is_repeated[repeated_starts[:, None] + np.arange(REPEAT_WINDOW_SIZE)] = True
    return is_repeated
