"""Bigrams stored as compact sparse matrix blocks, with contexts as rows and words as columns.

The vocabulary is hash-partitioned into `side` stripes. A cell holds the bigrams of one context
stripe and one word stripe, which limits skew by spreading a frequent context or word over a whole
row or column of cells. Each block is shuffled as a few compressed arrays, a fifth of the size of
one row per bigram.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from haberdash.llm.batches import hash_words, split_words

# End-of-text token, also used as the context of a text's first word. It cannot collide with a
# real word because words never contain spaces.
BOUNDARY_TOKEN = " "

_TEXT_PREFIX = b"T"


class Bigrams(NamedTuple):
    """Bigrams encoded as indices into two vocabularies. `value` is a count or source row index."""

    contexts: pa.Array
    words: pa.Array
    context: np.ndarray
    word: np.ndarray
    value: np.ndarray

    def keys(self) -> np.ndarray:
        return self.context.astype(np.int64) * len(self.words) + self.word

    def counted(self) -> Bigrams:
        """Return the distinct bigrams, sorted by key, with their occurrence counts."""
        return self._with_keys(*np.unique(self.keys(), return_counts=True))

    def summed(self) -> Bigrams:
        """Return the distinct bigrams, sorted by key, with their values summed."""
        keys, inverse = np.unique(self.keys(), return_inverse=True)
        return self._with_keys(keys, sum_by_index(inverse, self.value))

    def only(self, selection: np.ndarray) -> Bigrams:
        """Select bigrams by index or boolean mask, dropping unused vocabulary entries."""
        contexts, context = _compact_vocabulary(self.contexts, self.context[selection])
        words, word = _compact_vocabulary(self.words, self.word[selection])
        return Bigrams(contexts, words, context, word, self.value[selection])

    def _with_keys(self, keys: np.ndarray, value: np.ndarray) -> Bigrams:
        context, word = (
            ids.astype(np.int32) for ids in np.divmod(keys, len(self.words))
        )
        return self._replace(context=context, word=word, value=value)


def _compact_vocabulary(
    vocabulary: pa.Array, ids: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Return the words referenced by `ids` and the remapped ids, without sorting."""
    ids, positions = ids.astype(np.intp), np.arange(len(ids), dtype=np.int32)
    lookup = np.empty(len(vocabulary), np.int32)
    lookup.put(ids[::-1], positions[::-1])
    unique_ids = ids.compress(lookup.take(ids) == positions)
    lookup.put(unique_ids, positions[: len(unique_ids)])
    return vocabulary.take(unique_ids), lookup.take(ids)


def partition_into_cells(
    texts: pa.Array, side: int, cells: range, width: int = 1
) -> Iterator[tuple[int, Bigrams]]:
    """Extract the bigrams in `cells` and partition them, using the source row index as value.

    Each `width` x `width` region of cells forms one partition, keyed by the id of its first cell.
    """
    words = split_words(pc.ascii_lower(texts))
    vocabulary = pa.concat_arrays(
        [words.vocabulary, pa.array([BOUNDARY_TOKEN], words.vocabulary.type)]
    )
    lengths = np.bincount(words.rows, minlength=len(texts))
    word = np.insert(words.ids, np.cumsum(lengths), len(words.vocabulary))
    context = np.roll(word, 1)
    row = np.repeat(np.arange(len(texts), dtype=np.int16), lengths + 1)

    stripe = _assign_stripes(vocabulary, side, 1)
    cell_mask = np.zeros(side * side, bool)
    cell_mask[cells.start : cells.stop : cells.step] = True
    pair_mask = cell_mask[stripe[context] * side + stripe[word]]
    pairs = Bigrams(
        vocabulary, vocabulary, *(v.compress(pair_mask) for v in (context, word, row))
    )
    stripe -= stripe % width
    return _split_by_cell(pairs, stripe[pairs.context] * side + stripe[pairs.word])


def partition_into_regions(
    pairs: Bigrams, side: int, width: int
) -> Iterator[tuple[int, Bigrams]]:
    """Partition bigrams into regions of `width` x `width` cells, keyed by their first cell id."""
    contexts, words = (
        _assign_stripes(vocab, side, width) for vocab in (pairs.contexts, pairs.words)
    )
    return _split_by_cell(pairs, contexts[pairs.context] * side + words[pairs.word])


def _assign_stripes(vocabulary: pa.Array, side: int, width: int) -> np.ndarray:
    return (hash_words(vocabulary) % side // width * width).astype(
        np.min_scalar_type(side * side)
    )


def _split_by_cell(pairs: Bigrams, cell: np.ndarray) -> Iterator[tuple[int, Bigrams]]:
    order = np.argsort(cell, kind="stable")
    for indices in np.split(order, np.flatnonzero(np.diff(cell[order])) + 1):
        if len(indices):
            yield int(cell[indices[0]]), pairs.only(indices)


def sum_bigrams(blocks: Iterable[Bigrams], at_once: int = 2_000_000) -> Bigrams:
    """Sum values by bigram over a stream of blocks, using memory proportional to the result.

    Buffered blocks are merged once they hold at least `at_once` bigrams and at least as many as
    the running aggregate.
    """
    buffered, capacity = [], at_once
    for block in blocks:
        if capacity <= 0:
            buffered = [concatenate(buffered).summed()]
            capacity = max(at_once, len(buffered[0].value))
        buffered.append(block)
        capacity -= len(block.value)
    return concatenate(buffered).summed()


def concatenate(blocks: Sequence[Bigrams]) -> Bigrams:
    """Concatenate blocks, re-encoding their bigrams against shared, sorted vocabularies."""
    contexts, context_id_maps = merge_vocabularies([block.contexts for block in blocks])
    words, word_id_maps = merge_vocabularies([block.words for block in blocks])
    return Bigrams(
        contexts,
        words,
        np.concatenate(
            [id_map[block.context] for id_map, block in zip(context_id_maps, blocks)]
        ),
        np.concatenate(
            [id_map[block.word] for id_map, block in zip(word_id_maps, blocks)]
        ),
        np.concatenate([block.value for block in blocks]),
    )


def merge_vocabularies(
    vocabularies: Sequence[pa.Array],
) -> tuple[pa.Array, list[np.ndarray]]:
    """Return the sorted union of the vocabularies and an old-to-new id mapping for each one."""
    encoded = pa.concat_arrays(vocabularies).dictionary_encode()
    order = pc.sort_indices(encoded.dictionary)
    merged_ids = np.argsort(order.to_numpy()).astype(np.int32)[
        encoded.indices.to_numpy()
    ]
    end_offsets = np.cumsum([len(vocab) for vocab in vocabularies])
    return encoded.dictionary.take(order), np.split(merged_ids, end_offsets[:-1])


def lookup_words(words: pa.Array | pa.ChunkedArray, vocabulary: pa.Array) -> np.ndarray:
    """Return each word's index in `vocabulary`, or `len(vocabulary)` if it is missing."""
    return pc.index_in(words, vocabulary).fill_null(len(vocabulary)).to_numpy()


def sum_by_index(indices: np.ndarray, values: np.ndarray | None = None) -> np.ndarray:
    return np.bincount(indices, values).astype(np.int64)


def pack(*columns: pa.Array | np.ndarray) -> list[bytes]:
    """Serialize and compress columns. Strings are newline-delimited and numbers byte-shuffled."""
    packed = []
    for column in columns:
        if isinstance(column, np.ndarray):
            type_code = column.dtype.char.encode()
            payload = column.view(np.uint8).reshape(-1, column.itemsize).T.tobytes()
        else:
            list_array = pa.ListArray.from_arrays(
                [0, len(column)], column.cast(pa.string())
            )
            type_code = _TEXT_PREFIX
            payload = pc.binary_join(list_array, "\n")[0].as_buffer()
        packed.append(type_code + zstandard.compress(payload, 1))
    return packed


def unpack(packed: Sequence[bytes]) -> list[pa.Array | np.ndarray]:
    columns = []
    for blob in packed:
        type_code = blob[:1]
        payload = zstandard.decompress(blob[1:])
        if type_code == _TEXT_PREFIX:
            lines = pc.split_pattern(pa.array([payload or None], pa.binary()), "\n")
            columns.append(lines.flatten().view(pa.string()))
        else:
            dtype = np.dtype(type_code.decode())
            byte_planes = np.frombuffer(payload, np.uint8).reshape(dtype.itemsize, -1)
            columns.append(np.column_stack(byte_planes).view(dtype).ravel())
    return columns
