"""Arrow batches of texts inside a task: cutting them to size and splitting them into words."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh32_intdigest

MAX_SLICE_ROWS = 8192


class TokenizedTexts(NamedTuple):
    """The words of several texts, end to end, as places in a vocabulary."""

    vocabulary: pa.Array
    ids: np.ndarray
    rows: np.ndarray


def iter_slices(texts: pa.Array, size: int) -> Iterator[slice]:
    """Cover the texts with runs of about `size` bytes, which bound a task's working memory.

    A run has at most `SLICE_ROWS` texts, and a text is never cut.
    """
    ends = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    start = 0
    while start < len(texts):
        limit = size + (ends[start - 1] if start else 0)
        stop = min(
            int(np.searchsorted(ends, limit)) + 1, start + MAX_SLICE_ROWS, len(texts)
        )
        yield slice(start, stop)
        start = stop


def to_binary_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of texts or binary values, end to end, and the offsets that part them."""
    wide = values.cast(pa.large_binary())
    _, offsets, data = wide.buffers()
    bounds = np.frombuffer(offsets, np.int64)[wide.offset : wide.offset + len(wide) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def from_binary_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The reverse of `binary_parts`."""
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts, none of them null, at ASCII white space."""
    pieces = pc.ascii_split_whitespace(texts)
    flat = pieces.flatten()
    filled = pc.greater(pc.binary_length(flat), 0)
    encoded = flat.filter(filled).dictionary_encode()
    rows = pc.list_parent_indices(pieces).filter(filled).cast(pa.int32())
    return TokenizedTexts(
        encoded.dictionary, encoded.indices.to_numpy(), rows.to_numpy()
    )


def hash_words(vocabulary: pa.Array) -> np.ndarray:
    """A 32-bit hash per word that is the same in every process."""
    words = vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh32_intdigest, words), np.uint32, len(words))


def release_memory() -> None:
    """Hand freed pages back. Arrow and NumPy each keep their own, so their peaks would add up."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
