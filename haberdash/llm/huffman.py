"""Vectorized, canonical, length-limited Huffman coding for batches of id sequences.

A canonical code is fully determined by its code lengths. Each sequence is byte-aligned, written
most significant bit first, and has a checkpoint (a bit offset) at the start of each block of ids.
Blocks can therefore be decoded independently, and all blocks in a batch are decoded in lockstep
with one table lookup per step.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from haberdash.llm.batches import from_binary_buffers, to_binary_buffers

# A codeword must fit in a 32-bit window, whatever its bit offset within the first byte.
MAX_CODE_LENGTH = 24
_LENGTH_BITS = 5


def compute_code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute optimal code lengths of at most `max_bits` using package-merge; unused ids get 0."""
    used_ids = np.flatnonzero(counts)
    if not 1 <= max_bits <= MAX_CODE_LENGTH or len(used_ids) > 1 << max_bits:
        raise ValueError(
            f"cannot give {len(used_ids)} ids codes of at most {max_bits} bits"
        )
    ids_by_count = used_ids[np.argsort(counts[used_ids], kind="stable")]
    leaves = counts[ids_by_count]
    packages = counts[:0]
    levels = []
    for _ in range(max_bits):
        weights = np.concatenate([leaves, packages])
        order = np.argsort(weights, kind="stable")
        levels.append(order < len(leaves))
        packages = weights[order[: len(weights) // 2 * 2]].reshape(-1, 2).sum(axis=1)

    lengths = np.zeros(len(counts), np.uint8)
    n_selected = max(2 * len(used_ids) - 2, len(used_ids))
    for is_leaf in reversed(levels):
        n_leaves = int(is_leaf[:n_selected].sum())
        lengths[ids_by_count[:n_leaves]] += 1
        n_selected = 2 * (n_selected - n_leaves)
    return lengths


@dataclass(frozen=True)
class HuffmanCode:
    """Canonical code defined by per-id code `lengths`, with a checkpoint every `block_ids` ids."""

    lengths: np.ndarray
    block_ids: int

    def encode(self, ids: np.ndarray, offsets: np.ndarray) -> tuple[pa.Array, pa.Array]:
        """Encode sequences of `ids`, delimited by `offsets`, into bitstreams and checkpoints.

        Every sequence must be non-empty.
        """
        widths = self.lengths[ids]
        padding = -np.add.reduceat(widths, offsets[:-1], dtype=np.uint8) & 7
        widths[offsets[1:] - 1] += padding
        bit_offsets = np.zeros(len(ids) + 1, np.int64)
        np.cumsum(widths, dtype=np.int64, out=bit_offsets[1:])

        # Codewords do not overlap, so summing those that start in the same 32-bit word
        # concatenates them. The low 32 bits of each sum spill into the next word.
        shifts = bit_offsets[:-1].astype(np.uint8) & 31
        word_starts = np.flatnonzero(np.append(True, shifts[1:] < shifts[:-1]))
        sums = np.add.reduceat(self._codewords[ids] >> shifts, word_starts)
        words = np.append(sums >> 32, np.uint64(0))
        words[1:] |= sums & 0xFFFFFFFF
        bits = from_binary_buffers(
            words.astype(">u4").view(np.uint8), bit_offsets[offsets] >> 3
        )

        block_counts = -(-np.diff(offsets) // self.block_ids)
        seq_idx, block_idx = _enumerate_runs(block_counts)
        seq_starts = offsets[seq_idx]
        checkpoints = (
            bit_offsets[seq_starts + block_idx * self.block_ids]
            - bit_offsets[seq_starts]
        )
        return bits, pa.ListArray.from_arrays(
            np.append(0, np.cumsum(block_counts)), checkpoints
        )

    def decode(
        self, bits: pa.Array, checkpoints: pa.Array, start: np.ndarray, stop: np.ndarray
    ) -> np.ndarray:
        """Decode the blocks covering [`start`, `stop`) of each sequence and concatenate those ids."""
        data, byte_offsets = to_binary_buffers(bits)
        size = self.block_ids
        max_length = int(self.lengths.max())
        seq_idx, block_idx = _enumerate_runs(-(-stop // size) - start // size)
        block_idx += (start // size)[seq_idx]
        bit_pos = checkpoints.values.to_numpy()[
            checkpoints.offsets.to_numpy()[seq_idx] + block_idx
        ]
        bit_pos += 8 * byte_offsets[seq_idx]
        low, high = (
            np.clip(bound[seq_idx] - block_idx * size, 0, size)
            for bound in (start, stop)
        )

        padded = np.append(data, np.zeros(3, np.uint8))
        windows = np.ndarray(len(data), ">u4", padded, strides=1).astype(np.uint32)
        entries = np.empty((high.max(), len(bit_pos)), np.uint32)
        # Blocks that finish early keep decoding past their end; the extra ids are masked out below.
        for entry in entries:
            lookahead = windows.take(bit_pos >> 3, mode="clip") << (
                bit_pos.astype(np.uint8) & 7
            )
            self._table.take(lookahead >> (32 - max_length), out=entry, mode="clip")
            bit_pos += entry & ((1 << _LENGTH_BITS) - 1)
        steps = np.arange(len(entries))
        return (
            entries.T[(steps >= low[:, None]) & (steps < high[:, None])] >> _LENGTH_BITS
        )

    @cached_property
    def _canonical_order(self) -> np.ndarray:
        used_ids = np.flatnonzero(self.lengths)
        return used_ids[np.argsort(self.lengths[used_ids], kind="stable")]

    @cached_property
    def _codewords(self) -> np.ndarray:
        """The codeword for each id, left-aligned in a uint64."""
        spans = np.uint64(1) << (64 - self.lengths[self._canonical_order])
        codewords = np.zeros(len(self.lengths), np.uint64)
        codewords[self._canonical_order] = np.cumsum(spans) - spans
        return codewords

    @cached_property
    def _table(self) -> np.ndarray:
        """Decoding table that maps each max-length bit string to its first id and code length."""
        ids = self._canonical_order
        lengths = self.lengths[ids].astype(np.int64)
        entries = (ids << _LENGTH_BITS | lengths).astype(np.uint32)
        return np.repeat(entries, 1 << (lengths.max() - lengths))


def _enumerate_runs(run_lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and its offset within that run."""
    run_idx = np.repeat(np.arange(len(run_lengths)), run_lengths)
    return (
        run_idx,
        np.arange(len(run_idx)) - (np.cumsum(run_lengths) - run_lengths)[run_idx],
    )
