"""Tokenize full texts with a tokenizer loaded from a `tokenizers` file.

Byte-level BPE never merges across pre-token boundaries, and most pre-tokens in a corpus are
duplicates. Texts are therefore split into pieces at positions where the pre-tokenizer is guaranteed
to split, each distinct piece is encoded once per worker and cached, and the ids are concatenated.
For other tokenizers, each text is encoded as a single piece.
"""

import json
import os
import re
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, LongType
from tokenizers import Tokenizer

from haberdash.llm.batches import from_binary_buffers, to_binary_buffers, iter_slices
from haberdash.llm.corpus import to_valid_utf8, resolve_tokenizer_path

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_SLICE_BYTES = 4 << 20
_CACHE_BYTES = 12 << 20
_PIECES_PER_CALL = 128

# Indexed by UTF-8 lead byte: true if the character cannot be whitespace.
_IS_NEVER_SPACE = (np.arange(256) > 0x20) & ~np.isin(
    np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3]
)


def load_tokenizer(path: str | None = None) -> Tokenizer:
    """Load a tokenizer JSON file (by default from TOKENIZER_DIR) with truncation and padding off."""
    config_json = Path(resolve_tokenizer_path(path, DEFAULT_TOKENIZER)).read_text(
        encoding="utf-8"
    )
    tokenizer = Tokenizer.from_str(config_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def tokenize(
    df: DataFrame, tokenizer: Tokenizer, end_id: int, id_dtype: np.dtype
) -> DataFrame:
    """Replace `text` with `n_tokens` and `ids` (token ids plus `end_id`, packed as `id_dtype`)."""
    passthrough_df = df.drop("text")
    passthrough_cols = passthrough_df.columns
    schema = (
        passthrough_df.schema.toNullable()
        .add("n_tokens", LongType())
        .add("ids", BinaryType())
    )
    # Workers reuse broadcast values across tasks, so the piece cache persists between tasks too.
    broadcast_state = df.sparkSession.sparkContext.broadcast(
        (tokenizer, _token_byte_lengths(tokenizer), {})
    )
    encode_special_tokens = tokenizer.encode_special_tokens

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = _CachingEncoder(*broadcast_state.value, id_dtype)
        encoder.tokenizer.encode_special_tokens = encode_special_tokens
        for batch in batches:
            for row_slice in iter_slices(batch["text"], _SLICE_BYTES):
                ids, offsets = encoder.encode(batch["text"][row_slice])
                ids = np.insert(ids, offsets[1:], end_id)
                offsets += np.arange(len(offsets))
                packed_ids = from_binary_buffers(
                    ids.view(np.uint8), offsets * id_dtype.itemsize
                )
                columns = [
                    *batch[row_slice].select(passthrough_cols).columns,
                    np.diff(offsets),
                    packed_ids,
                ]
                yield pa.record_batch(columns, schema.names)

    return df.withColumn("text", to_valid_utf8("text")).mapInArrow(
        encode_batches, schema
    )


def _token_byte_lengths(tokenizer: Tokenizer) -> np.ndarray | None:
    """Return each token's length in bytes, or None if the tokenizer is not plain byte-level BPE."""
    config = json.loads(tokenizer.to_str())
    expected_pre_tokenizer = {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "use_regex": True,
    }
    unsupported_options = (
        "dropout",
        "unk_token",
        "continuing_subword_prefix",
        "end_of_word_suffix",
    )
    if (
        config["normalizer"]
        or not expected_pre_tokenizer.items() <= (config["pre_tokenizer"] or {}).items()
        or config["model"]["type"] != "BPE"
        or any(map(config["model"].get, unsupported_options))
        or any(
            not re.search(r"[^\w ]", token["content"])
            for token in config["added_tokens"]
        )
    ):
        return None
    vocabulary = tokenizer.get_vocab()
    byte_lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
    byte_lengths[list(vocabulary.values())] = list(map(len, vocabulary))
    return byte_lengths if np.count_nonzero(byte_lengths == 1) >= 256 else None


class _CachingEncoder:
    """Encodes texts using a size-bounded `cache` that maps pieces to their packed token ids."""

    def __init__(
        self,
        tokenizer: Tokenizer,
        byte_lengths: np.ndarray | None,
        cache: dict,
        id_dtype: np.dtype,
    ):
        self.tokenizer = tokenizer
        self._sizes = byte_lengths
        self._known = cache
        self._id_type = id_dtype
        self._known_bytes = sum(map(len, cache))
        self._specials = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        if self._known_bytes > _CACHE_BYTES:
            self._known.clear()
            self._known_bytes = 0
        data, text_offsets = to_binary_buffers(texts)
        split_offsets = self._cuts(data, text_offsets)
        pieces = (
            from_binary_buffers(data, split_offsets)
            .view(pa.string())
            .dictionary_encode()
        )
        unique_pieces = pieces.dictionary.to_numpy(zero_copy_only=False)
        encoded = np.fromiter(
            map(self._known.get, unique_pieces), object, len(unique_pieces)
        )
        cache_misses = np.flatnonzero(np.equal(encoded, None))
        encoded[cache_misses] = self._learn(unique_pieces[cache_misses])

        ids_per_piece = pa.array(encoded, pa.large_binary()).take(pieces.indices)
        ids, piece_offsets = to_binary_buffers(ids_per_piece)
        offsets = piece_offsets[np.searchsorted(split_offsets, text_offsets)]
        return ids.view(self._id_type), offsets // self._id_type.itemsize

    def _cuts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return split offsets: between texts, after ASCII words, and before a piece's leading space.

        Texts containing a special token are not split, since special tokens follow their own rules.
        """
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._sizes is not None:
            is_letter = (data | 0x20) - ord("a") < 26
            is_boundary[1:-1] = is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
            is_boundary[:-2] |= (data[:-1] == ord(" ")) & _IS_NEVER_SPACE[data[1:]]
            for special_token in self._specials:
                match_offsets = [
                    match.start()
                    for match in re.finditer(re.escape(special_token.encode()), data)
                ]
                for row in np.unique(
                    np.searchsorted(text_offsets, match_offsets, side="right")
                ):
                    is_boundary[text_offsets[row - 1] : text_offsets[row]] = False
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    def _learn(self, pieces: np.ndarray) -> np.ndarray:
        """Encode and cache new pieces, batching those that always start at a pre-token boundary."""
        encoded = np.empty(len(pieces), object)
        is_batchable = np.fromiter(
            map(self._can_follow_any_text, pieces), bool, len(pieces)
        )
        encoded[~is_batchable] = [
            self._ids_of([piece]).tobytes() for piece in pieces[~is_batchable]
        ]
        if is_batchable.any():
            batchable = pieces[is_batchable]
            batch_starts = range(0, len(batchable), _PIECES_PER_CALL)
            ids = self._ids_of(
                ["".join(batchable[i : i + _PIECES_PER_CALL]) for i in batch_starts]
            )
            _, byte_offsets = to_binary_buffers(pa.array(batchable, pa.large_string()))
            offsets = np.searchsorted(
                np.cumsum(self._sizes[ids]), byte_offsets, side="right"
            )
            ids_per_piece = from_binary_buffers(
                ids.view(np.uint8), offsets * ids.itemsize
            )
            encoded[is_batchable] = ids_per_piece.to_numpy(zero_copy_only=False)
        self._known.update(zip(pieces, encoded))
        self._known_bytes += sum(map(len, pieces))
        return encoded

    def _can_follow_any_text(self, piece: str) -> bool:
        return self._sizes is not None and piece[0] == " " and piece[1:].isalnum()

    def _ids_of(self, texts: list[str]) -> np.ndarray:
        encodings = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), self._id_type
        )
