"""On-disk tokenized corpus: Huffman-coded token ids in document order, with random access.

A corpus directory contains `code.json`, with the code length of every token id, and Parquet files
under `documents`. These have one row per document: doc_id, `start` (its offset in the corpus token
stream), n_tokens, `bits`, and the `checkpoints` where its token blocks begin. Sorted by file name,
they are in ascending doc_id order. `code.json` is written last and serves as the commit marker.

Texts are tokenized once, in the tasks that read them. Only per-token counts are collected to the
driver, and documents are shuffled only once, in Huffman-coded form, when they are smallest.
"""

import json
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    monotonically_increasing_id,
    xxhash64,
)
from tokenizers import Tokenizer

from haberdash.functions.values import constant_array
from haberdash.llm.batches import from_binary_buffers, to_binary_buffers, iter_slices
from haberdash.llm.corpus import to_hex64, floor_index, summarize_ranges
from haberdash.llm.huffman import HuffmanCode, compute_code_lengths
from haberdash.llm.tokenizing import tokenize
from haberdash.sources.storage import (
    Folder,
    materialize,
    scratch_scope,
    short_lived_shuffles,
)

_CODEBOOK_FILE = "code.json"
_DOCUMENTS_DIR = "documents"
_STORAGE_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, bits binary, checkpoints array<bigint>"
_SLICE_BYTES = 1 << 20


def write_token_files(
    documents: DataFrame,
    path: str,
    tokenizer: Tokenizer,
    end_id: int,
    max_code_bits: int = 20,
    block_ids: int = 256,
) -> None:
    """Write each document's token ids, followed by `end_id`, to a new or empty directory.

    A null or empty text produces only `end_id`. Long texts are encoded whole, so memory use grows
    with document length. Null doc_ids sort first, ties on doc_id are broken by a hash of the text,
    and duplicate rows are preserved. Empty input produces a corpus with no documents. Columns other
    than doc_id and text are ignored.
    """
    if end_id < 0 or block_ids < 1:
        raise ValueError("end_id must not be negative, and block_ids must be positive")
    spark = documents.sparkSession
    directory = Folder(spark, path)
    if directory.names():
        raise FileExistsError(directory.uri)
    max_token_id = max(end_id, *tokenizer.get_vocab().values())
    id_dtype = np.min_scalar_type(max_token_id)

    # String order of these keys matches signed doc_id order. The unique suffix allows even
    # duplicate rows to be split across partitions.
    doc_id = col("doc_id").cast("bigint")
    sort_key = concat(
        coalesce(to_hex64(doc_id.bitwiseXOR(-(2**63))), lit("-")),
        to_hex64(xxhash64("text")),
        to_hex64(monotonically_increasing_id()),
    )
    texts = documents.select(sort_key.alias("key"), doc_id.alias("doc_id"), "text")
    with scratch_scope(), short_lived_shuffles(spark):
        tokenized_df = materialize(
            tokenize(texts, tokenizer, end_id, id_dtype), compression="zstd"
        )
        code_lengths = compute_code_lengths(
            _count_token_ids(tokenized_df, id_dtype, max_token_id + 1), max_code_bits
        )
        encoded_df = _encode_documents(
            tokenized_df, id_dtype, HuffmanCode(code_lengths, block_ids)
        )
        _sort_with_offsets(encoded_df, tokenized_df).write.parquet(
            f"{directory.uri}/{_DOCUMENTS_DIR}"
        )
    codebook = {
        "end_id": end_id,
        "block_ids": block_ids,
        "lengths": code_lengths.tolist(),
    }
    directory.create_text(_CODEBOOK_FILE, json.dumps(codebook))


def read_token_files(
    spark: SparkSession,
    path: str,
    start: int = 0,
    stop: int = 2**63 - 1,
    packed: bool = False,
) -> DataFrame:
    """Read a tokenized corpus as one (doc_id, start, n_tokens, ids) row per document.

    `ids` is an array or, if `packed`, 32-bit little-endian bytes. Only positions in [start, stop)
    of the token stream are decoded, so the first and last documents may be truncated. Raises
    FileNotFoundError if the directory is incomplete.
    """
    directory = Folder(spark, path)
    if not directory.holds(_CODEBOOK_FILE):
        raise FileNotFoundError(f"{directory.uri}/{_CODEBOOK_FILE}")
    codebook = json.loads(directory.read_text(_CODEBOOK_FILE))
    codec = HuffmanCode(np.array(codebook["lengths"], np.uint8), codebook["block_ids"])

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in (
                batch[row_slice]
                for row_slice in iter_slices(batch["bits"], _SLICE_BYTES)
            ):
                doc_starts = chunk["start"].to_numpy()
                local_starts = np.maximum(start - doc_starts, 0)
                counts = (
                    np.minimum(stop - doc_starts, chunk["n_tokens"].to_numpy())
                    - local_starts
                )
                ids = codec.decode(
                    chunk["bits"],
                    chunk["checkpoints"],
                    local_starts,
                    local_starts + counts,
                )
                offsets = np.append(0, np.cumsum(counts))
                if packed:
                    ids_per_doc = from_binary_buffers(
                        ids.astype("<u4", copy=False).view(np.uint8), 4 * offsets
                    )
                else:
                    ids_per_doc = pa.ListArray.from_arrays(offsets, ids.view(np.int32))
                columns = [
                    chunk["doc_id"],
                    doc_starts + local_starts,
                    counts,
                    ids_per_doc,
                ]
                yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])

    encoded_df = spark.read.schema(_STORAGE_SCHEMA).parquet(
        f"{directory.uri}/{_DOCUMENTS_DIR}"
    )
    overlaps_range = (col("start") < stop) & (col("start") + col("n_tokens") > start)
    ids_type = "binary" if packed else "array<int>"
    return encoded_df.filter(overlaps_range & lit(start < stop)).mapInArrow(
        decode_batches, f"doc_id bigint, start bigint, n_tokens bigint, ids {ids_type}"
    )


def _count_token_ids(
    tokenized_df: DataFrame, id_dtype: np.dtype, vocab_size: int
) -> np.ndarray:
    """Count occurrences of each token id in the corpus, pre-aggregating within each partition."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size, np.int64)
        for batch in batches:
            for row_slice in iter_slices(batch["ids"], _SLICE_BYTES):
                data, _ = to_binary_buffers(batch["ids"][row_slice])
                counts += np.bincount(data.view(id_dtype), minlength=vocab_size)
        yield pa.record_batch(
            [np.flatnonzero(counts), counts[counts > 0]], ["id", "count"]
        )

    partial_counts = tokenized_df.select("ids").mapInArrow(
        count_partition, "id bigint, count bigint"
    )
    totals = partial_counts.groupBy("id").agg(F.sum("count").alias("count")).toArrow()
    counts = np.zeros(vocab_size, np.int64)
    counts[totals["id"].to_numpy()] = totals["count"].to_numpy()
    return counts


def _encode_documents(
    tokenized_df: DataFrame, id_dtype: np.dtype, codec: HuffmanCode
) -> DataFrame:
    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in (
                batch[row_slice]
                for row_slice in iter_slices(batch["ids"], _SLICE_BYTES)
            ):
                data, offsets = to_binary_buffers(chunk["ids"])
                bits, checkpoints = codec.encode(
                    data.view(id_dtype), offsets // id_dtype.itemsize
                )
                encoded = chunk.drop_columns("ids").append_column("bits", bits)
                yield encoded.append_column("checkpoints", checkpoints)

    return tokenized_df.mapInArrow(
        encode_batches,
        "key string, doc_id bigint, n_tokens bigint, bits binary, checkpoints array<bigint>",
    )


def _sort_with_offsets(encoded_df: DataFrame, tokenized_df: DataFrame) -> DataFrame:
    """Sort by key and add `start`. Range offsets are computed from keys and token counts only."""
    ranges = summarize_ranges(
        tokenized_df.select("key", "n_tokens"), F.sum("n_tokens")
    ) or [("", 0)]
    lower_bounds, token_counts = zip(*ranges)
    range_offset = constant_array(accumulate(token_counts, initial=0), "bigint")[
        col("range")
    ]
    running_window = (
        Window.partitionBy("range")
        .orderBy("key")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    start = range_offset + F.sum("n_tokens").over(running_window) - col("n_tokens")
    return (
        encoded_df.withColumn("range", floor_index(lower_bounds, col("key")))
        .repartitionById(len(ranges), "range")
        .select("doc_id", start.alias("start"), "n_tokens", "bits", "checkpoints")
    )
