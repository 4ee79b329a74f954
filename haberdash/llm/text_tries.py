"""Exact duplicate detection using radix tries of full texts.

Texts are range-partitioned by prefix. Each boundary is the shortest prefix that separates its two
neighbours, so texts with a common prefix can span as many ranges as needed. Each range inserts its
texts into compressed tries whose terminal nodes store the smallest id. Equality is never decided by
a hash.

The same trie pass also runs map-side, before the shuffle. Rows flagged as duplicates there are
shuffled without their text and to an arbitrary range, so even a text that makes up a third of the
table causes no skew.
"""

from collections.abc import Iterator
from itertools import pairwise
from os.path import commonprefix

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    log,
    max_by,
    octet_length,
    pmod,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    substring,
    when,
    xxhash64,
)

from haberdash.llm.batches import iter_slices
from haberdash.llm.corpus import (
    to_hex64,
    floor_index,
    null_to_empty,
    get_shuffle_partitions,
    summarize_ranges,
)

# Texts that share a prefix this long are ordered by hash, which caps the length of a boundary key.
MAX_PREFIX_BYTES = 128

_SAMPLES_PER_RANGE = 64
_SLICE_BYTES = 8 << 20
_NODE_BYTES = 200


class TrieNode:
    """A node with incoming edge `label`. `least` is the smallest id of any text that ends here."""

    __slots__ = ("label", "children", "least")

    def __init__(self, label: bytes):
        self.label = label
        self.children = {}
        self.least = None


class RadixTrie:
    """A compressed trie of byte strings. `size` is its approximate memory usage in bytes."""

    def __init__(self):
        self.root, self.size = TrieNode(b""), 0

    def insert(self, text: bytes, doc_id: int) -> TrieNode:
        """Insert a text and return its terminal node, which stays valid after later insertions."""
        node, pos = self.root, 0
        while pos < len(text):
            child = node.children.get(text[pos])
            if child is None:
                child = node.children[text[pos]] = TrieNode(text[pos:])
                self.size += _NODE_BYTES + len(child.label)
            elif not text.startswith(child.label, pos):
                old_child = child
                prefix_len = _common_prefix_length(child.label, text, pos)
                child = node.children[text[pos]] = TrieNode(
                    old_child.label[:prefix_len]
                )
                old_child.label = old_child.label[prefix_len:]
                child.children[old_child.label[0]] = old_child
                self.size += _NODE_BYTES
            node, pos = child, pos + len(child.label)
        node.least = doc_id if node.least is None else min(node.least, doc_id)
        return node


def flag_exact_duplicates(
    documents: DataFrame, max_trie_bytes: int = 64 << 20
) -> DataFrame:
    """Replace `text` with `is_copy`, which is true if a row with a smaller doc_id has the same text.

    Null texts are treated as empty, and long texts are compared without truncation. Rows with the
    same id and text do not count as duplicates of each other, and a row with a null id is neither a
    duplicate nor an original. Empty input produces empty output. An existing `is_copy` column is
    replaced, and all others are preserved. A task starts a new trie once the current one exceeds
    `max_trie_bytes`.
    """
    text = null_to_empty("text").cast("binary")
    hashed_df = documents.drop("is_copy").select(
        col("doc_id").cast("bigint").alias("doc_id"),
        text.alias("text"),
        xxhash64(text).alias("digest"),
        when(col("doc_id").isNull(), False).alias("is_copy"),
        struct("*").dropFields("text").alias("row"),
    )
    boundaries = compute_range_boundaries(hashed_df)
    hash_partition = pmod(
        xxhash64("doc_id", spark_partition_id()), lit(len(boundaries))
    )
    range_partition = when(
        col("is_copy").isNull(), floor_index(boundaries, _sort_key())
    )
    partitioned_df = (
        _mark_local_duplicates(hashed_df, max_trie_bytes)
        .withColumn("range", range_partition.otherwise(hash_partition).cast("int"))
        .repartitionById(len(boundaries), "range")
    )
    is_copy = coalesce("is_copy", lit(False)).alias("is_copy")
    return _mark_local_duplicates(partitioned_df, max_trie_bytes).select(
        "row.*", is_copy
    )


def compute_range_boundaries(df: DataFrame) -> list[str]:
    """Return the shortest hex prefixes that split the distinct texts into equal-size ranges.

    `df` must have a binary `text` column and its `digest`. One text is sampled per hash bucket,
    weighted by size, and duplicates get the same sampling priority. The sample only affects how
    evenly the ranges are balanced.
    """
    bucket = pmod("digest", lit(_SAMPLES_PER_RANGE * get_shuffle_partitions(df)))
    uniform = (shiftrightunsigned("digest", 24) + 1) / 2**40
    priority = log(uniform) / (octet_length("text") + _NODE_BYTES)
    candidates_df = df.select(
        bucket.alias("cell"), priority.alias("lot"), _sort_key().alias("key")
    )
    sample_df = candidates_df.groupBy("cell").agg(max_by("key", "lot").alias("key"))
    ranges = summarize_ranges(sample_df, F.max("key"))
    adjacent_keys = ((high, low) for (_, high), (low, _) in pairwise(ranges))
    return [
        "",
        *(low[: len(commonprefix([high, low])) + 1] for high, low in adjacent_keys),
    ]


def _sort_key() -> Column:
    return concat(
        F.hex(substring("text", 1, MAX_PREFIX_BYTES)), to_hex64(col("digest"))
    )


def _mark_local_duplicates(df: DataFrame, max_trie_bytes: int) -> DataFrame:
    """Set `is_copy` and clear `text` for rows whose text has a smaller id in the same partition.

    Rows are sorted by hash so that the trie can be reset between hash values and task retries
    produce the same flags.
    """

    def mark_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, last_digest = RadixTrie(), None
        for batch in batches:
            for chunk in (
                batch[row_slice]
                for row_slice in iter_slices(batch["text"], _SLICE_BYTES)
            ):
                columns = chunk.select(
                    ["doc_id", "text", "digest", "is_copy"]
                ).to_pydict()
                flags, terminals = columns["is_copy"], {}
                for row_idx, (doc_id, text, digest, is_copy) in enumerate(
                    zip(*columns.values())
                ):
                    if is_copy is None:
                        if trie.size > max_trie_bytes and digest != last_digest:
                            trie = RadixTrie()
                        terminals[row_idx], last_digest = (
                            trie.insert(text, doc_id),
                            digest,
                        )
                for row_idx, terminal in terminals.items():
                    flags[row_idx] = terminal.least < columns["doc_id"][row_idx] or None
                flag_array = pa.array(flags, pa.bool_())
                updates = {
                    "is_copy": flag_array,
                    "text": pc.if_else(flag_array.is_null(), chunk["text"], b""),
                }
                yield pa.record_batch(
                    dict(zip(chunk.schema.names, chunk.columns)) | updates
                )

    return df.sortWithinPartitions("digest", "doc_id").mapInArrow(
        mark_partition, df.schema.toNullable()
    )


def _common_prefix_length(label: bytes, text: bytes, offset: int) -> int:
    """Return the length of the common prefix of `label` and `text[offset:]`, using binary search."""
    low, high = 0, min(len(label), len(text) - offset)
    while low < high:
        middle = (low + high + 1) // 2
        if text.startswith(label[low:middle], offset + low):
            low = middle
        else:
            high = middle - 1
    return low
