"""Build a trie of shared conversation prefixes and compute the savings from caching each one.

Conversations are sharded by id, and each shard traverses its local trie using bitmaps, so even a
greeting that starts a third of all conversations produces only one row per shard. Local nodes are
then merged by node key. Each node is owned by the shard containing its smallest member id, which
lets every shard aggregate its own subtrees without double counting. The number of passes is
independent of the trie's depth.

Only turn hashes are shuffled, and long conversations are split into segments across shards.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    collect_list,
    count,
    desc,
    lit,
    monotonically_increasing_id,
    regexp_count,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from haberdash.functions.values import or_zero, integer_divide
from haberdash.llm.corpus import null_to_empty
from haberdash.llm.turn_bitmaps import (
    LOCAL_NODE_SCHEMA,
    MAX_SHARD_MEMBERS,
    split_into_shards,
    traverse_shard,
)
from haberdash.operators.joins import lookup_join, union_all
from haberdash.operators.replay import RowIterator, replay
from haberdash.operators.running import with_row_numbers
from haberdash.sources.storage import materialize, short_lived_shuffles

_HASH_COLUMNS = ("high", "low")
_NODE_KEY = [*_HASH_COLUMNS, "depth"]
_SUBTREE_TOTALS = ("n_leaves", "saved_tokens")
_NODE_COLUMNS = ["conv_id", "depth", "words", "n_convs", "n_ends"]
_MEMBER_BATCH_SIZE = 256


@dataclass(frozen=True)
class PrefixTrie:
    """A trie whose nodes are identified by `conv_id` (smallest member id) and `depth` in turns.

    `nodes` also contains `words` (word count of the node's last turn), n_convs (member count),
    n_ends (members with no further turn), parent_conv_id, n_children, n_leaves, and saved_tokens
    (words saved in the subtree if each node is processed only once). `ends` lists the members that
    end at each node in ascending `conv_ids` arrays. A node may span several rows, which cover
    disjoint id ranges.
    """

    nodes: DataFrame
    ends: DataFrame


def build_prefix_trie(
    turns_df: DataFrame,
    conversations_df: DataFrame | None = None,
    turns_per_segment: int = 1024,
    shard_members: int = MAX_SHARD_MEMBERS,
) -> PrefixTrie:
    """Build a prefix trie from (conv_id, turn, role, text) rows, matching turns on role and text.

    A null role or text is treated as empty, and long texts are hashed in full. Null turns sort
    first, and rows with the same turn are ordered by hash. Duplicate rows count as separate turns.
    Rows with a null conv_id are dropped. `conversations_df` may list additional conv_id values,
    which end at the root if they have no turns. If there are no conversations, the trie has no
    root. Other columns are ignored.
    """
    with short_lived_shuffles(turns_df.sparkSession):
        indexed_df = _index_turns(turns_df, turns_per_segment)
        anchors_df = materialize(_compute_anchors(indexed_df, turns_per_segment))
        members_df = _build_members(
            indexed_df, anchors_df, conversations_df, turns_per_segment
        )
        local_df = materialize(_build_local_tries(members_df, shard_members))
        merged_df = materialize(_merge_local_nodes(local_df))
    ends_df = local_df.filter(size("ends") > 0).select(
        *_NODE_KEY, col("ends").alias("conv_ids")
    )
    return PrefixTrie(
        _aggregate_subtrees(
            local_df,
            _with_descendant_segments(merged_df, anchors_df, turns_per_segment),
        ),
        ends_df.join(merged_df, _NODE_KEY).select("conv_id", "depth", "conv_ids"),
    )


def with_end_digests(trie: PrefixTrie) -> DataFrame:
    """Add `ends_sha256`, an incremental hash of the comma-separated ids ending at each node."""

    def compute_digest(chunks: RowIterator) -> RowIterator:
        hasher = hashlib.sha256()
        for index, chunk in enumerate(chunks):
            hasher.update(
                ("," * bool(index) + ",".join(map(str, chunk["conv_ids"]))).encode()
            )
        yield chunk | {"ends_sha256": hasher.hexdigest()}

    chunks_df = trie.ends.withColumn("seq", col("conv_ids")[0])
    key_columns = ["conv_id", "depth"]
    digests_df = replay(
        chunks_df,
        key_columns,
        compute_digest,
        "conv_id bigint, depth bigint, ends_sha256 string",
    )
    empty_digest = hashlib.sha256().hexdigest()
    return trie.nodes.join(digests_df, key_columns, "left").fillna(
        empty_digest, "ends_sha256"
    )


def _index_turns(turns_df: DataFrame, turns_per_segment: int) -> DataFrame:
    """Return each turn's conv_id, 1-based position, hash, word count and segment start `depth`."""
    role = null_to_empty("role")
    text = null_to_empty("text")
    hashed_df = turns_df.dropna(subset="conv_id").select(
        col("conv_id").cast("bigint").alias("conv_id"),
        "turn",
        *(
            xxhash64(lit(hash_col), role, text).alias(hash_col)
            for hash_col in _HASH_COLUMNS
        ),
        regexp_count(text, lit(r"\S+")).cast("bigint").alias("words"),
        monotonically_increasing_id().alias("row"),
    )
    numbered_df = with_row_numbers(
        materialize(hashed_df), ["turn", *_HASH_COLUMNS, "row"], ["conv_id"]
    )
    return numbered_df.select(
        "conv_id",
        "position",
        *(xxhash64("position", hash_col).alias(hash_col) for hash_col in _HASH_COLUMNS),
        "words",
        _segment_start("position", turns_per_segment).alias("depth"),
    )


def _segment_start(position_col: str, turns_per_segment: int) -> Column:
    return integer_divide(col(position_col) - 1, turns_per_segment) * turns_per_segment


def _compute_anchors(indexed_df: DataFrame, turns_per_segment: int) -> DataFrame:
    """Return the key of the node (anchor) that a conversation reaches after each full segment."""
    full_segments_df = (
        indexed_df.groupBy("conv_id", "depth")
        .agg(
            count("*").alias("size"),
            *(bit_xor(hash_col).alias(hash_col) for hash_col in _HASH_COLUMNS),
        )
        .filter(col("size") == turns_per_segment)
    )
    running_window = Window.partitionBy("conv_id").orderBy("depth")
    prefix_hashes_df = full_segments_df.withColumns(
        {hash_col: bit_xor(hash_col).over(running_window) for hash_col in _HASH_COLUMNS}
    )
    return prefix_hashes_df.select(
        "conv_id", *_HASH_COLUMNS, (col("depth") + turns_per_segment).alias("depth")
    )


def _build_members(
    indexed_df: DataFrame,
    anchors_df: DataFrame,
    conversations_df: DataFrame | None,
    turns_per_segment: int,
) -> DataFrame:
    """Return segments with their anchors, by id. Only a conversation's last one has `length`."""
    turn = struct("position", *_HASH_COLUMNS, "words").alias("turn")
    input_dfs = [indexed_df.select("conv_id", "depth", turn), anchors_df]
    if conversations_df is not None:
        conv_ids_df = conversations_df.select(
            col("conv_id").cast("bigint").alias("conv_id")
        )
        input_dfs.append(conv_ids_df.dropna().distinct().withColumn("depth", lit(0)))
    turn_count = count("turn")
    return (
        union_all(input_dfs)
        .repartitionByRange("conv_id", "depth")
        .groupBy("conv_id", "depth")
        .agg(
            sort_array(collect_list("turn")).alias("turns"),
            when(turn_count < turns_per_segment, col("depth") + turn_count).alias(
                "length"
            ),
            *(or_zero(F.max(hash_col)).alias(hash_col) for hash_col in _HASH_COLUMNS),
        )
        .sortWithinPartitions("conv_id", "depth")
        .withColumn("number", monotonically_increasing_id())
    )


def _build_local_tries(members_df: DataFrame, shard_members: int) -> DataFrame:
    schema = to_arrow_schema(StructType.fromDDL(LOCAL_NODE_SCHEMA))

    def traverse_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(
            batch.slice(offset, _MEMBER_BATCH_SIZE).to_pylist()
            for batch in batches
            for offset in range(0, len(batch), _MEMBER_BATCH_SIZE)
        )
        for shard in split_into_shards(rows, shard_members):
            yield pa.RecordBatch.from_pylist(traverse_shard(shard), schema)

    return members_df.mapInArrow(traverse_partition, LOCAL_NODE_SCHEMA)


def _merge_local_nodes(local_df: DataFrame) -> DataFrame:
    """Merge local nodes into one row per node, with its own contribution to subtree totals."""
    member_count = F.sum("members")
    end_count = F.sum(size("ends"))
    word_count = F.max("words")
    return local_df.groupBy(_NODE_KEY).agg(
        F.min("least_id").alias("conv_id"),
        word_count.alias("words"),
        member_count.alias("n_convs"),
        end_count.alias("n_ends"),
        (member_count == end_count).cast("bigint").alias("n_leaves"),
        ((member_count - 1) * word_count).alias("saved_tokens"),
    )


def _with_descendant_segments(
    merged_df: DataFrame, anchors_df: DataFrame, turns_per_segment: int
) -> DataFrame:
    """Add to each anchor the totals of its descendants, which are not visible to its shard.

    A node's ancestor anchors are those on the path of its smallest member.
    """
    sum_exprs = [F.sum(name).alias(name) for name in _SUBTREE_TOTALS]
    segment_totals_df = (
        merged_df.filter(col("depth") > turns_per_segment)
        .groupBy("conv_id", _segment_start("depth", turns_per_segment).alias("depth"))
        .agg(*sum_exprs)
    )
    suffix_window = Window.partitionBy("conv_id").orderBy(desc("depth"))
    descendant_totals_df = (
        anchors_df.join(segment_totals_df, ["conv_id", "depth"], "left")
        .withColumns(
            {name: F.sum(name).over(suffix_window) for name in _SUBTREE_TOTALS}
        )
        .groupBy(_NODE_KEY)
        .agg(struct(*sum_exprs).alias("below"))
    )
    updated_totals = {
        name: col(name) + or_zero(f"below.{name}") for name in _SUBTREE_TOTALS
    }
    return (
        merged_df.join(descendant_totals_df, _NODE_KEY, "left")
        .withColumns(updated_totals)
        .drop("below")
    )


def _aggregate_subtrees(local_df: DataFrame, merged_df: DataFrame) -> DataFrame:
    """Compute partial subtree totals over the nodes each shard owns, then sum across shards."""
    count_columns = ("n_children", *_SUBTREE_TOTALS)

    def aggregate_shard(unsorted_nodes: pa.Table) -> pa.Table:
        nodes = unsorted_nodes.sort_by("place")
        is_owned = nodes["is_owned"].to_numpy()
        subtree_ends = nodes["until"].to_numpy()
        owned_parents = nodes["parent"].filter(nodes["is_owned"]).drop_null().to_numpy()
        columns = {name: nodes[name] for name in _NODE_COLUMNS} | {
            "parent_conv_id": nodes["conv_id"].take(nodes["parent"]),
            "n_children": np.bincount(owned_parents, minlength=len(nodes)),
        }
        for name in _SUBTREE_TOTALS:
            prefix_sums = np.append(0, np.cumsum(nodes[name].to_numpy() * is_owned))
            columns[name] = (prefix_sums[subtree_ends] - prefix_sums[:-1]) * (
                nodes["members"].to_numpy() > 0
            )
        return pa.table(columns)

    is_owned = (col("least_id") == col("conv_id")) & (col("members") > 0)
    schema = ", ".join(
        f"{name} bigint" for name in (*_NODE_COLUMNS, "parent_conv_id", *count_columns)
    )
    return (
        lookup_join(local_df.drop("words", "ends"), merged_df, _NODE_KEY, "inner")
        .withColumn("is_owned", is_owned)
        .drop(*_HASH_COLUMNS, "least_id")
        .groupBy("shard")
        .applyInArrow(aggregate_shard, schema)
        .groupBy(_NODE_COLUMNS)
        .agg(
            F.max("parent_conv_id").alias("parent_conv_id"),
            *(F.sum(name).alias(name) for name in count_columns),
        )
    )
