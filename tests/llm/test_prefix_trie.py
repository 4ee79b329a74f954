"""Test the conversation prefix trie against a reference implementation, using synthetic turns."""

from random import Random

import pytest
from pyspark.sql.functions import explode

from haberdash.llm.prefix_trie import build_prefix_trie, with_end_digests
from tests.llm.texts import generate_text, make_df, with_conflicting_columns
from tests.llm.tries import build_reference_trie
from tests.support.tables import assert_same_rows, values

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def make_turns_df(spark, rows: list[tuple]):
    return with_conflicting_columns(make_df(spark, rows, TURNS_SCHEMA))


def to_comparable_trie(trie):
    return with_end_digests(trie).drop("words", "n_ends")


@pytest.mark.parametrize("stretch_turns, shard_members", [(1024, 4096), (3, 5), (1, 2)])
def test_trie_is_independent_of_chunk_and_shard_size(
    spark, many_tasks, stretch_turns, shard_members
):
    rng = Random(stretch_turns)
    messages = [
        ("user", "hello there"),
        ("assistant", "hello there"),
        ("user", "one two\tthree"),
    ]
    conversations = {
        conv_id: rng.choices(messages, [8, 1, 1], k=rng.randrange(11))
        for conv_id in range(-20, 130)
    }
    rows = [
        (conv_id, 10 * i, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    conv_ids_df = make_df(
        spark, [(conv_id,) for conv_id in [*conversations, 7, None]], "conv_id bigint"
    )
    trie = build_prefix_trie(
        make_turns_df(spark, rows), conv_ids_df, stretch_turns, shard_members
    )
    assert_same_rows(to_comparable_trie(trie), build_reference_trie(conversations))


def test_handles_nulls_duplicates_and_long_texts(spark):
    long_text = generate_text(1, 70_000)
    rows = [
        *[(1, None, None, None), (1, 0, "user", long_text), (1, 0, "user", long_text)],
        *[(2, -4, "", ""), (2, 5, "user", long_text), (2, 6, "user", long_text + "!")],
        *[(3, 0, "ab", "c"), (4, 0, "a", "bc"), (None, 0, "user", "nobody")],
    ]
    conversations = {
        1: [("", ""), ("user", long_text), ("user", long_text)],
        2: [("", ""), ("user", long_text), ("user", long_text + "!")],
        3: [("ab", "c")],
        4: [("a", "bc")],
    }
    assert_same_rows(
        to_comparable_trie(build_prefix_trie(make_turns_df(spark, rows))),
        build_reference_trie(conversations),
    )


def test_tied_turns_sort_deterministically_and_swapped_turns_differ(spark):
    rows = [(1, 0, "u", "a"), (1, 0, "u", "b"), (2, 0, "u", "b"), (2, 0, "u", "a")]
    rows += [(3, 0, "u", "x"), (3, 1, "u", "y"), (4, 0, "u", "y"), (4, 1, "u", "x")]
    ends_df = build_prefix_trie(make_turns_df(spark, rows)).ends
    members_df = ends_df.select("conv_id", explode("conv_ids").alias("member"))
    assert values(members_df, "conv_id", "member") == [(1, 1), (1, 2), (3, 3), (4, 4)]


def test_duplicate_conversation_ids_are_sharded_across_rows(spark):
    rows = [(conv_id, 0, "user", "hi") for conv_id in range(3000)]
    trie = build_prefix_trie(make_turns_df(spark, rows), shard_members=100)
    assert max(map(len, values(trie.ends, "conv_ids"))) == 100
    assert_same_rows(
        to_comparable_trie(trie),
        build_reference_trie({row[0]: [row[2:]] for row in rows}),
    )


def test_handles_conversations_with_thousands_of_turns(spark):
    turns_df = spark.range(20_001).selectExpr(
        "id % 2 conv_id", "id turn", "'u' role", "'a b' text"
    )
    nodes_df = build_prefix_trie(turns_df).nodes
    expected = [(depth, 1, 2 * (10_001 - max(depth, 1))) for depth in range(10_002)]
    assert values(nodes_df, "depth", "n_leaves", "saved_tokens") == expected


def test_empty_input_returns_no_nodes(spark):
    assert (
        to_comparable_trie(build_prefix_trie(make_turns_df(spark, []))).collect() == []
    )
