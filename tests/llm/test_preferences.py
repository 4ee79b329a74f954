import base64
from os.path import commonprefix
from random import Random

import pytest

from haberdash.llm.preferences import format_preferences
from tests.llm.texts import make_df, with_conflicting_columns
from tests.support.tables import collect_rows

TURNS_SCHEMA = "conv_id bigint, turn int, role string, text string"
START, END = 256, 257

# All conversations in this file are synthetic.
PREFIX_TURNS = [
    (0, "system", "Be brief"),
    (1, "user", "Hi"),
    (2, "assistant", "Hi"),
    (3, "user", "2+2"),
]
LONG_CONVERSATION = [(n, ("user", "assistant")[n % 2], f"turn {n}") for n in range(25)]
PAIRS = {
    1: ([*PREFIX_TURNS, (4, "assistant", "4")], [*PREFIX_TURNS, (4, "assistant", "5")]),
    2: (
        [
            (0, "user", "Q"),
            (1, "assistant", "é"),
            (2, "user", "more"),
            (3, "assistant", "same"),
        ],
        [
            (0, "user", "Q"),
            (1, "assistant", "B"),
            (2, "user", "more"),
            (3, "assistant", "same"),
        ],
    ),
    3: (PREFIX_TURNS, PREFIX_TURNS),
    4: (PREFIX_TURNS[:3], PREFIX_TURNS[:2]),
    5: ([], PREFIX_TURNS),
    6: (
        [(0, None, None), (0, None, None), (None, "assistant", "<|im_end|>")],
        [(0, "", ""), (None, "assistant", "x" * 100_000)],
    ),
    7: (
        [(0, "user", "b"), (0, "user", "a"), (1, "assistant", "")],
        [(0, "user", "a"), (1, "assistant", "")],
    ),
    8: (LONG_CONVERSATION, [*LONG_CONVERSATION[:13], (13, "assistant", "other")]),
    9: (
        [*LONG_CONVERSATION, (None, "assistant", "yes")],
        [*LONG_CONVERSATION, (None, "assistant", "no")],
    ),
    10: [[(5, "user", "Q"), (2000, "assistant", answer)] for answer in "AB"],
    None: ([(0, "assistant", "A")], [(0, "user", "A"), (1, "assistant", "B")]),
}


@pytest.fixture(scope="module")
def ranks(tmp_path_factory) -> str:
    """Write a single-byte vocabulary, so token IDs are easy to decode, and return its path."""
    path = tmp_path_factory.mktemp("ranks") / "bytes.tiktoken"
    path.write_bytes(
        b"".join(base64.b64encode(bytes([n])) + b" %d\n" % n for n in range(256))
    )
    return str(path)


@pytest.fixture(scope="module")
def pairs(spark, ranks) -> dict:
    rows_by_side = (
        [(conv_id, *turn) for conv_id in PAIRS for turn in PAIRS[conv_id][side]]
        for side in (0, 1)
    )
    chosen_df, rejected_df = (
        with_conflicting_columns(make_df(spark, rows, TURNS_SCHEMA))
        for rows in rows_by_side
    )
    formatted_df = format_preferences(
        chosen_df, rejected_df, ranks_path=ranks, turns_per_row=10
    )
    return {(row["conv_id"], row["part"]): row for row in collect_rows(formatted_df)}


def render_chat(turns) -> str:
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for _, role, text in turns)


def decode_tokens(ids) -> str:
    special_tokens = {START: b"<|im_start|>", END: b"<|im_end|>"}
    return b"".join(
        special_tokens.get(token_id) or bytes([token_id]) for token_id in ids
    ).decode()


def decode_loss_tokens(pair: dict, side: str) -> str:
    return decode_tokens(
        token_id
        for token_id, in_loss in zip(pair[f"{side}_ids"], pair[f"{side}_mask"])
        if in_loss
    )


def test_common_prefix_is_rendered_once(pairs):
    pair = pairs[1, 0]
    assert (pair["status"], pair["shared_turns"], pair["prompt"]) == (
        "ok",
        4,
        render_chat(PREFIX_TURNS),
    )
    assert pair["chosen"] == "<|im_start|>assistant\n4<|im_end|>\n"
    assert decode_loss_tokens(pair, "rejected") == "5<|im_end|>"


def test_completion_keeps_turns_after_divergence_with_assistant_only_loss(pairs):
    assert pairs[2, 0]["shared_turns"] == 1
    assert decode_loss_tokens(pairs[2, 0], "chosen") == "é<|im_end|>same<|im_end|>"


def test_token_ids_decode_to_text_and_match_mask_length(pairs):
    for pair in pairs.values():
        assert all(
            decode_tokens(pair[f"{name}_ids"]) == pair[name]
            for name in ("prompt", "chosen", "rejected")
        )
        assert all(
            len(pair[f"{name}_ids"]) == len(pair[f"{name}_mask"])
            for name in ("chosen", "rejected")
        )


def test_flags_identical_and_unanswered_pairs(pairs):
    actual = [
        (pairs[conv_id, 0]["status"], pairs[conv_id, 0]["shared_turns"])
        for conv_id in (3, 4, 5)
    ]
    assert actual == [("identical", 4), ("no_answer", 2), ("no_answer", 0)]


def test_handles_nulls_tied_turns_and_injected_special_tokens(pairs):
    assert pairs[6, 0]["prompt"] == render_chat([(0, "", "")])
    assert pairs[6, 0]["chosen_ids"].count(END) == 1
    assert sum(pairs[6, 0]["rejected_mask"]) == 100_001
    assert (pairs[7, 0]["prompt"], pairs[7, 0]["chosen"]) == (
        "",
        render_chat(sorted(PAIRS[7][0])),
    )
    assert (pairs[None, 0]["status"], pairs[None, 0]["shared_turns"]) == ("ok", 0)


def test_long_pair_parts_concatenate_to_full_text(pairs):
    parts = [pairs[8, part] for part in range(3)]
    assert "".join(part["prompt"] for part in parts) == render_chat(
        LONG_CONVERSATION[:13]
    )
    assert "".join(part["chosen"] for part in parts) == render_chat(
        LONG_CONVERSATION[13:]
    )


def test_null_turn_number_sorts_last_in_long_pair(pairs):
    parts = [pairs[9, part] for part in range(4)]
    assert "".join(part["prompt"] for part in parts) == render_chat(LONG_CONVERSATION)
    assert [decode_loss_tokens(part, "rejected") for part in parts] == [
        "",
        "",
        "",
        "no<|im_end|>",
    ]


def test_short_pair_is_one_row_regardless_of_turn_numbers(pairs):
    assert [key for key in pairs if key[0] == 10] == [(10, 0)]
    assert (
        pairs[10, 0]["shared_turns"],
        decode_loss_tokens(pairs[10, 0], "chosen"),
    ) == (1, "A<|im_end|>")
    assert [pairs[conv_id, 0]["n_parts"] for conv_id in (6, 8, 9, 10)] == [1, 3, 4, 1]


def test_random_pairs_split_at_longest_common_prefix(spark, ranks):
    rng, pairs_by_id = Random(0), {}
    for conv_id in range(80):
        turn_numbers = sorted(rng.sample(range(40), rng.randrange(1, 12)))
        pairs_by_id[conv_id] = [
            [(n, "assistant", rng.choice("aaaaaab")) for n in turn_numbers]
            for _ in "12"
        ]
    rows_by_side = (
        [
            (conv_id, *turn)
            for conv_id in pairs_by_id
            for turn in pairs_by_id[conv_id][side]
        ]
        for side in (0, 1)
    )
    chosen_df, rejected_df = (
        make_df(spark, rows, TURNS_SCHEMA) for rows in rows_by_side
    )
    actual = collect_rows(
        format_preferences(chosen_df, rejected_df, ranks_path=ranks, turns_per_row=4)
    )
    for conv_id, pair in pairs_by_id.items():
        parts = sorted(
            (row for row in actual if row["conv_id"] == conv_id),
            key=lambda row: row["part"],
        )
        assert [row["part"] for row in parts] == list(range(parts[0]["n_parts"]))
        prefix = commonprefix(pair)
        expected = [prefix, *(side[len(prefix) :] for side in pair)]
        for name, turns in zip(("prompt", "chosen", "rejected"), expected):
            assert "".join(row[name] for row in parts) == render_chat(turns)


def test_encodes_over_a_million_consecutive_spaces(spark, ranks):
    turn = (0, "user", " " * 1_100_000 + "x")
    turns_df = make_df(spark, [(1, *turn)], TURNS_SCHEMA)
    (pair,) = format_preferences(turns_df, turns_df, ranks_path=ranks).collect()
    assert decode_tokens(pair.prompt_ids) == render_chat([turn])


def test_text_is_shuffled_once_with_broadcast_disabled(spark, ranks, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    input_dfs = (
        make_df(spark, [(1, *turn) for turn in side], TURNS_SCHEMA) for side in PAIRS[1]
    )
    formatted_df = format_preferences(*input_dfs, ranks_path=ranks)
    plan = formatted_df._jdf.queryExecution().executedPlan().toString()
    # One shuffle for the texts and one for the divergence points they are joined to.
    assert plan.count("Exchange hashpartitioning") == 2
    assert [pair["prompt"] for pair in collect_rows(formatted_df)] == [
        render_chat(PREFIX_TURNS)
    ]


def test_empty_input_returns_no_pairs(spark, ranks):
    empty_df = make_df(spark, [], TURNS_SCHEMA)
    assert format_preferences(empty_df, empty_df, ranks_path=ranks).count() == 0
