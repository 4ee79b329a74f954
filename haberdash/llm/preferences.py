"""Format preference pairs for training: a shared prompt and two completions with loss masks.

The point where the chosen and rejected conversations diverge is found by comparing turn hashes, so
the text is shuffled only once. That shuffle partitions long conversations into segments of turns.
The shared prefix is rendered and tokenized once.
"""

import base64
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_set,
    floor,
    greatest,
    isnull,
    least,
    lit,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from haberdash.functions.values import first_match
from haberdash.llm.corpus import to_valid_utf8, resolve_tokenizer_path
from haberdash.operators.joins import lookup_join
from haberdash.sources.storage import materialize, short_lived_shuffles

DEFAULT_RANKS_FILE = "byte_bpe_50k.tiktoken"

# Pre-tokenization pattern that byte-level BPE applies before merging.
BPE_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_RENDERED_SCHEMA = """
    prompt string, prompt_ids array<int>,
    chosen string, chosen_ids array<int>, chosen_mask array<boolean>,
    rejected string, rejected_ids array<int>, rejected_mask array<boolean>
"""
_BATCH_ROWS = 256
_NO_TURN_SENTINEL = 2**63 - 1
# The split pattern backtracks on whitespace, so very long whitespace runs are encoded in chunks.
_LONG_WHITESPACE_PATTERN = re.compile(r"(\s{10000})")


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as `start`, role, newline, text, `end`, newline.

    The two special tokens use the first two ids after the vocabulary. Inside message text they are
    encoded as ordinary characters, so a message cannot inject a turn.
    """

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    trained_role: str = "assistant"


def format_preferences(
    chosen_df: DataFrame,
    rejected_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    ranks_path: str | None = None,
    turns_per_row: int = 1024,
) -> DataFrame:
    """Pair two tables of zero-indexed turns (conv_id, turn, role, text) by conv_id.

    Returns conv_id, part, n_parts, status and shared_turns, the text and token ids of the `prompt`,
    and the text, ids and mask of the `chosen` and `rejected` completions. The mask is true for the
    text and end token of the trained role's turns. Status is 'ok' if both completions contain such
    a turn, 'identical' if the two sides never diverge, and 'no_answer' otherwise, for example when
    one side is missing.

    A pair normally produces one row (part 0), regardless of turn numbering. A pair with more than
    `turns_per_row` turns may span `n_parts` rows, whose columns concatenate to the full pair.

    A null role or text is treated as empty, null turns sort last, and a null conv_id forms its own
    group. Duplicate rows are deduplicated. Rows with the same turn are ordered by role, then text,
    and belong to the prompt only if all of them are shared. Long texts are not truncated, and empty
    inputs produce no pairs.

    `ranks_path` is the path to a tiktoken rank file, looked up in TOKENIZER_DIR by default.
    """
    segment = floor(greatest("turn", lit(0)) / turns_per_row)
    turns_df = (
        _normalize_turns(chosen_df, True)
        .unionByName(_normalize_turns(rejected_df, False))
        .withColumn("stretch", segment)
    )
    with short_lived_shuffles(turns_df.sparkSession):
        compared_df = _compare_segments(turns_df, template.trained_role)
        segments_df = materialize(_assign_parts(compared_df, turns_per_row))
        divergence_df = materialize(_find_divergence_points(segments_df))
        # The first segment is always part 0, so only the rare later turns need a join for theirs.
        is_first_segment = col("stretch") == 0
        join_keys = ["pair", "stretch"]
        later_turns_df = materialize(
            turns_df.filter(~is_first_segment).join(
                segments_df.select(*join_keys, "part"), join_keys
            )
        )
    turns_df = (
        turns_df.filter(is_first_segment)
        .withColumn("part", lit(0))
        .unionByName(later_turns_df)
    )
    position = coalesce("turn", "after_last")
    is_shared = position < col("fork")
    is_chosen = col("is_chosen")

    def collect_turns(condition: Column) -> Column:
        turn = struct(position.alias("turn"), "role", "text")
        return sort_array(collect_set(when(condition, turn)))

    # Null turns are shuffled with the first segment, but form a separate last part of a long pair.
    is_appended = col("turn").isNull() & (col("n_parts") > 1)
    part = when(is_appended, col("n_parts") - 1).otherwise(col("part"))
    sections_df = (
        turns_df.join(divergence_df, ["pair", "part"])
        .filter(is_chosen | ~is_shared)
        .groupBy(
            "pair",
            col("part").alias("joined_on"),
            part.alias("part"),
            "n_parts",
            "status",
        )
        .agg(
            collect_turns(is_shared).alias("prompt"),
            collect_turns(~is_shared & is_chosen).alias("chosen"),
            collect_turns(~is_chosen).alias("rejected"),
        )
        .withColumn("shared_turns", size("prompt"))
        .select("pair.conv_id", "*")
        .drop("pair", "joined_on")
    )
    path = Path(resolve_tokenizer_path(ranks_path, DEFAULT_RANKS_FILE))
    return _render_sections(sections_df, template, _read_ranks(path))


def _normalize_turns(turns_df: DataFrame, is_chosen: bool) -> DataFrame:
    return turns_df.select(
        struct("conv_id").alias("pair"),
        col("turn").cast("bigint").alias("turn"),
        to_valid_utf8("role").alias("role"),
        to_valid_utf8("text").alias("text"),
        lit(is_chosen).alias("is_chosen"),
    )


def _compare_segments(turns_df: DataFrame, trained_role: str) -> DataFrame:
    """Find each segment's first differing turn, last turn, and last answer on each side."""
    content_hash = xxhash64("role", "text").alias("content")
    is_answer = (col("role") == trained_role).alias("is_answer")
    compared_df = turns_df.groupBy(
        "pair", "stretch", "turn", content_hash, is_answer
    ).agg(
        bool_or("is_chosen").alias("chosen"),
        bool_or(~col("is_chosen")).alias("rejected"),
    )
    turn = coalesce("turn", lit(_NO_TURN_SENTINEL))
    return compared_df.groupBy("pair", "stretch").agg(
        F.min(when(col("chosen") != col("rejected"), turn)).alias("differs_at"),
        F.max("turn").alias("last_turn"),
        size(collect_set(greatest("turn", lit(0)))).alias("size"),
        bool_or(isnull("turn")).alias("has_unnumbered"),
        *(
            F.max(when(col(side) & col("is_answer"), turn)).alias(f"{side}_answer")
            for side in ("chosen", "rejected")
        ),
    )


def _assign_parts(segments_df: DataFrame, turns_per_row: int) -> DataFrame:
    """Assign each segment a `part` based on the actual number of turns that precede it."""
    cumulative_size = F.sum("size").over(Window.partitionBy("pair").orderBy("stretch"))
    return segments_df.withColumn(
        "part", floor((cumulative_size - col("size")) / turns_per_row)
    )


def _find_divergence_points(segments_df: DataFrame) -> DataFrame:
    """Return each part with its pair's divergence point, end position, part count and status."""
    divergence_turn = F.min("differs_at")
    end_position = coalesce(F.max("last_turn") + 1, lit(0))
    status = first_match(
        (divergence_turn.isNull(), "identical"),
        (
            (F.max("chosen_answer") >= divergence_turn)
            & (F.max("rejected_answer") >= divergence_turn),
            "ok",
        ),
        otherwise="no_answer",
    )
    has_extra_part = bool_or("has_unnumbered") & (F.max("part") > 0)
    pairs_df = segments_df.groupBy("pair").agg(
        when(divergence_turn.isNull(), _NO_TURN_SENTINEL)
        .otherwise(least(divergence_turn, end_position))
        .alias("fork"),
        end_position.alias("after_last"),
        (F.max("part") + 1 + has_extra_part.cast("int")).alias("n_parts"),
        status.alias("status"),
    )
    return lookup_join(segments_df.select("pair", "part").distinct(), pairs_df, "pair")


def _read_ranks(path: Path) -> dict[bytes, int]:
    entries = map(bytes.split, path.read_bytes().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in entries}


def _render_sections(
    sections_df: DataFrame, template: ChatTemplate, ranks: dict[bytes, int]
) -> DataFrame:
    """Replace the three turn arrays with their rendered text, token ids and loss masks."""
    passthrough_schema = sections_df.drop("prompt", "chosen", "rejected").schema
    schema = StructType(
        [*passthrough_schema, *StructType.fromDDL(_RENDERED_SCHEMA)]
    ).toNullable()
    arrow_schema = to_arrow_schema(schema)
    broadcast_ranks = sections_df.sparkSession.sparkContext.broadcast(ranks)

    def render_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = tiktoken.Encoding(
            "chat",
            pat_str=BPE_SPLIT_PATTERN,
            mergeable_ranks=broadcast_ranks.value,
            special_tokens={},
        )
        for batch in batches:
            for start in range(0, len(batch), _BATCH_ROWS):
                pairs = batch.slice(start, _BATCH_ROWS).to_pylist()
                for pair in pairs:
                    for name in ("prompt", "chosen", "rejected"):
                        rendered = _render_turns(pair[name], template, encoding)
                        pair[name], pair[f"{name}_ids"], pair[f"{name}_mask"] = rendered
                yield pa.RecordBatch.from_pylist(pairs, arrow_schema)

    return sections_df.mapInArrow(render_batches, schema)


def _render_turns(
    turns: list[dict], template: ChatTemplate, encoding: tiktoken.Encoding
) -> tuple[str, list[int], list[bool]]:
    """Render turns, tokenizing headers and text separately so no token spans a mask boundary."""

    def encode(text: str) -> list[int]:
        return list(
            chain.from_iterable(
                map(encoding.encode_ordinary, _LONG_WHITESPACE_PATTERN.split(text))
            )
        )

    start_id = encoding.n_vocab
    end_id = encoding.n_vocab + 1
    newline_ids = encode("\n")
    texts, ids, mask = [], [], []
    for turn in turns:
        role, text = turn["role"], turn["text"]
        header = [start_id, *encode(role), *newline_ids]
        body = [*encode(text), end_id]
        texts.append(f"{template.start}{role}\n{text}{template.end}\n")
        ids += header + body + newline_ids
        mask += [False] * len(header)
        mask += [role == template.trained_role] * len(body) + [False] * len(newline_ids)
    return "".join(texts), ids, mask
