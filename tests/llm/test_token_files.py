"""Test that Huffman codes are optimal and that token files match per-document tokenization."""

import heapq
import json
import os
import zlib
from itertools import accumulate, product
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest

from haberdash.llm.huffman import HuffmanCode, compute_code_lengths
from haberdash.llm.queries import token_file_index
from haberdash.llm.token_files import read_token_files, write_token_files
from haberdash.llm.tokenizing import load_tokenizer
from tests.llm.texts import (
    make_documents_df,
    make_edge_case_documents,
    generate_text,
    stored,
)
from tests.support.tables import values

# Inputs that affect pre-tokenizer splits: whitespace, contractions, scripts and a special token.
EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x00\x1c\x85  　'.,<|aZé7²Я字😀",
    "  ",
    "'s",
    "'ll",
    " the",
    "ing",
]


def make_edge_case_rows() -> list[tuple[int, str]]:
    rng = Random(1)
    texts = ["".join(rng.choices(EDGE_CASE_FRAGMENTS, k=30)) for _ in range(400)]
    texts += [f"{text[:9]}<|endoftext|>{text[9:]}" for text in texts[:60]]
    return list(enumerate([*texts, " " * 300_000 + "x"]))


@pytest.fixture(scope="module")
def written(spark, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("tokens"))
    documents_df = make_documents_df(
        spark, make_edge_case_documents() + make_edge_case_rows()
    )
    write_token_files(documents_df, path, load_tokenizer(), end_id=0, block_ids=7)
    return path


@pytest.mark.parametrize("max_bits", [3, 4, 5])
def test_length_limited_code_is_optimal(max_bits):
    counts = np.array([1, 1, 3, 7, 20, 55, 400])
    candidates = np.array(list(product(range(1, max_bits + 1), repeat=len(counts))))
    valid_lengths = candidates[(0.5**candidates).sum(axis=1) <= 1]
    lengths = compute_code_lengths(counts, max_bits)
    assert lengths @ counts == (valid_lengths @ counts).min()
    assert lengths.max() <= max_bits and (0.5**lengths).sum() == 1


def test_large_length_limit_matches_unconstrained_huffman_cost():
    counts = np.random.default_rng(0).integers(0, 500, 300)
    heap = sorted(counts[counts > 0].tolist())
    cost = 0
    while len(heap) > 1:
        merged = heapq.heappop(heap) + heapq.heappop(heap)
        heapq.heappush(heap, merged)
        cost += merged
    assert compute_code_lengths(counts, 24) @ counts == cost
    with pytest.raises(ValueError, match="8 bits"):
        compute_code_lengths(counts, 8)


def test_bits_and_checkpoints_match_hand_computed_values():
    # The canonical codes for token IDs 0, 1, 3 and 4 are 110, 0, 10 and 111.
    code = HuffmanCode(np.array([3, 1, 0, 2, 3], np.uint8), block_ids=2)
    bits, checkpoints = code.encode(np.array([4, 3, 0, 1, 3, 1]), np.array([0, 5, 6]))
    assert bits.to_pylist() == [bytes([0b11110110, 0b01000000]), bytes([0])]
    assert checkpoints.to_pylist() == [[0, 5, 9], [0]]
    assert code.decode(
        bits, checkpoints, np.array([3, 0]), np.array([5, 1])
    ).tolist() == [1, 3, 1]


def test_max_length_codes_round_trip():
    lengths = compute_code_lengths(2 ** np.arange(40), 24)
    ids = np.random.default_rng(0).integers(0, 40, 5000)
    offsets = np.array([0, 1, 2, 900, 5000])
    code = HuffmanCode(lengths, block_ids=64)
    decoded = code.decode(
        *code.encode(ids, offsets), np.zeros(4, int), np.diff(offsets)
    )
    assert lengths.max() == 24 and decoded.tolist() == ids.tolist()


def test_token_files_match_per_document_tokenization(spark, written):
    tokenizer = load_tokenizer()
    expected = [
        {"doc_id": doc_id, "ids": [*tokenizer.encode(text or "").ids, 0]}
        for doc_id, text in make_edge_case_documents() + make_edge_case_rows()
    ]
    actual_df = read_token_files(spark, written)
    assert values(actual_df, "doc_id", "ids") == values(expected, "doc_id", "ids")


def test_documents_are_sorted_across_files_with_contiguous_offsets(written):
    columns = pq.read_table(f"{written}/documents").to_pydict()
    expected = [
        {"doc_id": doc_id}
        for doc_id, _ in make_edge_case_documents() + make_edge_case_rows()
    ]
    assert len(os.listdir(f"{written}/documents")) > 8
    assert columns["doc_id"] == values(expected, "doc_id")
    assert columns["start"] == [*accumulate(columns["n_tokens"][:-1], initial=0)]


def test_stored_code_is_optimal_for_corpus_token_counts(spark, written):
    ids = np.concatenate(values(read_token_files(spark, written), "ids"))
    with open(f"{written}/code.json") as file:
        lengths = json.load(file)["lengths"]
    assert (
        lengths
        == compute_code_lengths(np.bincount(ids, minlength=len(lengths)), 20).tolist()
    )


@pytest.mark.parametrize("start, stop", [(0, 1), (13, 700), (400_000, 400_009), (5, 5)])
def test_range_read_matches_slice_of_full_token_stream(spark, written, start, stop):
    def read_token_ids(*bounds: int) -> list[int]:
        rows = values(read_token_files(spark, written, *bounds), "start", "ids")
        return [token_id for _, ids in rows for token_id in ids]

    assert (
        read_token_ids(start, stop) == read_token_ids()[start:stop]
        and len(read_token_ids()) > stop
    )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_supports_other_tokenizers_large_ids_and_special_tokens_as_text(
    spark, tmp_path, name
):
    tokenizer = load_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], name))
    tokenizer.encode_special_tokens = True
    rows = [(1, generate_text(1)), (2, "Hi <|endoftext|> there"), (3, " "), (4, None)]
    write_token_files(
        make_documents_df(spark, rows), str(tmp_path), tokenizer, end_id=70_000
    )
    expected = [
        (doc_id, tokenizer.encode(text or "", add_special_tokens=False))
        for doc_id, text in rows
    ]
    actual = values(read_token_files(spark, str(tmp_path)), "doc_id", "ids")
    assert actual == [
        (doc_id, [*encoding.ids, 70_000]) for doc_id, encoding in expected
    ]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_handles_corpus_without_text(spark, tmp_path, rows):
    write_token_files(
        make_documents_df(spark, rows), str(tmp_path), load_tokenizer(), end_id=0
    )
    assert values(read_token_files(spark, str(tmp_path)), "ids") == [[0]] * len(rows)


def test_raises_on_overwrite_or_reading_incomplete_output(spark, written, tmp_path):
    with pytest.raises(FileExistsError):
        write_token_files(
            make_documents_df(spark, []), written, load_tokenizer(), end_id=0
        )
    with pytest.raises(FileNotFoundError):
        read_token_files(spark, str(tmp_path))


def test_index_has_expected_offsets_token_counts_and_checksums(spark, sample):
    tokenizer = load_tokenizer()
    expected = []
    start = 0
    for doc_id, text in values(stored(sample, "documents"), "doc_id", "text"):
        ids = np.array([*tokenizer.encode(text or "").ids, 0], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    index_df = token_file_index(spark, sample)
    assert values(index_df, "doc_id", "start", "n_tokens", "ids_crc32") == expected
