from collections import Counter
from itertools import pairwise

import pyarrow as pa
import pytest

from haberdash.llm import bigrams
from haberdash.llm.bigrams import (
    BOUNDARY_TOKEN,
    Bigrams,
    sum_bigrams,
    partition_into_cells,
)
from tests.llm.texts import generate_text

TEXTS = ["", *(generate_text(n, 50, 6) for n in range(200))]


def block_of(text: str) -> Bigrams:
    ((_, pairs),) = partition_into_cells(pa.array([text]), 1, range(1))
    return pairs.counted()


@pytest.mark.parametrize("at_once", [1, 120, 10**6])
def test_sum_bigrams_matches_naive_counts(at_once):
    sums = sum_bigrams(map(block_of, TEXTS), at_once)
    contexts = sums.contexts.take(sums.context)
    words = sums.words.take(sums.word)
    actual = zip(zip(contexts.to_pylist(), words.to_pylist()), sums.value)
    pairs = (
        pair
        for text in TEXTS
        for pair in pairwise([BOUNDARY_TOKEN, *text.split(), BOUNDARY_TOKEN])
    )
    assert list(actual) == sorted(Counter(pairs).items())


def test_sum_bigrams_bounds_buffer_size_for_low_cardinality_stream(monkeypatch):
    buffer_sizes = []
    concatenate = bigrams.concatenate

    def concatenate_spy(blocks):
        buffer_sizes.append(sum(len(block.value) for block in blocks))
        return concatenate(blocks)

    monkeypatch.setattr(bigrams, "concatenate", concatenate_spy)
    assert sum_bigrams(map(block_of, TEXTS), at_once=120).value.sum() > 10_000
    assert max(buffer_sizes) < 250
