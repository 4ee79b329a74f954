from collections import Counter
from itertools import pairwise

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, shiftright
from xxhash import xxh32_intdigest

from haberdash.llm import language_model, perplexity, relays
from haberdash.llm.bigrams import (
    BOUNDARY_TOKEN,
    sum_bigrams,
    partition_into_cells,
    partition_into_regions,
)
from haberdash.llm.language_model import Sampler, train_language_model
from haberdash.llm.perplexity import score_documents
from haberdash.llm.relays import MOST_CUTS, to_fragment_batch, compute_hop_widths, relay
from haberdash.sources.storage import materialize
from tests.llm.texts import make_documents_df, make_edge_case_documents, generate_text
from tests.support.tables import values


@pytest.mark.parametrize("side", [1, 3, 56, 57, 296, 3_136, 3_137])
def test_bigrams_are_routed_to_their_cells_with_bounded_fan_out(side):
    texts = ["", *(generate_text(n, 200, 3_000) for n in range(40))]
    first_width, *remaining_widths = compute_hop_widths(side)
    partitions = list(
        partition_into_cells(pa.array(texts), side, range(side**2), first_width)
    )
    assert len(partitions) <= MOST_CUTS**2
    for prev_width, width in pairwise([first_width, *remaining_widths]):
        assert prev_width % width == 0 and prev_width // width <= MOST_CUTS
        partitions = [
            part
            for _, bigrams in partitions
            for part in partition_into_regions(bigrams, side, width)
        ]

    actual = Counter(
        (cell, context.as_py(), word.as_py())
        for cell, bigrams in partitions
        for context, word in zip(
            bigrams.contexts.take(bigrams.context), bigrams.words.take(bigrams.word)
        )
    )
    assert actual == Counter(
        (
            xxh32_intdigest(context.encode()) % side * side
            + xxh32_intdigest(word.encode()) % side,
            context,
            word,
        )
        for text in texts
        for context, word in pairwise(
            [BOUNDARY_TOKEN, *text.lower().split(), BOUNDARY_TOKEN]
        )
    )


def test_three_hop_training_and_scoring_match_single_hop(
    spark, monkeypatch, many_tasks, settings
):
    settings({"spark.sql.shuffle.partitions": "3"})
    rows = [
        *make_edge_case_documents(),
        *((100 + n, generate_text(n, 60, 200) + " la" * 30) for n in range(60)),
    ]
    documents_df = materialize(make_documents_df(spark, rows).coalesce(2))
    monkeypatch.setattr(language_model, "_LEAST_SIDE", 5)

    def train_and_score() -> tuple:
        model = train_language_model(documents_df, Sampler(burn_in=0, samples=1))
        scores_df = score_documents(documents_df, model)
        return model.parents, values(
            scores_df, "doc_id", "n_tokens", "n_known", "base_score", "score"
        )

    direct_parents, direct_scores = train_and_score()
    monkeypatch.setattr(relays, "MOST_CUTS", 2)
    monkeypatch.setattr(relays, "RELAYED_PAIRS", 150)
    monkeypatch.setattr(language_model, "BLOCK_BYTES", 2_000)
    monkeypatch.setattr(perplexity, "BLOCK_BYTES", 2_000)
    monkeypatch.setattr(perplexity, "_LANE_BYTES", 5_000)
    assert compute_hop_widths(5) == [4, 2, 1]
    relayed_parents, relayed_scores = train_and_score()
    assert relayed_parents == direct_parents
    assert [row[:3] for row in relayed_scores] == [row[:3] for row in direct_scores]
    assert [row[3:] for row in relayed_scores] == [
        pytest.approx(row[3:], rel=1e-14) for row in direct_scores
    ]


def test_skewed_region_is_spread_across_tasks(spark, many_tasks):
    texts = pa.array(["la " * 1_000 + generate_text(0, 100, 500)])
    batches = [
        to_fragment_batch(n, partition_into_cells(texts, 9, range(81), 3), 200)
        for n in range(200)
    ]
    fragments_df = spark.createDataFrame(pa.Table.from_batches(batches))
    relayed_df = relay(
        fragments_df,
        9,
        1,
        lambda fragments: (sum_bigrams(fragment.pairs for fragment in fragments), None),
    )
    hot_bucket = xxh32_intdigest(b"la") % 9
    senders_df = relayed_df.filter(col("cell") == hot_bucket * 9 + hot_bucket).select(
        shiftright("block", 32)
    )
    assert senders_df.distinct().count() == 8
