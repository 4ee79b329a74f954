"""Score documents with a distributed Pitman-Yor language model.

Each block of documents sends its bigrams as requests to the grid cells that store their counts. A
cell averages the predictive probabilities of the model's samples and responds with a sum per
document. A skewed cell, such as one with a very common phrase, is replicated across several salted
partitions (lanes). In a large grid, requests and responses are both routed through relays.

Cells are processed in waves, so that only part of the shuffle data is on disk at any time. Every
wave rereads the documents and may see a different partitioning, so results are merged by document
key.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    lit,
    sequence,
    shiftright,
    when,
)

from haberdash.functions.values import or_zero
from haberdash.llm.batches import release_memory, iter_slices
from haberdash.llm.bigrams import (
    Bigrams,
    concatenate,
    partition_into_cells,
    lookup_words,
    pack,
    unpack,
)
from haberdash.llm.corpus import document_key, null_to_empty
from haberdash.llm.language_model import (
    BLOCK_BYTES,
    CELL_BYTES,
    LanguageModel,
    Parent,
    Sampler,
    count_text_bytes,
)
from haberdash.llm.relays import (
    FRAGMENT_SCHEMA,
    BlockFragment,
    to_fragment_batch,
    generate_block_ids,
    compute_hop_widths,
    read_routing_table,
    relay,
)
from haberdash.operators.joins import lookup_join, union_all
from haberdash.sources.storage import materialize, short_lived_shuffles

# Additive smoothing count that the unigram baseline applies to every word and the unknown word.
BASELINE_SMOOTHING = 0.5

_LANE_BYTES = 2 * CELL_BYTES
_KEY_SCHEMA = "struct<doc_id bigint, digest bigint>"
_RESPONSE_SCHEMA = "block bigint, ticket binary, arrays array<binary>"

# Scores are summed in fixed point (integer part and scaled fraction), so order does not matter.
_FIXED_POINT_SCALE = 2**40
_SUM_COLUMNS = ("n_tokens", "n_known", "base_wholes", "wholes", "base_parts", "parts")


def score_documents(
    documents: DataFrame, model: LanguageModel, waves: int = 2
) -> DataFrame:
    """Return doc_id, n_tokens, n_known, base_score, score and perplexity for each input row.

    `score` is the model's log10 probability of the whole text, and `base_score` that of a smoothed
    unigram model of the same training text. n_known counts the tokens seen in training. A null or
    empty text is one end token. Null ids, duplicate ids and duplicate rows are scored normally.
    More `waves` use less disk, but each wave tokenizes the texts again. Very long texts are not
    truncated.
    """
    sampler = model.sampler
    parents = model.parents
    side = model.side
    text_bytes, (first_width, *relay_widths) = count_text_bytes(
        documents
    ), compute_hop_widths(side)
    skewed_cells = materialize(_find_skewed_cells(model, text_bytes))
    num_lanes = coalesce("lanes", lit(1))
    all_lanes = explode(sequence(lit(0), num_lanes - 1))
    request_lane = (shiftright("block", 32) + col("block")) % num_lanes
    model_blocks = (
        lookup_join(model.blocks, skewed_cells, "cell")
        .withColumn("lane", all_lanes)
        .drop("lanes")
    )

    def score_cell(requests: pa.Table, cell_blocks: pa.Table) -> pa.Table:
        release_memory()
        cell_model = _CellModel(cell_blocks, sampler, parents)
        release_memory()
        request_bigrams = [
            Bigrams(*unpack(payload.as_py())) for payload in requests["arrays"]
        ]
        sums = cell_model.sums(request_bigrams) if request_bigrams else []
        arrays = pa.array(
            [pack(*block_sums) for block_sums in sums], pa.list_(pa.binary())
        )
        return requests.select(["block", "ticket"]).append_column("arrays", arrays)

    def score_wave(wave: int) -> DataFrame:
        fragments = _build_requests(
            documents,
            side,
            range(wave, side**2, waves),
            first_width,
            text_bytes / waves,
        )
        for width in relay_widths:
            fragments = relay(fragments, side, width, _merge_requests)
        requests = (
            lookup_join(fragments, skewed_cells, "cell")
            .withColumn("lane", request_lane)
            .drop("lanes")
        )
        wave_blocks = model_blocks.filter(col("cell") % waves == wave)
        cogrouped = requests.groupBy("cell", "lane").cogroup(
            wave_blocks.groupBy("cell", "lane")
        )
        responses = cogrouped.applyInArrow(score_cell, _RESPONSE_SCHEMA)
        for _ in relay_widths:
            responses = responses.groupBy("block").applyInArrow(
                _split_responses, _RESPONSE_SCHEMA
            )
        schema = ", ".join(
            [f"document {_KEY_SCHEMA}", *(f"{name} bigint" for name in _SUM_COLUMNS)]
        )
        sums = responses.groupBy("block").applyInArrow(_aggregate_by_document, schema)
        return materialize(sums).withColumn("wave", lit(wave))

    with short_lived_shuffles(documents.sparkSession):
        scores = _aggregate_waves(union_all(map(score_wave, range(waves))), waves)
    return (
        lookup_join(documents.select(_typed_document_key()), scores, "document")
        .select("document.doc_id", "n_tokens", "n_known", "base_score", "score")
        .withColumn("perplexity", F.pow(lit(10.0), -col("score") / col("n_tokens")))
    )


def _typed_document_key() -> Column:
    return document_key().cast(_KEY_SCHEMA).alias("document")


def _find_skewed_cells(model: LanguageModel, scored_bytes: int) -> DataFrame:
    """Return each cell that needs multiple `lanes` and how many, estimated from the training text."""
    bytes_per_token = scored_bytes / max(model.parents[0].tokens, 1)
    num_lanes = ceil(col("tokens") * (bytes_per_token / _LANE_BYTES))
    return model.cell_tokens.filter(num_lanes > 1).select(
        "cell", num_lanes.alias("lanes")
    )


def _build_requests(
    documents: DataFrame, side: int, cells: range, width: int, size: float
) -> DataFrame:
    """Build the first hop's request fragments for `size` bytes of text.

    The routing table in `ticket` lists the block's documents.
    """
    block_bytes = BLOCK_BYTES

    def build_fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_memory()
        blocks = (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_slices(batch["text"], block_bytes)
        )
        for block_id, block in zip(generate_block_ids(), blocks):
            partitions = partition_into_cells(block["text"], side, cells, width)
            yield to_fragment_batch(
                block_id,
                partitions,
                size / block_bytes,
                pa.table(block.select(["document"])),
            )

    # Sort so that a task retried after executor loss produces identical blocks.
    texts = documents.select(_typed_document_key(), null_to_empty("text").alias("text"))
    return texts.sortWithinPartitions("document.digest", "document.doc_id").mapInArrow(
        build_fragments, FRAGMENT_SCHEMA
    )


def _merge_requests(pieces: list[BlockFragment]) -> tuple[Bigrams, pa.Table]:
    """Merge fragments into one block with renumbered rows and a routing table of the original `rows`."""
    rows, inverse_indices = zip(
        *(np.unique(fragment.pairs.value, return_inverse=True) for fragment in pieces)
    )
    offsets = np.cumsum([0, *map(len, rows)], dtype=np.int32)
    renumbered = np.concatenate(
        [indices + offset for indices, offset in zip(inverse_indices, offsets)]
    )
    routing_table = {
        "block": [fragment.block for fragment in pieces],
        "ticket": pa.array([fragment.ticket for fragment in pieces], pa.binary()),
        "rows": pa.ListArray.from_arrays(offsets, np.concatenate(rows)),
    }
    merged = concatenate([fragment.pairs for fragment in pieces])
    return merged._replace(value=renumbered.astype(np.int32)), pa.table(routing_table)


class _CellModel:
    """The model shard that scores one cell's bigrams.

    Every numeric array is padded with a trailing 0 entry for an unseen bigram, context or word.
    """

    def __init__(self, blocks: pa.Table, sampler: Sampler, parents: Sequence[Parent]):
        empty_counts = np.zeros(0, np.int64)
        empty_words = pa.array([], pa.string())
        arrays_by_role = defaultdict(list)
        for row in blocks.sort_by("sweep").to_pylist():
            arrays_by_role[row["role"]].append(unpack(row["arrays"]))

        def stack_samples(role: str, column: int = 0) -> np.ndarray:
            samples = [arrays[column] for arrays in arrays_by_role[role]] or [
                empty_counts
            ] * len(parents)
            return np.pad(samples, ((0, 0), (0, 1)))

        self.pairs = Bigrams(
            *(arrays_by_role["pairs"] or [[empty_words] * 2 + [empty_counts] * 3])[0]
        )
        self.contexts, customers = (
            arrays_by_role["context"] or [[empty_words, empty_counts]]
        )[0]
        self.words, counts = (arrays_by_role["word"] or [[empty_words, empty_counts]])[
            0
        ]
        self.counts = np.append(counts, 0)
        self.crowd = np.append(customers, 0) + sampler.concentration

        num_tokens = parents[0].tokens
        num_outcomes = parents[0].vocabulary_size + 1
        unigram_probs = (self.counts + BASELINE_SMOOTHING) / (
            num_tokens + BASELINE_SMOOTHING * num_outcomes
        )
        self.baseline = np.log10(unigram_probs)

        table_counts = np.ones(len(self.pairs.value))
        table_counts[self.pairs.value > 1] = stack_samples("repeated_tables").mean(
            axis=0
        )[:-1]
        self.joining = np.append(self.pairs.value - sampler.discount * table_counts, 0)
        self.opening = np.column_stack(sampler.opening(stack_samples("context_tables")))
        parent_probs = stack_samples("word_tables") - sampler.discount * stack_samples(
            "word_tables", 1
        )
        for sample_probs, parent in zip(parent_probs, parents):
            sample_probs += sampler.opening(parent.tables) / num_outcomes
            sample_probs /= parent.customers + sampler.concentration
        self.from_parent = np.column_stack(parent_probs)

    def sums(self, requests: Sequence[Bigrams]) -> Iterator[list[np.ndarray]]:
        """Yield, per block, the rows that have bigrams in this cell and their counts and scores."""
        keys = self._keys([self.pairs, *requests])
        known_keys = np.append(next(keys), np.iinfo(np.int64).max)
        for request, request_keys in zip(requests, keys):
            unique_keys, inverse = np.unique(request_keys, return_inverse=True)
            context_ids, word_ids = np.divmod(unique_keys, len(self.counts))
            indices = np.searchsorted(known_keys, unique_keys)
            backoff_by_sample = (
                self.opening.take(context_ids, 0) * self.from_parent.take(word_ids, 0)
            ).T
            weight = self.joining[indices] * (known_keys[indices] == unique_keys) + sum(
                backoff_by_sample
            ) / len(backoff_by_sample)
            log_probs = np.log10(weight / self.crowd[context_ids])

            row_starts = np.flatnonzero(np.diff(request.value, prepend=-1))
            rows = request.value[row_starts]
            token_counts = np.diff(row_starts, append=len(inverse))
            terms = (
                np.minimum(self.counts[word_ids], 1),
                self.baseline[word_ids],
                log_probs,
            )
            yield [
                rows,
                token_counts,
                *(np.add.reduceat(term[inverse], row_starts) for term in terms),
            ]

    def _keys(self, blocks: Sequence[Bigrams]) -> Iterator[np.ndarray]:
        """Encode each block's bigrams as int64 keys from their context and word indices in this cell."""
        context_lookups = _lookup_vocabularies(
            [block.contexts for block in blocks], self.contexts
        )
        word_lookups = _lookup_vocabularies(
            [block.words for block in blocks], self.words
        )
        for block, context_ids, word_ids in zip(blocks, context_lookups, word_lookups):
            yield context_ids[block.context].astype(np.int64) * len(
                self.counts
            ) + word_ids[block.word]


def _lookup_vocabularies(
    vocabularies: Sequence[pa.Array], known_words: pa.Array
) -> list[np.ndarray]:
    """Return, for each vocabulary, the indices of its words in `known_words`."""
    end_offsets = np.cumsum([len(vocabulary) for vocabulary in vocabularies])
    return np.split(
        lookup_words(pa.chunked_array(vocabularies), known_words), end_offsets[:-1]
    )


def _split_responses(answers: pa.Table) -> pa.Table:
    """Sum the responses to a relay's merged block and split them into one per source fragment."""
    routing_table = read_routing_table(answers)
    rows_by_fragment = [
        row_list.values.to_numpy() for row_list in routing_table["rows"]
    ]
    end_offsets = np.cumsum([len(rows) for rows in rows_by_fragment])
    sums_by_fragment = np.split(
        _sum_responses(answers, end_offsets[-1]), end_offsets[:-1], axis=1
    )
    payloads = []
    for fragment_rows, sums in zip(rows_by_fragment, sums_by_fragment):
        counts, integer_parts, scaled_fractions = np.split(sums, 3)
        payloads.append(
            pack(
                fragment_rows,
                *counts,
                *(integer_parts + scaled_fractions / _FIXED_POINT_SCALE),
            )
        )
    arrays = pa.array(payloads, pa.list_(pa.binary()))
    return routing_table.select(["block", "ticket"]).append_column("arrays", arrays)


def _aggregate_by_document(answers: pa.Table) -> pa.Table:
    """Return one block's documents with `_SUM_COLUMNS` totalled over a wave's responses."""
    documents = read_routing_table(answers)["document"]
    sums = _sum_responses(answers, len(documents))
    return pa.table({"document": documents, **dict(zip(_SUM_COLUMNS, sums))})


def _sum_responses(answers: pa.Table, num_rows: int) -> np.ndarray:
    sums = np.zeros((len(_SUM_COLUMNS), num_rows), np.int64)
    for payload in answers["arrays"]:
        rows, token_counts, known_counts, *scores = unpack(payload.as_py())
        fractions, integer_parts = np.modf(scores)
        increments = np.vstack(
            [
                token_counts,
                known_counts,
                integer_parts,
                np.rint(fractions * _FIXED_POINT_SCALE),
            ]
        )
        sums[:, rows] += increments.astype(np.int64)
    return sums


def _aggregate_waves(sums: DataFrame, waves: int) -> DataFrame:
    """Total each document's counts and scores. Duplicate rows have equal sums and count once."""

    def sum_across_waves(column_name: str) -> Column:
        wave_sums = (
            F.max(when(col("wave") == wave, col(column_name))) for wave in range(waves)
        )
        return sum(map(or_zero, wave_sums))

    return sums.groupBy("document").agg(
        sum_across_waves("n_tokens").alias("n_tokens"),
        sum_across_waves("n_known").alias("n_known"),
        (
            sum_across_waves("base_wholes")
            + sum_across_waves("base_parts") / _FIXED_POINT_SCALE
        ).alias("base_score"),
        (
            sum_across_waves("wholes") + sum_across_waves("parts") / _FIXED_POINT_SCALE
        ).alias("score"),
    )
