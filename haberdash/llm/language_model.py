"""Train a hierarchical Pitman-Yor bigram model by blocked Gibbs sampling.

The model uses the Chinese restaurant process representation. Each context word is a restaurant
whose customers are the tokens that follow it and whose dishes are the distinct words among them.
Each table adds one customer to a parent restaurant shared by all contexts. The parent's base
distribution is uniform over the vocabulary plus one unknown word.

In a restaurant with T tables, dishes are coupled only through Gamma(concentration / discount + T).
They are therefore conditionally independent given one gamma-distributed auxiliary variable per
restaurant and a draw of the parent distribution. Each sweep runs in two parallel stages:

1. Each cell of the bigram matrix resamples the table counts of its dishes.
2. Each vocabulary stripe sums the table counts and resamples the parent and auxiliary variables.

A bigram that occurs once always has one table, so sweeps only shuffle repeated bigrams, and a
stripe sends each cell only the draws for the words that cell needs. No counts are pruned and
nothing is broadcast.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    col,
    concat,
    explode,
    floor,
    lit,
    octet_length,
    sequence,
    when,
)

from haberdash.functions.values import or_zero
from haberdash.llm.batches import release_memory, iter_slices
from haberdash.llm.bigrams import (
    Bigrams,
    sum_bigrams,
    partition_into_cells,
    pack,
    sum_by_index,
    merge_vocabularies,
    unpack,
)
from haberdash.llm.corpus import null_to_empty
from haberdash.llm.relays import (
    FRAGMENT_SCHEMA,
    BlockFragment,
    to_fragment_batch,
    generate_block_ids,
    compute_hop_widths,
    relay,
)
from haberdash.llm.seating import (
    MAX_TABULATED_CUSTOMERS,
    sample_table_counts,
    init_table_counts,
)
from haberdash.operators.joins import union_all
from haberdash.sources.storage import materialize, short_lived_shuffles

# Bytes of text that a task converts to bigrams at a time, and average bytes of text per cell.
BLOCK_BYTES = 8 << 20
CELL_BYTES = 12 << 20

_LEAST_SIDE = 3
_ROLES = ["context", "word"]


@dataclass(frozen=True)
class Sampler:
    """Prior hyperparameters shared by all restaurants, and Gibbs sampler settings.

    The chain is initialized with typical table counts, discards `burn_in` sweeps and keeps the next
    `samples`. Dishes with more than `exact_customers` customers sample their table counts from a
    saddle-point approximation. With None, all draws are exact, at a cost quadratic in the largest
    count.
    """

    discount: float = 0.8
    concentration: float = 10.0
    burn_in: int = 2
    samples: int = 3
    seed: int = 0
    exact_customers: int | None = MAX_TABULATED_CUSTOMERS

    def __post_init__(self):
        if not (0 < self.discount < 1 and self.concentration > 0 and self.samples > 0):
            raise ValueError("need 0 < discount < 1, concentration > 0 and samples > 0")

    def opening(self, tables: np.ndarray | int) -> np.ndarray | float:
        """Return the unnormalized probability that the next customer starts a new table."""
        return self.concentration + self.discount * tables

    def seat(
        self, customers: np.ndarray, table_weight: np.ndarray, rng: np.random.Generator
    ):
        return sample_table_counts(
            customers, table_weight, self.discount, rng, self.exact_customers
        )

    def draw_auxiliary(self, tables: np.ndarray | int, rng: np.random.Generator):
        return self.discount * rng.gamma(self.opening(tables) / self.discount)

    def dice(self, *place: int) -> np.random.Generator:
        """Return an RNG seeded from `seed` and `place`, so that task retries are deterministic."""
        return np.random.default_rng([self.seed, len(place), *place])


class Parent(NamedTuple):
    """Training corpus size and parent restaurant totals after a sweep."""

    tokens: int
    vocabulary_size: int
    customers: int
    tables: int
    mass: float


@dataclass(frozen=True)
class LanguageModel:
    """A trained model, stored as distributed DataFrames.

    `blocks` has cell, role, sweep and packed arrays columns. For each cell it holds the bigram
    counts ('pairs'), the 'context' and 'word' vocabularies of its two stripes with their counts,
    and each sample's 'context_tables', 'word_tables' and 'repeated_tables'. `parents` has one entry
    per sample.
    """

    sampler: Sampler
    side: int
    parents: Sequence[Parent]
    blocks: DataFrame
    cell_tokens: DataFrame


def train_language_model(
    documents: DataFrame, sampler: Sampler = Sampler()
) -> LanguageModel:
    """Train a bigram model on the full text of every row, including duplicates.

    Texts are tokenized on ASCII whitespace with ASCII letters lowercased, and a boundary token is
    appended to each. A null or empty text yields only the boundary token. If the input is empty,
    the model treats every token as unknown.
    """
    texts = documents.select(null_to_empty("text").alias("text"))
    size = count_text_bytes(texts)
    side = max(_LEAST_SIDE, math.ceil(math.sqrt(size / CELL_BYTES)))
    with short_lived_shuffles(documents.sparkSession):
        cells = materialize(_count_pairs(texts, side, size))
        lexicon = materialize(_count_words(cells, side))
        blocks = [
            _select_role_arrays(cells, "pairs"),
            _replicate_to_cells(lexicon, side, "vocabulary", "counts"),
        ]
        parents, parent, draws = [], None, []
        for sweep in range(1 + sampler.burn_in + sampler.samples):
            cell_inputs = union_all([_select_role_arrays(cells, "repeated"), *draws])
            resampled = materialize(
                _resample_cells(cell_inputs, sampler, sweep, parent)
            )
            stripes = _resample_parent(
                lexicon, _route_to_stripes(resampled, side), sampler, sweep, parent
            )
            stripes = materialize(stripes)
            draws = [stripes.dropna(subset="cell").select("cell", "role", "arrays")]
            stripes = stripes.filter(col("cell").isNull())
            parent = _collect_parent_stats(stripes)
            if sweep > sampler.burn_in:
                sample = _select_role_arrays(resampled, "repeated").unionByName(
                    _replicate_to_cells(stripes, side, "arrays")
                )
                role = concat("role", lit("_tables"))
                blocks.append(sample.withColumns({"role": role, "sweep": lit(sweep)}))
                parents.append(parent)
    return LanguageModel(
        sampler, side, parents, union_all(blocks), cells.select("cell", "tokens")
    )


def count_text_bytes(documents: DataFrame) -> int:
    """Return the total text size in bytes, plus one byte per row for the boundary token."""
    return documents.agg(
        or_zero(F.sum(octet_length(null_to_empty("text")) + 1))
    ).first()[0]


def _count_pairs(texts: DataFrame, side: int, size: int) -> DataFrame:
    """Count bigrams, returning one row per cell.

    Tasks pre-aggregate before each shuffle, so a hot bigram contributes only one entry per block.
    """
    block_bytes, (first_width, *later_widths) = BLOCK_BYTES, compute_hop_widths(side)

    def count_bigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = (batch["text"] for batch in batches)
        chunks = (
            column[rows]
            for column in columns
            for rows in iter_slices(column, block_bytes)
        )
        for block_id, chunk in zip(generate_block_ids(), chunks):
            parts = partition_into_cells(chunk, side, range(side**2), first_width)
            cell_counts = ((cell, pairs.counted()) for cell, pairs in parts)
            yield to_fragment_batch(block_id, cell_counts, size / block_bytes)

    def sum_fragments(fragments: list[BlockFragment]) -> tuple[Bigrams, None]:
        return sum_bigrams(fragment.pairs for fragment in fragments), None

    def merge_cell(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        release_memory()
        parts = (part.as_py() for batch in batches for part in batch["arrays"])
        pairs = sum_bigrams(Bigrams(*unpack(part)) for part in parts)
        row = {
            "cell": key[0].as_py(),
            "tokens": pairs.value.sum(),
            "pairs": pack(*pairs),
            "repeated": pack(*pairs.only(pairs.value > 1)),
            "context": pack(
                sum_by_index(pairs.context, pairs.value), sum_by_index(pairs.context)
            ),
            "word": pack(
                sum_by_index(pairs.word, pairs.value), sum_by_index(pairs.word)
            ),
        }
        yield pa.RecordBatch.from_pylist([row])

    schema = """
        cell bigint, tokens bigint, pairs array<binary>, repeated array<binary>,
        context array<binary>, word array<binary>
    """
    fragments_df = texts.mapInArrow(count_bigrams, FRAGMENT_SCHEMA)
    for width in later_widths:
        fragments_df = relay(fragments_df, side, width, sum_fragments)
    return (
        fragments_df.select("cell", "arrays")
        .groupBy("cell")
        .applyInArrow(merge_cell, schema)
    )


def _count_words(cells: DataFrame, side: int) -> DataFrame:
    """Build a sorted vocabulary per stripe and role, with token and distinct bigram counts."""

    def merge_stripe(key: tuple, parts: pa.Table) -> pa.Table:
        _, *columns = _sum_by_word(parts)
        packed = zip(("vocabulary", "counts", "dishes"), map(pack, columns))
        row = {"role": key[0].as_py(), "stripe": key[1].as_py(), **dict(packed)}
        return pa.Table.from_pylist([row])

    with_vocab = {
        role: array_prepend(role, col("pairs")[i]) for i, role in enumerate(_ROLES)
    }
    schema = """
        role string, stripe bigint,
        vocabulary array<binary>, counts array<binary>, dishes array<binary>
    """
    parts = _route_to_stripes(cells.withColumns(with_vocab), side)
    return parts.groupBy("role", "stripe").applyInArrow(merge_stripe, schema)


def _sum_by_word(parts: pa.Table) -> tuple:
    """Merge packed (vocabulary, values, ...) rows, summing each value column by word.

    Returns each input row's id mapping into the merged vocabulary, the sorted merged vocabulary,
    and one array of sums per value column.
    """
    vocabularies, *columns = zip(*(unpack(part.as_py()) for part in parts["arrays"]))
    vocabulary, id_maps = merge_vocabularies(vocabularies)
    sums = (
        sum_by_index(np.concatenate(id_maps), np.concatenate(column))
        for column in columns
    )
    return id_maps, vocabulary, *sums


def _select_role_arrays(cells: DataFrame, role: str) -> DataFrame:
    return cells.select("cell", lit(role).alias("role"), col(role).alias("arrays"))


def _route_to_stripes(cells: DataFrame, side: int) -> DataFrame:
    """Unpivot each cell's `context` and `word` arrays and assign them to their stripes."""
    context_stripe = when(col("role") == "context", floor(col("cell") / side))
    parts = cells.unpivot("cell", _ROLES, "role", "arrays")
    return parts.withColumn("stripe", context_stripe.otherwise(col("cell") % side))


def _replicate_to_cells(stripes: DataFrame, side: int, *array_cols: str) -> DataFrame:
    """Replicate each stripe's `array_cols` to every cell in its matrix row or column."""
    stripe = col("stripe")
    other_stripe = col("other")
    context_cell = when(col("role") == "context", stripe * side + other_stripe)
    cell = context_cell.otherwise(other_stripe * side + stripe)
    return stripes.withColumn("other", explode(sequence(lit(0), lit(side - 1)))).select(
        cell.alias("cell"), "role", concat(*array_cols).alias("arrays")
    )


def _resample_cells(
    blocks: DataFrame, sampler: Sampler, sweep: int, parent: Parent | None
) -> DataFrame:
    """Resample table counts for repeated bigrams, and sum `tables - 1` by context and by word."""

    def resample_cell(key: tuple, rows: pa.Table) -> pa.Table:
        cell = key[0].as_py()
        arrays_by_role = {
            row["role"]: unpack(row["arrays"]) for row in rows.to_pylist()
        }
        pairs = Bigrams(*arrays_by_role["repeated"])
        tables = init_table_counts(pairs.value, sampler.discount)
        if parent:
            (auxiliary,), (mass,) = arrays_by_role["context"], arrays_by_role["word"]
            parent_probs = mass.astype(np.float64) / parent.mass
            table_weight = auxiliary[pairs.context] * parent_probs[pairs.word]
            tables = sampler.seat(pairs.value, table_weight, sampler.dice(sweep, cell))
        row = {
            "cell": cell,
            "repeated": pack(tables),
            "context": pack(pairs.contexts, sum_by_index(pairs.context, tables - 1)),
            "word": pack(pairs.words, sum_by_index(pairs.word, tables - 1)),
        }
        return pa.Table.from_pylist([row])

    schema = (
        "cell bigint, repeated array<binary>, context array<binary>, word array<binary>"
    )
    return blocks.groupBy("cell").applyInArrow(resample_cell, schema)


def _resample_parent(
    lexicon: DataFrame,
    extra_tables_df: DataFrame,
    sampler: Sampler,
    sweep: int,
    parent: Parent | None,
) -> DataFrame:
    """Resample the parent restaurant and the auxiliary variables.

    For each stripe and role, returns one row per cell with its draws for the next sweep, plus a row
    with a null cell that holds all table counts. Context stripes sample auxiliary variables. Word
    stripes sample each word's parent table count and its mass in the parent distribution, where
    the uniform base distribution contributes its expected mass.
    """
    table_weight = base_mass = 0.0
    if parent:
        n_outcomes = parent.vocabulary_size + 1
        table_weight = (
            sampler.draw_auxiliary(parent.tables, sampler.dice(sweep)) / n_outcomes
        )
        base_mass = sampler.opening(parent.tables) / n_outcomes

    def resample_stripe(key: tuple, word_counts: pa.Table, parts: pa.Table) -> pa.Table:
        role, stripe = key[0].as_py(), key[1].as_py()
        counts, tables = unpack(word_counts["arrays"][0].as_py())
        id_maps, _, extra_tables = _sum_by_word(parts)
        is_repeated = counts > tables
        tables[is_repeated] += extra_tables
        rng = sampler.dice(sweep, stripe, int(role == "word"))
        if role == "context":
            table_counts = [tables]
            draws = sampler.draw_auxiliary(tables, rng)
        else:
            parent_tables = init_table_counts(tables, sampler.discount)
            if parent:
                parent_tables = sampler.seat(
                    tables, np.full(len(tables), table_weight), rng
                )
            table_counts = [tables, parent_tables]
            draws = rng.gamma(tables - sampler.discount * parent_tables) + base_mass
        stats = Parent(
            counts.sum(), len(counts), tables.sum(), table_counts[-1].sum(), draws.sum()
        )
        rows = [{"cell": None, "arrays": pack(*table_counts), **stats._asdict()}]
        repeated_draws = draws[is_repeated].astype(np.float32)
        for cell, word_ids in zip(parts["cell"].to_pylist(), id_maps):
            rows.append({"cell": cell, "arrays": pack(repeated_draws[word_ids])})
        return pa.Table.from_pylist(
            [{"role": role, "stripe": stripe, **row} for row in rows]
        )

    schema = """
        role string, stripe bigint, cell bigint, arrays array<binary>,
        tokens bigint, vocabulary_size bigint, customers bigint, tables bigint, mass double
    """
    key_cols = ["role", "stripe"]
    counts_df = lexicon.select(*key_cols, concat("counts", "dishes").alias("arrays"))
    return (
        counts_df.groupBy(key_cols)
        .cogroup(extra_tables_df.groupBy(key_cols))
        .applyInArrow(resample_stripe, schema)
    )


def _collect_parent_stats(stripes: DataFrame) -> Parent:
    """Sum word stripe statistics in stripe order, so the floating-point mass is reproducible."""
    word_stripes = stripes.filter(col("role") == "word")
    rows = sorted(word_stripes.select("stripe", *Parent._fields).collect())
    return Parent(*(sum(row[name] for row in rows) for name in Parent._fields))
