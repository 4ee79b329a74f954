"""Temperature sampling: rebalance a corpus so that no single source dominates.

A source's weight is its share of the tokens raised to an exponent, normalised. Exponent 1 keeps the
shares and 0 makes them uniform. Bisection finds the exponent at which the weights reach a target
entropy, or stops earlier if the smallest source would be oversampled beyond the epoch limit.

The weights allocate a token budget. Each source is hashed into blocks, and every epoch reads its
blocks, and each block's documents, in a new pseudorandom order until the budget is exhausted. Only
block totals are accumulated across tasks, so no source has to be sorted in a single partition.
"""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    floor,
    lit,
    log,
    pmod,
    regexp_count,
    row_number,
    sequence,
    struct,
    xxhash64,
)

from haberdash.functions.values import constant_array
from haberdash.llm.corpus import document_key, with_document_key, null_to_empty
from haberdash.operators.joins import lookup_join
from haberdash.operators.running import sum_before, with_running_aggregates
from haberdash.sources.storage import materialize

# One pass over the sources evaluates every midpoint that this many bisection steps could need.
_BISECTIONS_PER_PASS = 7
_NUM_PASSES = 3


@dataclass(frozen=True)
class MixTarget:
    """Target distribution and size of a mixture.

    `evenness` is the entropy of the weights as a fraction of the uniform entropy; it defaults to
    halfway between the corpus's evenness and 1. `budget` is the mixture's token count as a multiple
    of the corpus's. No source is read more than `max_epochs` times.
    """

    evenness: float | None = None
    budget: float = 1.0
    max_epochs: float = 2.0

    def __post_init__(self):
        if not 0 <= (self.evenness or 0) <= 1:
            raise ValueError("evenness must be from 0 to 1")
        if not 0 < self.budget <= self.max_epochs:
            raise ValueError("budget must be positive and at most max_epochs")


@dataclass(frozen=True)
class Mixture:
    """A sampling plan for a mixture.

    `sources` has source, tokens, weight and budget. `draws` has one row each time a document is
    sampled: its key, source, tokens, zero-based epoch, `offset` in the source's token stream, and
    `progress` from 0 to 1. Ordering draws by progress interleaves the sources by their weights.
    """

    exponent: float
    sources: DataFrame
    draws: DataFrame


def mix_sources(
    documents: DataFrame, target: MixTarget = MixTarget(), seed: int = 0
) -> DataFrame:
    """Return each input row, with its columns unchanged, as many times as `plan_mixture` draws it."""
    draws = plan_mixture(documents, target, seed).draws
    sampled_keys = materialize(
        draws.select("document", struct("source").alias("origin"))
    )
    keyed_rows = with_document_key(documents).withColumn("origin", struct("row.source"))
    return keyed_rows.join(sampled_keys, ["document", "origin"]).select("row.*")


def with_use_index(mixed: DataFrame) -> DataFrame:
    """Add `use`, a zero-based index over the few copies of each document in a mixture."""
    document_window = Window.partitionBy(document_key()).orderBy("doc_id")
    return mixed.withColumn("use", row_number().over(document_window) - 1)


def plan_mixture(
    documents: DataFrame,
    target: MixTarget = MixTarget(),
    seed: int = 0,
    block_tokens: int = 32_768,
) -> Mixture:
    """Compute a weight for each value of the `source` column and sample documents accordingly.

    A document's token count is its words plus one end token, so null and empty texts count as 1.
    Documents are never split, so a source ends within half a document of its budget. Null is
    treated as a separate source. Duplicate rows all count and are sampled together. The exponent is
    1 if the input is empty or the sources already meet the target evenness.
    """
    token_count = regexp_count(null_to_empty("text"), lit(r"\S+")) + 1
    document_tokens = materialize(
        documents.groupBy(struct("source").alias("origin"), document_key()).agg(
            F.sum(token_count).alias("tokens")
        )
    )
    source_sizes = materialize(
        document_tokens.groupBy("origin").agg(F.sum("tokens").alias("size"))
    )
    exponent, normalizer, corpus_tokens = _bisect_exponent(source_sizes, target)

    weight = F.pow("size", exponent) / normalizer
    sources = source_sizes.withColumns(
        {
            "weight": weight,
            "budget": F.round(weight * (target.budget * corpus_tokens)).cast("bigint"),
        }
    )
    return Mixture(
        exponent,
        sources.select(
            "origin.source", col("size").alias("tokens"), "weight", "budget"
        ),
        _sample_blocks(document_tokens, sources, seed, block_tokens),
    )


def _bisect_exponent(
    source_sizes: DataFrame, target: MixTarget
) -> tuple[float, float, int]:
    """Return the lowest exponent within the target's limits, its normalizer, and the total tokens.

    The normalizer is the sum of the source sizes raised to the exponent. Entropy and oversampling
    both decrease as the exponent increases, so one bisection enforces both limits.
    """
    corpus_entropy_expr = log(F.sum("size")) - F.sum(col("size") * log("size")) / F.sum(
        "size"
    )
    num_sources, total_tokens, min_size, corpus_entropy = source_sizes.agg(
        count("*"), F.sum("size"), F.min("size"), corpus_entropy_expr
    ).first()
    if num_sources < 2:
        return 1.0, float(total_tokens or 1), total_tokens or 0

    raw_weight = F.pow("size", "exponent")
    normalizer = F.sum(raw_weight)
    entropy = log(normalizer) - F.sum(raw_weight * log(raw_weight)) / normalizer
    epochs = (
        F.pow(lit(min_size), "exponent")
        / normalizer
        * (target.budget * total_tokens / min_size)
    )
    max_entropy = math.log(num_sources)
    target_entropy = (
        (corpus_entropy + max_entropy) / 2
        if target.evenness is None
        else target.evenness * max_entropy
    )
    exceeds_limits = (entropy > target_entropy) | (epochs > target.max_epochs)

    low, high, num_steps = 0.0, 1.0, 2**_BISECTIONS_PER_PASS
    for _ in range(_NUM_PASSES):
        exponents = [
            low + (high - low) * step / num_steps for step in range(num_steps + 1)
        ]
        candidates = sorted(
            source_sizes.select(
                "size", explode(constant_array(exponents, "double")).alias("exponent")
            )
            .groupBy("exponent")
            .agg(exceeds_limits.alias("too_flat"), normalizer.alias("norm"))
            .collect()
        )
        while len(candidates) > 2:
            mid = len(candidates) // 2
            candidates = (
                candidates[mid:] if candidates[mid].too_flat else candidates[: mid + 1]
            )
        low, high = candidates[0].exponent, candidates[1].exponent
    return high, candidates[1].norm, total_tokens


def _sample_blocks(
    document_tokens: DataFrame, sources: DataFrame, seed: int, block_tokens: int
) -> DataFrame:
    """Sample documents up to each source's token budget, permuting its blocks every epoch."""
    block_id = pmod(xxhash64(lit(seed), "document"), ceil(col("size") / block_tokens))
    document_blocks = materialize(
        lookup_join(document_tokens, sources, "origin").withColumn("block", block_id)
    )

    last_epoch = floor(col("budget") / col("size")).cast("int")
    block_epochs = (
        document_blocks.groupBy("origin", "block", "size", "budget")
        .agg(F.sum("tokens").alias("tokens"))
        .withColumn("epoch", explode(sequence(lit(0), last_epoch)))
        .withColumn("turn", xxhash64(lit(seed), "origin", "epoch", "block"))
    )
    selected_blocks = (
        with_running_aggregates(
            block_epochs,
            ["epoch", "turn", "block"],
            ["origin"],
            spent=sum_before("tokens"),
        )
        .filter(col("spent") < col("budget"))
        .select("origin", "block", "epoch", "spent")
    )

    block_window = Window.partitionBy("origin", "block", "epoch").orderBy(
        xxhash64(lit(seed), "epoch", "document"), "document"
    )
    offset = col("spent") + F.sum("tokens").over(block_window) - col("tokens")
    return (
        document_blocks.join(selected_blocks, ["origin", "block"])
        .withColumn("offset", offset)
        .withColumn("progress", (col("offset") + col("tokens") / 2) / col("budget"))
        .filter(col("progress") <= 1)
        .select("document", "origin.source", "tokens", "epoch", "offset", "progress")
    )
