"""Near-duplicate detection using SimHash and meet-in-the-middle Hamming ball hashing.

Two fingerprints are within a given Hamming distance if and only if the balls of half that radius
around them share a variant. Each distinct fingerprint is therefore exploded into the variants in
its ball, the variants are shuffled, and colliding pairs are deduplicated and verified. Fingerprints
are deduplicated first, so the number of rows per variant is bounded by the ball size, however many
duplicates a document has.
"""

from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_count,
    coalesce,
    col,
    explode,
    isnull,
    row_number,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from haberdash.functions.values import constant_array
from haberdash.llm.corpus import (
    document_key,
    with_document_key,
    null_to_empty,
    get_shuffle_partitions,
)
from haberdash.operators.components import connected_components
from haberdash.operators.joins import lookup_join
from haberdash.sources.storage import materialize, short_lived_shuffles

FINGERPRINT_BITS = 64
SHINGLE_SEED = 42
MAX_HAMMING_DISTANCE = 6

_SHINGLE_BATCH_SIZE = 32_768


def find_near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Transitively group documents whose fingerprints differ in at most `max_distance` bits.

    Returns doc_id, fingerprint and component_id (the group's smallest id) for every input row,
    including duplicate rows. Null texts and texts without words have fingerprint 0 and are matched
    like any other. A group whose ids are all null has a null component_id. Long texts are
    fingerprinted without truncation, and empty input produces empty output.
    """
    fingerprints = _fingerprint_documents(documents, shingle_words)
    return lookup_join(
        fingerprints,
        _find_group_representatives(fingerprints, max_distance),
        "fingerprint",
    ).select(
        "document.doc_id", "fingerprint", col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep one row, with all its columns, per group from `find_near_duplicate_groups`.

    The row with the smallest id is kept, with nulls ordered last. Ties and duplicate rows are
    resolved by a hash of the row, so the result is deterministic across reruns.
    """
    with short_lived_shuffles(documents.sparkSession):
        representatives = _find_group_representatives(
            _fingerprint_documents(documents, shingle_words), max_distance
        )
    retained_keys = materialize(
        representatives.select(col("leader").alias("document")).distinct()
    )
    dedup_window = Window.partitionBy("document").orderBy(
        xxhash64(col("row").cast("string"))
    )
    return (
        with_document_key(documents)
        .withColumn("repeat", row_number().over(dedup_window))
        .filter(col("repeat") == 1)
        .join(retained_keys, "document", "left_semi")
        .select("row.*")
    )


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute a text's SimHash: the bits set in over half of its word shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A-Z are lowercased. A text shorter than a shingle
    is treated as one shingle, and repeated shingles count once per occurrence.
    """

    @arrow_udf("bigint")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_fingerprint(value.as_py(), shingle_words) for value in texts],
            pa.int64(),
        )

    return simhash_udf(null_to_empty(text).cast("binary"))


def find_near_duplicate_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return (fingerprint, anchor) edges with the same connected components as all near pairs.

    Every fingerprint that emits a variant is within `max_distance` of its anchor, the smallest
    fingerprint whose ball contains that variant. Linking only to the anchor keeps the output linear
    for dense clusters, which have quadratically many pairs.

    An odd distance 2h + 1 leaves a one-bit gap between two balls of radius h. In that case, one of
    the two fingerprints has h + 1 set bits that the other lacks. Adding the variants that clear
    h + 1 set bits closes the gap at a fraction of the cost of the next larger ball.
    """
    if not 0 <= max_distance <= MAX_HAMMING_DISTANCE:
        raise ValueError(f"max_distance must be from 0 to {MAX_HAMMING_DISTANCE}")
    radius, is_odd = divmod(max_distance, 2)
    ball_masks = [
        mask for num_bits in range(radius + 1) for mask in _generate_bit_masks(num_bits)
    ]
    extra_masks = _generate_bit_masks(radius + 1) if is_odd else []

    fingerprint = col("fingerprint")
    mask = col("mask")
    variant = fingerprint.bitwiseXOR(mask)
    distinct_df = fingerprints.select(fingerprint).distinct()
    # An explicit partition count stops Spark from coalescing small partitions before the explode.
    partitioned_df = distinct_df.repartition(
        get_shuffle_partitions(distinct_df), xxhash64(fingerprint)
    )

    def explode_masks(masks: list[int]) -> DataFrame:
        return partitioned_df.withColumn(
            "mask", explode(constant_array(masks, "bigint"))
        )

    anchors = (
        explode_masks(ball_masks)
        .groupBy(variant.alias("variant"))
        .agg(F.min(fingerprint).alias("anchor"))
    )
    return (
        explode_masks(ball_masks + extra_masks)
        .filter((bit_count(mask) <= radius) | (fingerprint.bitwiseAND(mask) == mask))
        .join(anchors.hint("shuffle_hash"), variant == col("variant"))
        .filter(fingerprint != col("anchor"))
        .select(fingerprint, "anchor")
        .distinct()
        .filter(bit_count(fingerprint.bitwiseXOR(col("anchor"))) <= max_distance)
    )


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, shingles, repeat(SHINGLE_SEED)), np.uint64
    )
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, FINGERPRINT_BITS).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])


def _generate_bit_masks(num_bits: int) -> list[int]:
    """Return every signed 64-bit integer with exactly `num_bits` bits set."""
    masks = [
        sum(1 << bit for bit in bits)
        for bits in combinations(range(FINGERPRINT_BITS), num_bits)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _fingerprint_documents(documents: DataFrame, shingle_words: int) -> DataFrame:
    fingerprint = simhash("text", shingle_words).alias("fingerprint")
    return materialize(documents.select(document_key(), fingerprint))


def _find_group_representatives(
    fingerprints: DataFrame, max_distance: int
) -> DataFrame:
    """Map each distinct fingerprint to the smallest document key in its group, null ids last."""
    nulls_last = struct(isnull("document.doc_id").alias("unnamed"), "document")
    min_keys = fingerprints.groupBy("fingerprint").agg(F.min(nulls_last).alias("first"))
    components = connected_components(
        find_near_duplicate_edges(fingerprints, max_distance)
    )
    members = min_keys.join(
        components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    members = materialize(members.withColumn("root", coalesce("root", "fingerprint")))
    representatives = members.groupBy("root").agg(
        F.min("first")["document"].alias("leader")
    )
    return lookup_join(members, representatives, "root").select("fingerprint", "leader")
