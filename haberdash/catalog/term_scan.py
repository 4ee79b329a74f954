"""Search a catalog for many terms at once using an Aho-Corasick automaton.

Searches are hash-partitioned into blocks and products into slices, both of bounded size, and each
(block, slice) pair is processed by one task. The task scans each text once for all of the block's
terms, verifies wildcards only on the few products that contain their literal substrings, and
reduces every search to a count and its top-k products. Candidates and full match sets are never
shuffled.
"""

import math
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    explode,
    lit,
    lower,
    octet_length,
    pmod,
    sequence,
    xxhash64,
)

from haberdash.functions.values import or_zero
from haberdash.vocabulary import CATALOG_KEY

BLOCK_LISTINGS = 50_000
SLICE_BYTES = 16 << 20

SEARCH_COLUMNS = ("name", "description")
RANKING_COLUMNS = [*CATALOG_KEY, "name", "price"]

# Estimated memory overhead per product in a task, excluding its text columns.
_BYTES_PER_PRODUCT = 200


def scan_for_terms(
    listings: DataFrame, products: DataFrame, listing_count: int
) -> DataFrame:
    """Return the top `depth` products per `listing` and slice, with the match `count` on the first.

    Each listing has a lowercase term, exact `filters`, a range price_from <= price_point <
    price_end, and the flags by_price and descending. Products must have a price_point and the
    filter columns.
    """
    row_bytes = sum(
        (or_zero(octet_length(name)) for name in SEARCH_COLUMNS),
        lit(_BYTES_PER_PRODUCT),
    )
    catalog_bytes = products.agg(F.sum(row_bytes)).first()[0] or 0
    num_blocks = math.ceil(listing_count / BLOCK_LISTINGS) or 1
    parallelism = products.sparkSession.sparkContext.defaultParallelism
    num_slices = max(
        math.ceil(catalog_bytes / SLICE_BYTES), math.ceil(parallelism / num_blocks)
    )

    def partition_and_replicate(
        df: DataFrame, key: Sequence[str], grid_shape: dict[str, int]
    ) -> GroupedData:
        (hash_column, num_buckets), (replica_column, num_replicas) = grid_shape.items()
        bucket_id = (
            pmod(xxhash64(*key), lit(num_buckets)).cast("int").alias(hash_column)
        )
        replica_id = explode(sequence(lit(0), lit(num_replicas - 1))).alias(
            replica_column
        )
        num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        partitioned = df.select("*", bucket_id, replica_id).repartition(
            num_partitions, "block", "slice"
        )
        return partitioned.groupBy("block", "slice")

    filter_columns = listings.schema["filters"].dataType.names
    texts = array_compact(array(*map(lower, SEARCH_COLUMNS))).alias("texts")
    searchable_products = products.select(
        *RANKING_COLUMNS, *filter_columns, "price_point", texts
    )
    placeholder_columns = (
        lit(None).cast("bigint").alias(name) for name in ("listing", "count")
    )
    return (
        partition_and_replicate(
            listings, ["listing"], {"block": num_blocks, "slice": num_slices}
        )
        .cogroup(
            partition_and_replicate(
                searchable_products,
                CATALOG_KEY,
                {"slice": num_slices, "block": num_blocks},
            )
        )
        .applyInArrow(
            _scan_cell,
            searchable_products.select(
                *RANKING_COLUMNS, *placeholder_columns
            ).schema.toNullable(),
        )
    )


def find_terms(
    terms: Iterable[str], texts: list[list[str]]
) -> Iterator[tuple[str, np.ndarray]]:
    """Yield terms with their matching row indices; % matches any text and _ one character."""
    literals_by_term = {term: set(re.split("[%_]+", term)) - {""} for term in terms}
    inverted_index = _find_substrings(set().union(*literals_by_term.values()), texts)
    max_lengths = np.array([max(map(len, row), default=-1) for row in texts])
    for term, literals in literals_by_term.items():
        if not literals:
            yield term, np.flatnonzero(max_lengths >= term.count("_"))
        elif literals == {term} and term in inverted_index:
            yield term, inverted_index[term]
        elif literals <= inverted_index.keys():
            candidates = reduce(np.intersect1d, map(inverted_index.get, literals))
            matches = _compile_wildcard_pattern(term).match
            yield term, candidates[
                [any(map(matches, texts[row])) for row in candidates]
            ]


def _find_substrings(
    substrings: set[str], texts: list[list[str]]
) -> dict[str, np.ndarray]:
    if not substrings:
        return {}
    automaton = ahocorasick.Automaton()
    inverted_index = defaultdict(list)
    for substring in substrings:
        automaton.add_word(substring, substring)
    automaton.make_automaton()
    for row_index, fields in enumerate(texts):
        for substring in {
            substring for text in fields for _, substring in automaton.iter(text)
        }:
            inverted_index[substring].append(row_index)
    return {
        substring: np.array(row_indices)
        for substring, row_indices in inverted_index.items()
    }


def _compile_wildcard_pattern(term: str) -> re.Pattern:
    """Compile `term` to a regex, with an atomic group per %-separated segment to limit backtracking."""
    segments = (".".join(map(re.escape, part.split("_"))) for part in term.split("%"))
    return re.compile("".join(f"(?>.*?{segment})" for segment in segments), re.DOTALL)


def _scan_cell(listings: pa.Table, products: pa.Table) -> pa.Table:
    listing_indices_by_term = defaultdict(list)
    for index, term in enumerate(listings["term"].to_pylist()):
        listing_indices_by_term[term].append(index)
    prices = products["price_point"].to_numpy()
    filter_columns = listings.schema.field("filters").type.names
    column_values = {
        name: np.array(products[name].to_pylist(), object) for name in filter_columns
    }
    ranks_by_sort_order = {
        (by_price, descending): _compute_ranks(
            products, "price" if by_price else "name", descending
        )
        for by_price in (False, True)
        for descending in (False, True)
    }

    result_indices, listing_ids, counts = [], [], []
    for term, term_matches in find_terms(
        listing_indices_by_term, products["texts"].to_pylist()
    ):
        for listing in listings.take(listing_indices_by_term[term]).to_pylist():
            match_prices = prices[term_matches]
            row_indices = term_matches[
                (listing["price_from"] <= match_prices)
                & (match_prices < listing["price_end"])
            ]
            for name, filter_value in listing["filters"].items():
                if filter_value is not None:
                    row_indices = row_indices[
                        column_values[name][row_indices]
                        == np.array(filter_value, object)
                    ]
            ranks = ranks_by_sort_order[listing["by_price"], listing["descending"]]
            if top_indices := row_indices[
                np.argsort(ranks[row_indices])[: listing["depth"]]
            ].tolist():
                result_indices += top_indices
                listing_ids += [listing["listing"]] * len(top_indices)
                counts += [len(row_indices), *[None] * (len(top_indices) - 1)]

    result = products.select(RANKING_COLUMNS).take(pa.array(result_indices, pa.int64()))
    result = result.append_column("listing", pa.array(listing_ids, pa.int64()))
    return result.append_column("count", pa.array(counts, pa.int64()))


def _compute_ranks(
    products: pa.Table, sort_column: str, descending: bool
) -> np.ndarray:
    primary_sort_key = sort_column, "descending" if descending else "ascending"
    sorted_indices = pc.sort_indices(
        products, [primary_sort_key, *((name, "ascending") for name in CATALOG_KEY)]
    )
    return np.argsort(sorted_indices.to_numpy())
