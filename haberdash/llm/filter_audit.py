"""Audit corpus filter overlap by measuring removals and losses at each step of every ordering.

Each document is reduced to a bitmask of the filters it fails, and the corpus is aggregated into
counts per mask. Every filter permutation is then evaluated on this small aggregate instead of on
the documents.
"""

from collections.abc import Mapping
from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bool_or,
    col,
    count_if,
    inline,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    shiftleft,
    size,
    when,
)

from haberdash.functions.values import column, constant_array, or_zero
from haberdash.llm.corpus import null_to_empty
from haberdash.llm.text_tries import flag_exact_duplicates
from haberdash.operators.joins import lookup_join

# The number of permutations grows factorially with the number of filters.
MAX_FILTERS = 7


def standard_filters() -> dict[str, Column]:
    """Return filters for short (A), repetitive (B), uppercase-heavy (C) and markup (D) text."""
    text = null_to_empty("text")
    words = regexp_extract_all(text, lit(r"\S+"), 0)
    n_words, n_distinct, n_uppercase, n_chars = (
        count.cast("bigint")
        for count in (
            size(words),
            size(array_distinct(words)),
            regexp_count(text, lit("[A-Z]")),
            length(text),
        )
    )
    return {
        "A": n_words < 100,
        "B": 100 * n_distinct < 80 * n_words,
        "C": 100 * n_uppercase > 10 * n_chars,
        "D": text.rlike("[#$%&*|]"),
    }


def compute_failure_masks(
    documents: DataFrame,
    filters: Mapping[str, Column],
    group_col: Column | str = "lang",
) -> DataFrame:
    """Return doc_id, `part` (from `group_col`) and a failure bitmask `mask` for each row.

    The mask has one bit per filter, followed by a bit for exact duplicates. A row fails a filter
    when its condition is true; a null result passes.
    """
    bits = (
        when(fails, 1 << i).otherwise(0) for i, fails in enumerate(filters.values())
    )
    flagged = documents.select(
        "doc_id",
        "text",
        null_to_empty(column(group_col).cast("string")).alias("part"),
        sum(bits, lit(0)).alias("mask"),
    )
    mask = col("mask") + shiftleft(col("is_copy").cast("int"), len(filters))
    return flag_exact_duplicates(flagged).select("doc_id", "part", mask.alias("mask"))


def audit_filters(
    documents: DataFrame,
    labels: DataFrame,
    filters: Mapping[str, Column] | None = None,
    dedup_filter: str = "E",
    group_col: Column | str = "lang",
) -> DataFrame:
    """Return metrics per `part`, `filter_order` and 1-based `step`, including zero counts.

    `part` is the value of `group_col`. Each filter has a single-letter name. `dedup_filter` names
    an extra filter that a row fails if any row with a smaller id has the same text.

    The metrics count the rows `kept` after the step, `removed` by it, `redundant` (failing it but
    already removed), failing only this filter (`unique_fails`), and removed while labelled good
    (`good_lost`) or toxic (`toxic_lost`). `shapley` sums the filter's removals over all orderings.

    Null texts and group values are treated as empty strings, and long texts are not truncated.
    Duplicate rows are all counted. A document is good or toxic if any of its `labels` marks it as
    such; unlabelled documents are neither. Empty input produces empty output. Other columns are
    ignored unless a filter references them.
    """
    filters = standard_filters() if filters is None else filters
    names = [*filters, dedup_filter]
    if dedup_filter in filters or len(names) > MAX_FILTERS or {*map(len, names)} != {1}:
        raise ValueError(
            f"name at most {MAX_FILTERS} filters, each by a letter of its own"
        )
    doc_labels = labels.groupBy("doc_id").agg(
        bool_or(col("quality") == 1).alias("good"),
        bool_or(col("toxic") == 1).alias("toxic"),
    )
    mask_counts = (
        lookup_join(
            compute_failure_masks(documents, filters, group_col), doc_labels, "doc_id"
        )
        .groupBy("part", "mask")
        .agg(
            F.count("*").alias("all"),
            *(count_if(n).alias(n) for n in ("good", "toxic")),
        )
    )

    def sum_if(condition: Column, count_col: str = "all") -> Column:
        return or_zero(F.sum(when(condition, col(count_col))))

    fails, failed_earlier = (
        col("mask").bitwiseAND(col(c)) != 0 for c in ("own", "earlier")
    )
    removed = fails & ~failed_earlier
    return (
        mask_counts.select("*", inline(_permutation_steps(names)))
        .groupBy("part", "filter_order", "step", "own")
        .agg(
            sum_if(~fails & ~failed_earlier).alias("kept"),
            sum_if(removed).alias("removed"),
            sum_if(fails & failed_earlier).alias("redundant"),
            sum_if(col("mask") == col("own")).alias("unique_fails"),
            sum_if(removed, "good").alias("good_lost"),
            sum_if(removed, "toxic").alias("toxic_lost"),
        )
        .withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "own")))
        .drop("own")
    )


def _permutation_steps(filter_names: list[str]) -> Column:
    """Build an array of all permutation steps, with bitmasks of the `own` and `earlier` filters."""
    bits = {name: 1 << i for i, name in enumerate(filter_names)}
    steps = (
        {
            "filter_order": "".join(order),
            "step": i + 1,
            "own": bits[name],
            "earlier": sum(map(bits.get, order[:i])),
        }
        for order in permutations(filter_names)
        for i, name in enumerate(order)
    )
    return constant_array(
        steps, "struct<filter_order:string, step:int, own:int, earlier:int>"
    )
