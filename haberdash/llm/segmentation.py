"""Split names written without spaces, such as "freebets", into their most probable words.

The lexicon stays distributed. The substrings of each distinct name are joined against it, and
Viterbi decoding then runs over the small lattice for that name.
"""

import math
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    col,
    collect_list,
    contains,
    explode,
    flatten,
    least,
    lit,
    map_from_entries,
    regexp_extract_all,
    sequence,
    struct,
    substring,
    transform,
    when,
)

from haberdash.functions.values import or_zero
from haberdash.llm.corpus import ascii_lower
from haberdash.operators.joins import lookup_join

# Maximum length of the prefix used as the join key. Longer words also need a substring check.
JOINED_LETTERS = 20


def count_words(texts: DataFrame) -> DataFrame:
    """Build a (word, count) lexicon from lowercased runs of ASCII letters in the `text` column."""
    raw_word = explode(regexp_extract_all("text", lit(r"\p{Alpha}+"), 0)).alias(
        "spelled"
    )
    return (
        texts.select(raw_word)
        .groupBy("spelled")
        .count()
        .groupBy(ascii_lower("spelled").alias("word"))
        .agg(F.sum("count").alias("count"))
    )


def segment_names(names: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Segment each distinct `name` of lowercase letters into `words` using a unigram model.

    An out-of-vocabulary substring is less likely than any lexicon word, and its probability drops
    by a factor of ten per letter. Ties go to the segmentation with the longest last word.
    """
    log_total = math.log(lexicon.agg(or_zero(F.sum("count"))).first()[0] + 2)

    @arrow_udf("array<string>")
    def segment_udf(name_batch: pa.Array, counts_batch: pa.Array) -> pa.Array:
        pairs = zip(name_batch.to_pylist(), counts_batch.to_pylist())
        return pa.array(
            [viterbi(*pair, log_total) for pair in pairs], pa.list_(pa.string())
        )

    substrings = (
        names.select("name")
        .distinct()
        .withColumn("head", explode(_distinct_substrings("name")))
    )
    words = lexicon.select(
        substring("word", 1, JOINED_LETTERS).alias("head"), "word", "count"
    )
    is_match = (col("word") == col("head")) | contains("name", "word")
    entry = when((col("count") > 0) & is_match, struct("word", "count"))
    return (
        lookup_join(substrings, words, "head")
        .groupBy("name")
        .agg(map_from_entries(collect_list(entry)).alias("known"))
        .select("name", segment_udf("name", "known").alias("words"))
    )


def viterbi(
    name: str, counts: Iterable[tuple[str, int]], log_total: float
) -> list[str]:
    """Return the most probable segmentation of `name`.

    All out-of-vocabulary (OOV) substrings have the same per-letter penalty, so only the best OOV
    start position so far is tracked.
    """
    log_counts = {word: math.log(count) for word, count in counts}
    lengths = set(map(len, log_counts))

    def score_segment(
        end: int, start: int, is_known: bool = False
    ) -> tuple[float, int]:
        log_count = (
            log_counts[name[start:end]] if is_known else (start - end) * math.log(10)
        )
        return best[start][0] + log_count - log_total, end - start

    best, oov_start = [(0.0, 0)], 0
    for end in range(1, len(name) + 1):
        best_oov = max(score_segment(end, oov_start), score_segment(end, end - 1))
        oov_start = end - best_oov[1]
        starts = (
            end - n for n in lengths if n <= end and name[end - n : end] in log_counts
        )
        best.append(
            max([best_oov, *(score_segment(end, start, True) for start in starts)])
        )
    words, end = [], len(name)
    while end:
        words.append(name[end - best[end][1] : end])
        end -= best[end][1]
    return words[::-1]


def _distinct_substrings(col_name: str) -> Column:
    lengths = sequence(lit(1), least(F.length(col_name), lit(JOINED_LETTERS)))
    substrings_by_start = transform(
        sequence(lit(1), F.length(col_name)),
        lambda start: transform(
            lengths, lambda length: col(col_name).substr(start, length)
        ),
    )
    return array_distinct(flatten(substrings_by_start))
