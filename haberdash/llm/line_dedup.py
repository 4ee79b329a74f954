"""Deduplicate boilerplate: keep each long, frequently repeated line in only one document.

Lines are shuffled as 128-bit hashes. These are range-partitioned, with a secondary sort by document
and position, so that one streaming pass sees each line's first document and counts the others. The
result is a run-length encoded keep bitmap per document, never the text itself.

A line that appears in a third of the corpus would skew its partition, so ranking runs in two
stages: first within salted bands of documents, which resolves all but the top few documents of
each band, and then globally on those remaining candidates.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_except,
    array_join,
    btrim,
    col,
    collect_set,
    concat,
    dense_rank,
    desc,
    flatten,
    length,
    lit,
    md5,
    pmod,
    posexplode,
    size,
    sort_array,
    split,
    transform,
    unhex,
    when,
    zip_with,
)

from haberdash.llm.corpus import (
    ascii_lower,
    document_key,
    with_document_key,
    null_to_empty,
    get_shuffle_partitions,
)
from haberdash.sources.storage import materialize

# Characters trimmed from both ends of a line before comparison: space, and tab to carriage return.
WHITESPACE = " \t\n\x0b\x0c\r"


def drop_repeated_lines(
    documents: DataFrame, min_length: int = 40, min_documents: int = 5
) -> DataFrame:
    """Return every input row with the lines flagged by `compute_keep_bitmaps` removed from its text.

    Adds n_lines, counted before dropping, and n_dropped, replacing input columns of those names. A
    null or empty text counts as one empty line and is unchanged. A text with all its lines dropped
    becomes empty. Very long texts are not truncated, and empty input gives empty output.
    """
    bitmaps = materialize(compute_keep_bitmaps(documents, min_length, min_documents))
    lines = col("lines")
    flips = col("flips")
    kept_lines = col("kept")
    text = when(flips.isNull(), col("row.text")).otherwise(array_join(kept_lines, "\n"))
    return (
        with_document_key(documents.drop("n_lines", "n_dropped"))
        .join(bitmaps, "document", "left")
        .withColumn("lines", _split_lines("row.text"))
        .withColumn(
            "kept", when(flips.isNull(), lines).otherwise(apply_bitmap(lines, flips))
        )
        .withColumn("row", col("row").withField("text", text))
        .select(
            "row.*",
            size(lines).cast("bigint").alias("n_lines"),
            (size(lines) - size(kept_lines)).cast("bigint").alias("n_dropped"),
        )
    )


def compute_keep_bitmaps(
    documents: DataFrame, min_length: int = 40, min_documents: int = 5
) -> DataFrame:
    """Return the `document` key and keep bitmap of each document that has lines to drop.

    Lines are compared after trimming whitespace and lowercasing ASCII letters. A line of at least
    `min_length` code points that appears in at least `min_documents` documents is kept only in the
    one with the largest id, including all its occurrences there. Null ids sort lowest, ties are
    broken by text hash, and duplicate rows count as one document.

    The bitmap `flips` lists the line numbers at which the keep bit changes, starting from "keep":
    [2, 5] drops lines 2, 3 and 4.
    """
    trimmed_line = btrim("line", lit(WHITESPACE))
    occurrences = materialize(
        documents.select(document_key(), "text")
        .select("document", posexplode(_split_lines("text")).alias("position", "line"))
        .filter(length(trimmed_line) >= min_length)
        .select(
            unhex(md5(ascii_lower(trimmed_line))).alias("hash"), "document", "position"
        )
    )
    rank = col("rank")
    num_bands = lit(get_shuffle_partitions(documents))
    salted = occurrences.withColumn("band", pmod(F.hash("document"), num_bands))
    ranked_in_band = materialize(_rank_documents(salted, "hash", "band").drop("band"))
    candidates = _rank_documents(ranked_in_band.filter(rank <= min_documents), "hash")
    document_count = F.max(rank).over(_unbounded_frame(_document_window("hash")))
    dropped = (
        candidates.withColumn("holders", document_count)
        .filter((rank > 1) & (col("holders") >= min_documents))
        .drop("holders")
        .unionByName(ranked_in_band.filter(rank > min_documents))
    )

    dropped_positions = col("lost")
    next_positions = transform(dropped_positions, lambda position: position + 1)
    flips = concat(
        array_except(dropped_positions, next_positions),
        array_except(next_positions, dropped_positions),
    )
    return (
        dropped.groupBy("document")
        .agg(collect_set("position").alias("lost"))
        .select("document", sort_array(flips).alias("flips"))
    )


def apply_bitmap(lines: Column, flips: Column) -> Column:
    """Return the elements of `lines` whose keep bit is set."""
    run_starts = concat(array(lit(0)), flips)
    runs = zip_with(
        run_starts,
        array_append(flips, size(lines)),
        lambda start, end: F.slice(lines, start + 1, end - start),
    )
    return flatten(F.filter(runs, lambda _, index: index % 2 == 0))


def _split_lines(column_name: str) -> Column:
    return split(null_to_empty(column_name), "\n")


def _document_window(*keys: str) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(desc("document"))


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _rank_documents(occurrences: DataFrame, *keys: str) -> DataFrame:
    """Dense-rank the documents of each key in one streaming pass; the window reuses the sort."""
    return (
        occurrences.repartitionByRange(*keys)
        .sortWithinPartitions(*keys, desc("document"), "position")
        .withColumn("rank", dense_rank().over(_document_window(*keys)))
    )
