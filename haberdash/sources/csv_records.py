"""Read a large CSV file in parallel, even when its quoted values span multiple lines.

A line break ends a record only if an even number of quotes precede it in the file. The first pass
counts the quotes and candidate record endings in each byte range. A prefix sum over those counts
determines whether each range starts inside a quoted value, and at which record number. The second
pass then assembles records locally; only the few that cross a range or batch boundary are shuffled.
"""

from collections.abc import Iterator, Sequence
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    lit,
    octet_length,
    replace,
    when,
)

from haberdash.functions.values import or_zero
from haberdash.operators.paging import collect_ordered_list
from haberdash.session import copy_session
from haberdash.sources.storage import materialize

# A record must fit in one value in one task. Anything larger is treated as an unbalanced quote.
LONGEST_RECORD = 256 << 20

_RANGE_KEY = ["file", "start"]


def read_records(
    spark: SparkSession, paths: Sequence[str], range_bytes: int | None = None
) -> DataFrame:
    """Return each raw `record`, without its trailing line feed, with its `file` and `record_no`.

    Files are identified by name, and records are numbered from 0 in each. As in a database, any
    quote opens or closes a value. `range_bytes` overrides the session's input split size.
    """
    lines = (
        _session_with_fixed_splits(spark, range_bytes)
        .read.text(list(paths), lineSep="\n")
        .select(
            col("_metadata.file_name").alias("file"),
            col("_metadata.file_block_start").alias("start"),
            col("value").cast("binary").alias("line"),
            quote_count("value").alias("quotes"),
        )
    )
    # Safe to broadcast: one row per input split, and the driver already holds the list of splits.
    range_offsets = broadcast(materialize(_compute_range_offsets(lines.drop("line"))))
    assembled = lines.join(range_offsets, _RANGE_KEY).mapInArrow(
        _assemble_records,
        "file string, record_no bigint, record binary, place array<bigint>",
    )
    materialized = materialize(assembled, spark).withColumn(
        "record", col("record").cast("string")
    )
    complete_records = materialized.filter(col("place").isNull()).drop("place")
    return complete_records.unionByName(
        _merge_record_fragments(materialized.dropna(subset="place"))
    )


def quote_count(text: Column | str) -> Column:
    return octet_length(text) - octet_length(replace(text, lit('"')))


def _session_with_fixed_splits(
    spark: SparkSession, range_bytes: int | None
) -> SparkSession:
    """Copy the session so that every scan uses the same splits, even if executor counts change."""
    overrides = {
        "spark.sql.files.minPartitionNum": spark.sparkContext.defaultParallelism
    }
    if range_bytes:
        overrides["spark.sql.files.maxPartitionBytes"] = range_bytes
    return copy_session(spark, overrides)


def _compute_range_offsets(lines: DataFrame) -> DataFrame:
    """Count the quotes and record endings that precede each byte range in its file."""
    range_counts = lines.mapInArrow(
        _count_quotes,
        "file string, start bigint, quotes bigint, lines bigint, even_lines bigint",
    )
    preceding_ranges = (
        Window.partitionBy("file")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    even_lines = col("even_lines")
    total_lines = col("lines")
    record_count = when(col("quotes_before") % 2 == 0, even_lines).otherwise(
        total_lines - even_lines
    )
    return range_counts.withColumn(
        "quotes_before", or_zero(F.sum("quotes").over(preceding_ranges))
    ).select(
        *_RANGE_KEY,
        "quotes_before",
        or_zero(F.sum(record_count).over(preceding_ranges)).alias("records_before"),
    )


def _group_batches_by_range(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[dict, Iterator[pa.RecordBatch]]]:
    """Group a task's batches by byte range, returning (range key, chunks of lines) pairs."""

    def split_batches() -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            key_changed = pc.or_(
                *(
                    pc.not_equal(batch[name][1:], batch[name][:-1])
                    for name in _RANGE_KEY
                )
            )
            boundaries = [0, *(np.flatnonzero(key_changed) + 1), len(batch)]
            yield from (batch[start:stop] for start, stop in pairwise(boundaries))

    return groupby(
        split_batches(),
        lambda chunk: {name: chunk[name][0].as_py() for name in _RANGE_KEY},
    )


def _count_quotes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for range_key, chunks in _group_batches_by_range(batches):
        counts = {"quotes": 0, "lines": 0, "even_lines": 0}
        for chunk in chunks:
            cumulative_quotes = counts["quotes"] + np.cumsum(
                chunk["quotes"].to_numpy(), dtype=np.int64
            )
            counts["quotes"] = int(cumulative_quotes[-1])
            counts["lines"] += len(chunk)
            counts["even_lines"] += int(np.count_nonzero(cumulative_quotes % 2 == 0))
        yield pa.RecordBatch.from_pylist([range_key | counts])


def _assemble_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate each chunk's lines into records. Partial records get a `place` sort key."""
    for range_key, chunks in _group_batches_by_range(batches):
        for chunk_index, chunk in enumerate(chunks):
            if chunk_index == 0:
                quotes_before = chunk["quotes_before"][0].as_py()
                record_no = chunk["records_before"][0].as_py()
            cumulative_quotes = quotes_before + np.cumsum(
                chunk["quotes"].to_numpy(), dtype=np.int64
            )
            is_outside_quotes = np.append(quotes_before, cumulative_quotes) % 2 == 0
            boundaries = np.unique(
                np.r_[0, np.flatnonzero(is_outside_quotes), len(chunk)]
            )
            records = pc.binary_join(
                pa.ListArray.from_arrays(boundaries, chunk["line"]), b"\n"
            )
            is_complete = (
                is_outside_quotes[boundaries[:-1]] & is_outside_quotes[boundaries[1:]]
            )
            yield pa.record_batch(
                {
                    "file": chunk["file"][: len(records)],
                    "record_no": record_no + np.arange(len(records)),
                    "record": records,
                    "place": pc.if_else(
                        is_complete, None, pa.scalar([range_key["start"], chunk_index])
                    ),
                }
            )
            quotes_before = cumulative_quotes[-1]
            record_no = record_no + np.count_nonzero(is_outside_quotes[1:])


def _merge_record_fragments(fragments: DataFrame) -> DataFrame:
    by_record = fragments.groupBy("file", "record_no")
    record_sizes = by_record.agg(F.sum(octet_length("record")).alias("size"))
    if oversized := record_sizes.filter(col("size") > LONGEST_RECORD).first():
        raise ValueError(
            f"record {oversized.record_no} of {oversized.file} opens a quote and never ends"
        )
    return by_record.agg(
        array_join(collect_ordered_list("record", "place"), "\n").alias("record")
    )
