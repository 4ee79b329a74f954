"""Corpus loading and helpers shared by the corpus operators.

A documents table has a bigint `doc_id` and a string `text`. The two form a null-safe composite
key: rows that match on both are the same document, while rows that only share an id are not.
Operators ignore all other columns, regardless of their names.
"""

import os
import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    get,
    lit,
    lpad,
    make_valid_utf8,
    spark_partition_id,
    struct,
    translate,
    when,
    xxhash64,
)

from haberdash.functions.values import column, constant_array
from haberdash.session import apply_query_settings


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read `<name>.parquet` from `corpus_dir`, on any file system that Spark supports."""
    apply_query_settings(spark)
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def document_key() -> Column:
    """Build the null-safe `document` join key, a struct of the id and a hash of the text."""
    return struct("doc_id", xxhash64("text").alias("digest")).alias("document")


def with_document_key(documents: DataFrame) -> DataFrame:
    """Add the `document` key, nesting input columns in a `row` struct to avoid name collisions."""
    return documents.select(document_key(), struct("*").alias("row"))


def null_to_empty(text: Column | str) -> Column:
    return coalesce(column(text), lit(""))


def to_valid_utf8(text: Column | str) -> Column:
    """Convert nulls to empty strings and replace invalid UTF-8 so Python can decode the text."""
    return make_valid_utf8(null_to_empty(text))


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters only, so that results do not depend on the Unicode version."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def resolve_tokenizer_path(path: str | None, default_name: str) -> str:
    """Return `path` if set, falling back to `default_name` in the TOKENIZER_DIR directory."""
    if not path and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"name a tokenizer file, or set TOKENIZER_DIR to where {default_name} is"
        )
    return path or os.path.join(os.environ["TOKENIZER_DIR"], default_name)


def to_hex64(number: Column) -> Column:
    """Format a bigint as 16 zero-padded hexadecimal digits."""
    return lpad(F.hex(number), 16, "0")


def floor_index(bounds: Sequence[str], key: Column) -> Column:
    """Binary search sorted `bounds` for the index of the last bound <= `key`, or -1 if none."""
    steps = [1 << bit for bit in reversed(range(len(bounds).bit_length()))]
    bounds_array = constant_array(bounds, "string")
    return aggregate(
        constant_array(steps, "int"),
        lit(-1),
        lambda idx, step: when(
            get(bounds_array, idx + step) <= key, idx + step
        ).otherwise(idx),
    )


def summarize_ranges(df: DataFrame, agg_expr: Column) -> list[tuple]:
    """Range-partition by `key` and collect each shuffle partition's minimum key and `agg_expr`."""
    partitioned = df.repartitionByRange(get_shuffle_partitions(df), "key")
    with_range_id = partitioned.withColumn("range", spark_partition_id())
    return sorted(
        with_range_id.groupBy("range")
        .agg(F.min("key"), agg_expr)
        .drop("range")
        .collect()
    )
