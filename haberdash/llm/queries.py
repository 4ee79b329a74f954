"""Reports that run each operator on a full corpus directory with production settings.

The directory contains the `documents`, `labels`, `benchmark` and `pages` Parquet tables. Reports
return counts and digests instead of text, so two runs are cheap to compare.
"""

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    concat_ws,
    crc32,
    format_string,
    lit,
    sha2,
    size,
    sort_array,
    transform,
)

from haberdash.llm.corpus import null_to_empty, read_table
from haberdash.llm.decontamination import measure_contamination
from haberdash.llm.filter_audit import audit_filters
from haberdash.llm.language_model import train_language_model
from haberdash.llm.line_dedup import drop_repeated_lines
from haberdash.llm.mixing import plan_mixture
from haberdash.llm.perplexity import score_documents
from haberdash.llm.pii import PATTERNS, detect_pii
from haberdash.llm.quality import assess_quality, train_quality_model
from haberdash.llm.sharding import shard_documents
from haberdash.llm.simhash import find_near_duplicate_groups
from haberdash.llm.token_files import read_token_files, write_token_files
from haberdash.llm.tokenizing import load_tokenizer
from haberdash.llm.url_filter import bootstrap_url_model, classify_urls
from haberdash.sources.storage import new_scratch_path

NUM_SHARDS = 8
EOS_TOKEN_ID = 0

# Crawl policy rules as (verdict, host, path).
URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)


def near_duplicate_report(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its near-duplicate group."""
    groups_df = find_near_duplicate_groups(read_table(spark, corpus_dir, "documents"))
    return groups_df.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def mixture_schedule(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document draw in the temperature-sampled mixture and its training position."""
    mixture = plan_mixture(read_table(spark, corpus_dir, "documents"))
    draws_df = mixture.draws.select("document.doc_id", "*").drop("document")
    return draws_df.withColumn("exponent", lit(mixture.exponent))


def personal_data_report(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's PII pattern match counts by kind, their digest, and all its spans."""
    spans = col("spans")
    pattern_matches = F.filter(spans, lambda span: span.by_pattern)

    def filter_by_kind(span_array: Column, kind: str) -> Column:
        return F.filter(span_array, lambda span: span.kind == kind)

    def format_spans(span_array: Column) -> Column:
        ordered_spans = concat(*(filter_by_kind(span_array, kind) for kind in PATTERNS))
        span_strings = transform(
            ordered_spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(span_strings, ",")

    return detect_pii(read_table(spark, corpus_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_by_kind(pattern_matches, kind))
            .cast("bigint")
            .alias(f"n_{kind}")
            for kind in PATTERNS
        ),
        sha2(format_spans(pattern_matches), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
    )


def shard_manifest(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's checksum, shard and slot, with shards balanced by byte size.

    These shards are recomputed when the shard count changes, so `grown_shard` is always null.
    """
    return shard_documents(
        read_table(spark, corpus_dir, "documents"), NUM_SHARDS
    ).select(
        "doc_id",
        "size",
        crc32(null_to_empty("text").cast("binary")).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def perplexity_report(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score every document with a language model trained with a fifth of the corpus held out."""
    documents_df = read_table(spark, corpus_dir, "documents")
    is_held_out = (crc32(col("doc_id").cast("string").cast("binary")) % 5).eqNullSafe(1)
    model = train_language_model(documents_df.filter(~is_held_out))
    return score_documents(documents_df, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.parents[0].tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def contamination_report(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's benchmark overlap in words and a digest of the matched item ids."""
    documents_df, benchmark_df = (
        read_table(spark, corpus_dir, t) for t in ("documents", "benchmark")
    )
    sorted_item_ids = sort_array(
        transform("item_ids", lambda item: null_to_empty(item.cast("string")))
    )
    return measure_contamination(documents_df, benchmark_df).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join(sorted_item_ids, ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def repeated_line_report(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's boilerplate line count and a digest of the remaining text."""
    documents_df = read_table(spark, corpus_dir, "documents")
    cleaned_df = drop_repeated_lines(documents_df.select("doc_id", "text"))
    digest = sha2(null_to_empty("text"), 256).alias("kept_sha256")
    return cleaned_df.select("doc_id", "n_lines", "n_dropped", digest)


def quality_report(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Train a classifier on the labels and return each document's quality counts and prediction."""
    documents_df = read_table(spark, corpus_dir, "documents")
    model = train_quality_model(documents_df, read_table(spark, corpus_dir, "labels"))
    return assess_quality(documents_df, model)


def url_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Allow or block each page by the crawl rules, falling back to a model trained on the pages."""
    pages_df = read_table(spark, corpus_dir, "pages")
    rules_df = spark.createDataFrame(
        list(URL_RULES), "verdict string, host string, path string"
    )
    return classify_urls(pages_df, rules_df, bootstrap_url_model(pages_df))


def token_file_index(
    spark: SparkSession, corpus_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the corpus as token files and read back each document's offset, length and checksum."""
    path = output_dir or new_scratch_path(spark)
    write_token_files(
        read_table(spark, corpus_dir, "documents"), path, load_tokenizer(), EOS_TOKEN_ID
    )
    tokens_df = read_token_files(spark, path, packed=True)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def filter_interactions(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report, per language, what each of five filters removes at each step of every ordering."""
    return audit_filters(
        *(read_table(spark, corpus_dir, t) for t in ("documents", "labels"))
    )


def get_duckdb_sql(report_name: str) -> str:
    """Return the SQL equivalent of a report, which queries views named after the corpus tables."""
    return (Path(__file__).parent / "sql" / f"{report_name}.sql").read_text(
        encoding="utf-8"
    )
