"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the corpus directory containing the
`documents`, `labels` and `benchmark` tables. Each stage's output is written as Parquet and read
back as the next stage's input, so an executor failure recomputes at most part of one stage. With a
work directory, the same holds for an application failure. Every stage accepts an empty table and
passes through columns it does not use.
"""

import json

from pyspark.sql import DataFrame, SparkSession

from haberdash.llm.corpus import read_table
from haberdash.llm.decontamination import drop_contaminated
from haberdash.llm.mixing import mix_sources, with_use_index
from haberdash.llm.quality import drop_low_quality, train_quality_model
from haberdash.llm.queries import NUM_SHARDS
from haberdash.llm.sharding import shard_documents
from haberdash.llm.simhash import drop_near_duplicates
from haberdash.sources.storage import Folder, materialize, generate_unique_name


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the hard rules or by a classifier trained on the labels.

    Null and empty texts are dropped. Very long texts are evaluated without truncation, and
    duplicate rows get the same result.
    """
    return drop_low_quality(
        docs, train_quality_model(docs, read_table(spark, sf_dir, "labels"))
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each group of exact and near duplicates.

    Texts with no words, including nulls, form one group. Duplicate rows collapse to a single row.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that quote a benchmark item anywhere in their text.

    Null and empty texts never match and are kept. Duplicate rows are kept or dropped together.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones, preserving the total token count.

    A null source is treated as a separate source, and a null or empty text counts as one token.
    """
    return mix_sources(docs)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a shard and slot, spreading out the copies of a repeated document.

    A null or empty text counts as one byte, and a very long text is never split across shards.
    """
    return shard_documents(with_use_index(docs), NUM_SHARDS, apart_by=["use"])


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages and return the training documents with their size, shard and slot."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def run_with_checkpoints(spark: SparkSession, sf_dir: str, work_dir: str) -> DataFrame:
    """Like `run`, but checkpoint each stage's output in `work_dir` and skip completed stages.

    A completed stage has a `<stage>.json` manifest with its table name and row count. Checkpoints
    are tied to one snapshot of one corpus, so use a new directory after the input tables change.
    """
    corpus_uri = Folder(spark, sf_dir).uri
    checkpoint_dir = Folder(spark, work_dir)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if not checkpoint_dir.holds(f"{name}.json"):
            table_name = f"{name}-{generate_unique_name()}"
            stage(spark, docs, sf_dir).write.parquet(
                f"{checkpoint_dir.uri}/{table_name}"
            )
            row_count = spark.read.parquet(f"{checkpoint_dir.uri}/{table_name}").count()
            manifest = {"corpus": corpus_uri, "table": table_name, "rows": row_count}
            checkpoint_dir.create_text(f"{name}.json", json.dumps(manifest))
        manifest = json.loads(checkpoint_dir.read_text(f"{name}.json"))
        if manifest["corpus"] != corpus_uri:
            raise ValueError(
                f"{checkpoint_dir.uri} holds the stages of {manifest['corpus']}"
            )
        docs = spark.read.parquet(f"{checkpoint_dir.uri}/{manifest['table']}")
    return docs
