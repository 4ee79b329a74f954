"""Synthetic text and DataFrame helpers shared by the corpus operator tests."""

import re
import string
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Intermediate and output column names used by the operators, plus one that needs quoting.
CONFLICTING_COLUMNS = """
    document row key size shard slot range fingerprint component_id tokens weight epoch origin block
    words word position lines n_lines flips kept found quality spans cell score host path rule
    verdict blocked part pair status fork odd.name digest is_copy mask ids n_tokens start bits
    high low depth
""".split()


def generate_text(seed: int, n_words: int = 60, vocab_size: int = 400) -> str:
    """Generate text from synthetic words with Zipf-distributed frequencies."""
    weights = [1 / rank for rank in range(1, vocab_size + 1)]
    return " ".join(
        map(spell, Random(seed).choices(range(vocab_size), weights, k=n_words))
    )


def spell(number: int) -> str:
    syllables = "ba de fi go ku la me ni po ru".split()
    return "".join(syllables[int(digit)] for digit in str(number))


def make_edge_case_documents() -> list[tuple[int | None, str | None]]:
    """Return documents with nulls, empty or long text, unusual characters and duplicate IDs or rows."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\x0b\x0c "),
        (9004, "One"),
        (9005, "ÉCOLE École\u00a0x ΣΟΦΟΣ 😀 \x00 İ\u2028K\x1c"),
        (9006, generate_text(9006, 70_000, 5_000)),
        (9007, generate_text(1)),
        (9007, generate_text(2)),
        (9008, generate_text(3)),
        (9008, generate_text(3)),
        (None, generate_text(4)),
        (None, None),
        (-5, generate_text(5)),
    ]


def make_documents_df(
    spark: SparkSession, rows: list[tuple], extra_schema: str = ""
) -> DataFrame:
    """Build a multi-partition DataFrame of doc_id, text, `extra_schema` and conflicting columns."""
    return with_conflicting_columns(
        make_df(spark, rows, f"doc_id bigint, text string{extra_schema}")
    )


def make_df(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    column_names = [column.split()[0] for column in schema.split(",")]
    table = pa.table(
        {name: [row[i] for row in rows] for i, name in enumerate(column_names)}
    )
    return spark.createDataFrame(table, schema).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def lower(text: str | None) -> str:
    return (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def stored(corpus_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{corpus_dir}/{table}.parquet").to_pylist()


def run_sql(corpus_dir: str, query: str) -> list[dict]:
    with duckdb.connect() as conn:
        for table in ("documents", "benchmark", "labels"):
            conn.execute(f"CREATE VIEW {table} AS FROM '{corpus_dir}/{table}.parquet'")
        cursor = conn.execute(query)
        column_names = [column[0] for column in cursor.description]
        return [dict(zip(column_names, row)) for row in cursor.fetchall()]
