"""Helpers to write, read and compare shop tables as plain Python rows."""

from collections import Counter
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from haberdash.sources.schemas import TABLES


def table(columns: str, *rows: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


@cache
def arrow_schema(table: str) -> pa.Schema:
    ntz_ddl = TABLES[table].replace("timestamp", "timestamp_ntz")
    return to_arrow_schema(StructType.fromDDL(ntz_ddl))


def write_table(path: Path, table: str, rows: Iterable[dict]) -> None:
    """Write rows to a single Parquet file, filling missing columns and fields with null."""
    pq.write_table(pa.Table.from_pylist(list(rows), arrow_schema(table)), path)


def write_shop(data_dir: Path, tables: Mapping[str, Iterable[dict] | None]) -> str:
    """Write all shop tables. Omitted tables have no rows; None creates only an empty directory."""
    for table in TABLES:
        (data_dir / f"{table}.parquet").mkdir()
        if (rows := tables.get(table, [])) is not None:
            write_table(data_dir / f"{table}.parquet" / "rows.parquet", table, rows)
    return str(data_dir)


def read_shop(data_dir: str) -> dict[str, list[dict]]:
    return {
        table: pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
        for table in TABLES
    }


def run_sql(data_dir: str, query: str) -> list[dict]:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        cursor = connection.execute(query)
        column_names = [column[0] for column in cursor.description]
        return [dict(zip(column_names, row, strict=True)) for row in cursor.fetchall()]


def collect_rows(df: DataFrame) -> list[dict]:
    """Collect rows as dicts, converting timestamp columns to naive UTC to match the stored data."""

    def to_naive_utc(value):
        return (
            value.astimezone(UTC).replace(tzinfo=None)
            if isinstance(value, datetime)
            else value
        )

    rows = (row.asDict(recursive=True) for row in df.collect())
    return [{name: to_naive_utc(value) for name, value in row.items()} for row in rows]


def values(rows: DataFrame | list[dict], *columns: str) -> list:
    """Return the given columns as sorted tuples, or as sorted scalars for a single column."""
    rows = collect_rows(rows) if isinstance(rows, DataFrame) else rows
    projected = [tuple(row[name] for name in columns) for row in rows]
    projected.sort(key=lambda row: [(value is not None, value) for value in row])
    return [row[0] for row in projected] if len(columns) == 1 else projected


def assert_same_rows(actual: DataFrame | list[dict], expected: Iterable[dict]) -> None:
    """Assert that both inputs contain the same rows, counting duplicates and ignoring order."""
    rows = collect_rows(actual) if isinstance(actual, DataFrame) else actual
    actual_counts = Counter(map(_to_hashable, rows))
    expected_counts = Counter(map(_to_hashable, expected))
    unexpected = sorted(actual_counts - expected_counts, key=repr)
    missing = sorted(expected_counts - actual_counts, key=repr)
    if unexpected or missing:
        raise AssertionError(
            f"{len(unexpected)} unexpected rows, such as {unexpected[:2]}\n"
            f"{len(missing)} missing rows, such as {missing[:2]}"
        )


def _to_hashable(value):
    if isinstance(value, dict):
        return tuple((name, _to_hashable(value[name])) for name in sorted(value))
    if isinstance(value, list):
        return ("list", *map(_to_hashable, value))
    return value
