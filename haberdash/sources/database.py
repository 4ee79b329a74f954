"""Read the shop's live database over JDBC. The JDBC driver jar must be on Spark's classpath."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

JDBC_FETCH_SIZE = 10_000


def read_database_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: Mapping[str, str] | None = None,
    connections: int = 16,
) -> DataFrame:
    """Read a table with `connections` parallel queries, range-partitioned on `id`.

    Pass the result to `operators.changes.conform_to_schema` to apply a declared schema, and the
    four product tables to `catalog.tables.union_product_tables` to combine them into one catalog.
    """
    properties = {"fetchsize": str(JDBC_FETCH_SIZE), **(properties or {})}
    bounds_query = (
        f"(SELECT MIN(id) AS lowest, MAX(id) AS highest FROM {table}) id_range"
    )
    min_id, max_id = spark.read.jdbc(url, bounds_query, properties=properties).first()
    if min_id is None:
        return spark.read.jdbc(url, table, properties=properties)
    return spark.read.jdbc(
        url,
        table,
        column="id",
        lowerBound=min_id,
        upperBound=max_id + 1,
        numPartitions=connections,
        properties=properties,
    )
