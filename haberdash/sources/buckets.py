"""Tables partitioned and bucketed by an integer key, for shuffle-free joins and pruned lookups."""

from dataclasses import dataclass
from hashlib import sha256
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from haberdash.functions.values import integer_divide

KEY_RANGE = "key_range"

_CATALOG_LOCK = Lock()


@dataclass(frozen=True)
class BucketSpec:
    """One partition per `span` consecutive values of `key`, each with `count` buckets sorted by it.

    Spark reads bucketing metadata only from its catalog, so each table directory is registered
    there as an external table, under a name derived from its path.
    """

    key: str
    count: int
    span: int

    def range_of(self, key: Column | str) -> Column:
        return integer_divide(key, self.span)

    def write(self, df: DataFrame, path: str) -> None:
        with_key_range = df.withColumn(KEY_RANGE, self.range_of(self.key))
        writer = with_key_range.repartition(self.count, self.key).write.partitionBy(
            KEY_RANGE
        )
        bucketed_writer = writer.bucketBy(self.count, self.key).sortBy(self.key)
        bucketed_writer.saveAsTable(_catalog_table_name(path), "parquet", path=path)

    def read(self, spark: SparkSession, path: str, schema: StructType) -> DataFrame:
        """Read a table saved by `write`, with the `KEY_RANGE` partition column last."""
        table_name = _catalog_table_name(path)
        escaped_path = path.replace("\\", "\\\\").replace("'", "\\'")
        with _CATALOG_LOCK:
            if not spark.catalog.tableExists(table_name):
                spark.sql(f"""
                    CREATE TABLE IF NOT EXISTS {table_name} ({schema.toDDL()}) USING parquet
                    PARTITIONED BY ({KEY_RANGE} BIGINT)
                    CLUSTERED BY ({self.key}) SORTED BY ({self.key}) INTO {self.count} BUCKETS
                    LOCATION '{escaped_path}'
                    """)
                spark.catalog.recoverPartitions(table_name)
        # A union of these tables preserves bucketing only if the key is not qualified by a table
        # name. Attaching metadata wraps it in an alias that the optimizer does not remove.
        return spark.table(table_name).withMetadata(self.key, {"buckets": self.count})


def _catalog_table_name(path: str) -> str:
    return f"haberdash_{sha256(path.encode()).hexdigest()[:32]}"
