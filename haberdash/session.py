"""Build Spark sessions with the configuration that the jobs require."""

from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

QUERY_SETTINGS = {
    # Split a skewed join key across tasks even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Keep the last value of a duplicate JSON key instead of failing to parse the object.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Streaming state never expires, so keep it on disk and checkpoint only each batch's changes.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

APPLICATION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Recording the Python call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Iterations and micro-batches repeat their plans. These two settings enable codegen cache hits.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. `master` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("haberdash")
    if master:
        builder = builder.master(master)
    spark = builder.config(
        map={**APPLICATION_SETTINGS, **(settings or {})}
    ).getOrCreate()
    apply_query_settings(spark)
    return spark


def apply_query_settings(spark: SparkSession) -> None:
    """Apply `QUERY_SETTINGS` as defaults, without overriding values already set on the session."""
    for key, value in QUERY_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def copy_session(spark: SparkSession, overrides: Mapping[str, object]) -> SparkSession:
    """Copy the session's config into a new session, where `overrides` affect no other queries."""
    session = spark.newSession()
    for key, value in spark.conf.getAll.items() - session.conf.getAll.items():
        try:
            session.conf.set(key, value)
        except AnalysisException as error:
            # A builder that reuses a session leaves startup-only configs in it, which cannot be set.
            if error.getCondition() != "CANNOT_MODIFY_CONFIG":
                raise
    for key, value in overrides.items():
        session.conf.set(key, value)
    return session
