"""A file-based queue that passes changes from one streaming step to the next."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from haberdash.sources.storage import Folder
from haberdash.streaming.scopes import with_bloom_filters


class StagingQueue:
    """Stores each micro-batch atomically in its own subdirectory, with its batch id in `logged_in`.

    Like Spark's own checkpoints, this requires a file system with atomic renames.
    """

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._folder = Folder(spark, location)

    def is_empty(self) -> bool:
        return not self._batches()

    def deliver(self, batch_id: int, df: DataFrame) -> None:
        """Write a batch, unless an earlier attempt has already written it."""
        if not self._folder.holds(str(batch_id)):
            batch_df = df.withColumn("logged_in", lit(batch_id).cast("bigint"))
            output = with_bloom_filters(batch_df)
            writer = output.rows.write.options(**output.options)
            self._folder.create_folder(str(batch_id), writer.parquet)

    def stream(self, session: SparkSession) -> DataFrame:
        """Read the queue as a stream. Needs one batch, even an empty one, to infer the schema."""
        latest_batch_df = self._spark.read.parquet(
            f"{self._folder.uri}/{max(self._batches())}"
        )
        reader = session.readStream.schema(latest_batch_df.schema)
        return reader.parquet(self._folder.uri, recursiveFileLookup=True)

    def history(self) -> DataFrame:
        """Read all rows ever written to the queue as a static DataFrame."""
        return self._spark.read.parquet(self._folder.uri, recursiveFileLookup=True)

    def _batches(self) -> list[int]:
        return [int(name) for name in self._folder.names() if not name.startswith(".")]
