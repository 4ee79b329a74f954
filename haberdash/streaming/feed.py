"""Exactly-once processing of a Parquet file stream whose rows may arrive out of order.

Results are defined by `seq`, but a row may arrive arbitrarily later than rows with a higher seq. No
watermark can bound that delay, and a late row can invalidate results that were already written.

A job is therefore a pipeline of steps. Each is a streaming query that keeps what it has seen in
Spark's state store, under its own key: the seq, an event id or an order. It emits a *changelog*,
in which a `weight` of 1 is an insertion and a weight of -1 is a retraction. The cost of a
micro-batch thus depends on the keys it touches, not on how long the stream has run.

Staging changes and publishing tables both record the batch id, which makes them idempotent. When
Spark retries a batch after a crash, any writes that had already completed are skipped.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from haberdash.operators.changes import conform_to_schema
from haberdash.operators.joins import union_all
from haberdash.session import copy_session
from haberdash.sources.schemas import TABLES
from haberdash.sources.shop import Shop
from haberdash.sources.storage import (
    Folder,
    materialize,
    new_scratch_path,
    scratch_scope,
)
from haberdash.streaming.inbox import StagingQueue
from haberdash.streaming.memory import Memory
from haberdash.streaming.scopes import KeyScope
from haberdash.streaming.upserts import Upsert, diff_to_upsert, publish_upserts


@dataclass(frozen=True)
class StreamOptions:
    """Batch size and trigger options. Without `poll_seconds`, the stream stops once caught up."""

    files_per_batch: int | None = None
    poll_seconds: int | None = None


@dataclass(frozen=True)
class MicroBatch:
    """A step's input: source tables, the job's output so far, and its state operator's `rows`."""

    shop: Shop
    state: Shop
    rows: DataFrame
    is_first: bool

    @property
    def added(self) -> DataFrame:
        return self.rows.filter(col("weight") > 0).drop("weight")

    @property
    def withdrawn(self) -> DataFrame:
        return self.rows.filter(col("weight") < 0).drop("weight")

    def scope(self, rows: DataFrame, key: Sequence[str]) -> KeyScope | None:
        """Return the keys to look up in a stored table, or None (full scan) for the first batch."""
        return None if self.is_first else KeyScope.of(rows, key)

    def upsert(
        self, transform: Callable[[DataFrame], DataFrame], key: Sequence[str]
    ) -> Upsert:
        """Build the upsert for a table that a row-wise `transform` derives from this step's rows."""
        if self.is_first:
            return Upsert(transform(self.added), key)
        return diff_to_upsert(transform(self.withdrawn), transform(self.added), key)

    def replace(self, rows: DataFrame, keys: DataFrame) -> Upsert:
        """Build an upsert replacing `keys` with `rows`. The first batch replaces the whole table."""
        return Upsert(rows, keys.columns, None if self.is_first else keys)


@dataclass(frozen=True)
class StepResult:
    """A step's output for a micro-batch: rows for the next step, and tables and marks to publish."""

    onward: DataFrame | None = None
    tables: Mapping[str, Upsert] = field(default_factory=dict)
    marks: Mapping[str, object] = field(default_factory=dict)


@dataclass(frozen=True)
class StreamingStep:
    """One streaming query. No two steps of a job publish the same table."""

    name: str
    memory: Memory
    handle: Callable[[MicroBatch], StepResult]


@dataclass(frozen=True)
class StreamingJob:
    """A pipeline of steps. The first reads the `feed` table; each later one reads its predecessor."""

    name: str
    feed: str
    steps: Sequence[StreamingStep]

    def run(
        self,
        spark: SparkSession,
        data_dir: str,
        output_dir: str | None,
        progress_dir: str | None,
        pace: StreamOptions,
    ) -> Shop:
        """Process the feed in `data_dir` and return the resulting tables in `output_dir`.

        The output directory must not be shared with another job. A rerun resumes from the
        checkpoints in `progress_dir`, which defaults to a subdirectory of the output. With a new
        `progress_dir`, the state is rebuilt and only rows that differ are published.
        """
        state = Shop.open(spark, output_dir or new_scratch_path(spark))
        if state.version and state.marks.get("stream") != self.name:
            owner = state.marks.get("stream", "another job")
            raise ValueError(f"{state.root} is the output of {owner}")
        chain = _QueryChain(self, Shop.open(spark, data_dir), state, progress_dir, pace)
        chain.catch_up()
        if pace.poll_seconds:
            chain.keep_up()
        return chain.state


def _create_stateful_session(spark: SparkSession) -> SparkSession:
    """Default to one shuffle partition per core in local mode, as each one opens a state store."""
    context = spark.sparkContext
    conf_key = "spark.sql.shuffle.partitions"
    if context.master.startswith("local") and spark.conf.get(conf_key, None) is None:
        return copy_session(spark, {conf_key: context.defaultParallelism})
    return spark


class _QueryChain:
    """Manages the streaming queries for one run of a job."""

    def __init__(
        self,
        job: StreamingJob,
        shop: Shop,
        state: Shop,
        progress_dir: str | None,
        pace: StreamOptions,
    ):
        self.job = job
        self.shop = shop
        self.state = state
        self.pace = pace
        progress_dir = progress_dir or f"{state.root}/_progress"
        self._folders = [f"{progress_dir}/{step.name}" for step in job.steps]
        self._inboxes = [
            StagingQueue(shop.spark, f"{folder}/inbox") for folder in self._folders
        ]
        self._publishing = Lock()
        self._session = _create_stateful_session(shop.spark)

    def catch_up(self) -> None:
        """Run the steps sequentially on all available input, which may be empty."""
        self._start(0, availableNow=True).awaitTermination()
        if self._inboxes[1].is_empty():
            empty_df = conform_to_schema(
                self.shop.spark.range(0), TABLES[self.job.feed]
            )
            self._handle(0, self.job.steps[0].memory.advance(empty_df), -1)
        for step_index in range(1, len(self.job.steps)):
            self._start(step_index, availableNow=True).awaitTermination()

    def keep_up(self) -> None:
        """Run all steps concurrently, keeping their state loaded, until one stops or fails."""
        interval = f"{self.pace.poll_seconds} seconds"
        queries = [
            self._start(i, processingTime=interval) for i in range(len(self.job.steps))
        ]
        try:
            while not any(query.awaitTermination(1) for query in queries):
                pass
        finally:
            for query in queries:
                query.stop()

    def _start(self, step_index: int, **trigger: object) -> StreamingQuery:
        state_operator = self.job.steps[step_index].memory
        queue = self._inboxes[step_index]
        input_stream = queue.stream(self._session) if step_index else self._read_feed()
        return (
            state_operator.sized_for(
                queue, Folder(self.shop.spark, self._folders[step_index])
            )
            .advance(input_stream)
            .writeStream.outputMode("update")
            .foreachBatch(partial(self._handle, step_index))
            .option("checkpointLocation", self._folders[step_index])
            .trigger(**trigger)
            .start()
        )

    def _read_feed(self) -> DataFrame:
        reader = self._session.readStream.schema(TABLES[self.job.feed])
        reader = reader.option("recursiveFileLookup", True)
        if self.pace.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.pace.files_per_batch)
        # Use a brace glob so that the path can be either a single file or a directory.
        locations = (path.rsplit("/", 1) for path in self.shop.paths(self.job.feed))
        return union_all(
            reader.parquet(f"{parent}/{{{name}}}") for parent, name in locations
        )

    def _handle(self, step_index: int, batch_df: DataFrame, batch_id: int) -> None:
        spark = self.shop.spark
        step = self.job.steps[step_index]
        commit_id = (
            f"{spark.sparkContext.getLocalProperty('sql.streaming.queryId')}/{batch_id}"
        )
        with scratch_scope():
            # Materialize the batch so the state is updated exactly once, however often it is read.
            materialized_df = materialize(batch_df, for_session=spark)
            rows = step.memory.results(materialized_df, self._inboxes[step_index])
            result = step.handle(MicroBatch(self.shop, self.state, rows, batch_id <= 0))
            if result.onward is not None:
                next_input_df = self.job.steps[step_index + 1].memory.admit(
                    result.onward
                )
                self._inboxes[step_index + 1].deliver(batch_id, next_input_df)
            with self._publishing:
                if (result.tables or result.marks) and self.state.marks.get(
                    step.name
                ) != commit_id:
                    marks = {
                        **result.marks,
                        "stream": self.job.name,
                        step.name: commit_id,
                    }
                    self.state = publish_upserts(self.state, result.tables, marks)
