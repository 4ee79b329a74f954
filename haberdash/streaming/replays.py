"""Deduplication of webhook deliveries by event id, using a native streaming aggregation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    collect_list,
    count,
    inline,
    lit,
    size,
    struct,
    when,
)

from haberdash.operators.joins import lookup_join, union_all
from haberdash.payments.events import route_deliveries
from haberdash.streaming.inbox import StagingQueue
from haberdash.streaming.memory import Memory


class EventDeduplicator(Memory):
    """Tracks the lowest seq per event id, without a watermark, and assigns each delivery a `route`.

    New deliveries are emitted with weight 1. If one has a lower seq than the event's earliest known
    delivery, the superseded delivery is re-emitted as a replay, with weight -1 and without its body.

    Within a batch, only the lowest-seq delivery of each event id is a candidate. An event therefore
    adds at most one row per batch to its state, however often it is redelivered.
    """

    def admit(self, rows: DataFrame) -> DataFrame:
        return route_deliveries(rows)

    def advance(self, stream: DataFrame) -> DataFrame:
        candidate = struct("seq", *stream.drop("seq", "body", "route").columns)
        candidates_by_event = (
            stream.filter(~col("route").isin("invalid", "replay"))
            .groupBy("event_id")
            .agg(
                F.min("seq").alias("first_seq"),
                collect_list(candidate).alias("candidates"),
            )
        )
        return union_all([stream, candidates_by_event.filter(size("candidates") > 1)])

    def results(self, batch_df: DataFrame, queue: StagingQueue) -> DataFrame:
        new_df = batch_df.filter(col("first_seq").isNull()).drop(
            "first_seq", "candidates"
        )
        new_df = new_df.withColumn("weight", lit(1))
        min_batch_id, duplicate_count = batch_df.agg(
            F.min("logged_in"), count("first_seq")
        ).first()
        if not duplicate_count:
            return new_df.drop("logged_in")

        duplicates_df = batch_df.dropna(subset="first_seq")
        prior_candidates = F.filter(
            "candidates", lambda candidate: candidate.logged_in < min_batch_id
        )
        prior_first_df = duplicates_df.select(
            "first_seq", inline(array(array_min(prior_candidates)))
        )
        is_replay = col("first_seq") < col("seq")
        incoming_df = lookup_join(
            new_df, duplicates_df.select("event_id", "first_seq"), "event_id"
        )
        changes = union_all(
            [
                incoming_df,
                prior_first_df.filter(is_replay).withColumn("weight", lit(-1)),
            ]
        )
        route = when(is_replay, "replay").otherwise(col("route"))
        return changes.withColumn("route", route).select(
            new_df.drop("logged_in").columns
        )
