"""Track which API requests a job has processed, so that reruns are idempotent."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from haberdash.operators.changes import conform_to_schema
from haberdash.operators.joins import JoinKey, key_columns, lookup_join
from haberdash.sources.shop import Shop, Tables
from haberdash.sources.storage import materialize
from haberdash.vocabulary import SHOP_FEED

LATE = "late"


def find_superseded_rows(
    pending: DataFrame, applied: DataFrame, key: JoinKey
) -> DataFrame:
    """Return the pending rows for which an applied row has the same key and a higher `seq`."""
    max_applied_seqs = applied.groupBy(key_columns(key)).agg(
        F.max("seq").alias("applied_seq")
    )
    superseded = lookup_join(pending, max_applied_seqs, key, "inner").filter(
        col("seq") < col("applied_seq")
    )
    return superseded.select(pending.columns)


@dataclass(frozen=True)
class Journal:
    """A job's table of request outcomes, published in the same version as the resulting changes."""

    shop: Shop
    name: str
    feed: str = SHOP_FEED

    def pending(self, *kinds: str) -> DataFrame:
        """Return the requests of the given kinds that have no recorded outcome yet."""
        requests = self.shop.requests(*kinds, feed=self.feed)
        if self.name not in self.shop:
            return requests
        return requests.join(
            self.shop.table(self.name).select("seq"), "seq", "left_anti"
        )

    def with_overtaking(
        self, kind: str, key: JoinKey, success_outcome: str
    ) -> DataFrame:
        """Return the pending requests plus any newer, already applied requests for the same key.

        Replaying these together prevents a late-arriving request from overwriting a newer one.
        """
        pending = self.pending(kind)
        if self.name not in self.shop:
            return pending
        succeeded = self.shop.table(self.name).filter(col("outcome") == success_outcome)
        applied = self.shop.requests(kind, feed=self.feed).join(
            succeeded, "seq", "left_semi"
        )
        min_pending_seqs = pending.groupBy(key_columns(key)).agg(
            F.min("seq").alias("first_seq")
        )
        newer_applied = lookup_join(applied, min_pending_seqs, key, "inner").filter(
            col("seq") > col("first_seq")
        )
        return pending.unionByName(newer_applied.drop("first_seq"))

    def with_earlier(self, outcomes: DataFrame) -> DataFrame:
        """Union this run's outcomes with those of all previous runs."""
        if self.name not in self.shop:
            return outcomes
        return outcomes.unionByName(self.shop.table(self.name))

    def entries(self, outcomes: DataFrame, successes: Sequence[str]) -> Tables:
        """Return the rows to append: all outcomes to `<name>`, rejections to `<name>_refused`."""
        rejected = outcomes.filter(~col("outcome").isin(*successes))
        return {
            self.name: outcomes,
            f"{self.name}_refused": rejected.withColumnRenamed("outcome", "reason"),
        }

    def publish(
        self,
        output_dir: str | None,
        outcomes: DataFrame,
        successes: Sequence[str],
        replace: Tables | None = None,
        append: Tables | None = None,
        returning: str | None = None,
    ) -> DataFrame:
        """Publish the changed tables together with the journal's new `entries`.

        Returns the published table named by `returning`, by default the whole journal.
        """
        tables_to_append = {**(append or {}), **self.entries(outcomes, successes)}
        return self.shop.publish(output_dir, replace, tables_to_append).table(
            returning or self.name
        )


@dataclass(frozen=True, kw_only=True)
class OrderedJournal(Journal):
    """A journal for requests that must be applied in order for each `target`.

    A request can arrive after a newer one for the same target was applied and published. Applying
    it then would overwrite the newer one, and replaying both could change ids that consumers have
    already seen, so it is rejected as 'late'.
    """

    kinds: Sequence[str]
    target: Sequence[Column | str]
    successes: Sequence[str]

    def timely(self) -> DataFrame:
        """Return the pending requests, excluding late arrivals."""
        pending = self.pending(*self.kinds)
        return (
            pending
            if self._late is None
            else pending.join(self._late, "seq", "left_anti")
        )

    def entries(self, outcomes: DataFrame, successes: Sequence[str] = ()) -> Tables:
        if self._late is not None:
            late_outcomes = self._late.withColumn("outcome", lit(LATE))
            outcomes = outcomes.unionByName(
                conform_to_schema(late_outcomes, outcomes.schema.toNullable())
            )
        return super().entries(outcomes, successes or self.successes)

    @cached_property
    def _late(self) -> DataFrame | None:
        if self.name not in self.shop:
            return None
        requests = self.shop.requests(*self.kinds, feed=self.feed)
        request_keys = requests.select("seq", "kind", *self.target)
        processed = self.shop.table(self.name)
        succeeded = processed.filter(col("outcome").isin(*self.successes))
        applied = request_keys.join(succeeded, "seq", "left_semi")
        pending = request_keys.join(processed, "seq", "left_anti")
        return materialize(self._find_late(pending, applied))

    def _find_late(self, pending: DataFrame, applied: DataFrame) -> DataFrame:
        return find_superseded_rows(
            pending, applied, pending.drop("seq", "kind").columns
        )
