"""Single-row create, update and delete requests, evaluated as if processed sequentially.

A row exists from its creation until its first accepted delete, so one aggregate per row determines
every outcome. Kinds ending in `_create` or `_add` insert a row; those ending in `_delete` remove it.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    lit,
    struct,
    when,
)

from haberdash.functions.values import is_empty, is_true
from haberdash.operators.changes import (
    conform_to_schema,
    update_where,
    assign_surrogate_ids,
)
from haberdash.operators.joins import (
    anti_join,
    flag_matching,
    lookup_join,
    union_all,
    with_first_seq,
)
from haberdash.sources.journal import OrderedJournal, find_superseded_rows
from haberdash.sources.shop import Shop
from haberdash.sources.storage import materialize
from haberdash.vocabulary import SERVICE_FEED

APPLIED = "applied"


@dataclass(frozen=True)
class CrudResult:
    """The (seq, kind, id, outcome) of every request, the remaining rows and the updates to apply.

    `rows` holds the existing and created rows that were not deleted, before `changes` are applied.
    Changes that `rows` already reflects are flagged `is_replayed`.
    """

    outcomes: DataFrame
    rows: DataFrame
    changes: DataFrame


@dataclass(frozen=True)
class CrudHistory:
    """State from previous runs: all `ids` ever used, and the seqs of the updates to replay."""

    ids: DataFrame
    replayed: DataFrame | None = None


@dataclass(frozen=True, kw_only=True)
class CrudJournal(OrderedJournal):
    """A journal of (seq, kind, id, outcome) that accepts late-arriving updates of the `merged` kinds.

    Such an update does not affect the outcome of any other request. It is applied and the row's
    newer updates are then replayed, giving the same result as in-order processing. It is rejected
    only if its row was created or deleted after it, or if one of those newer updates is no longer
    in the feed.
    """

    merged: Sequence[str] = ()

    def due(self) -> DataFrame:
        """Return the on-time requests and the applied updates that must be replayed after them."""
        if self._replayed is None:
            return self.timely()
        updates = self.shop.requests(*self.merged, feed=self.feed)
        return self.timely().unionByName(
            updates.join(self._replayed, "seq", "left_semi")
        )

    def past(self, existing_df: DataFrame) -> CrudHistory:
        if self.name not in self.shop:
            return CrudHistory(existing_df.select("id"))
        return CrudHistory(
            existing_df.select("id").union(self._recorded().select("id")),
            self._replayed,
        )

    def _recorded(self) -> DataFrame:
        return self.shop.table(self.name).filter(is_applied()).select("seq", "id")

    def _find_late(self, pending: DataFrame, applied: DataFrame) -> DataFrame:
        is_mergeable = col("kind").isin(list(self.merged))
        recorded = self._recorded()
        non_replayable = recorded.join(applied.filter(is_mergeable), "seq", "left_anti")
        late_updates = find_superseded_rows(
            pending.filter(is_mergeable), non_replayable, "id"
        )
        return late_updates.unionByName(
            find_superseded_rows(pending.filter(~is_mergeable), recorded, "id")
        )

    @cached_property
    def _replayed(self) -> DataFrame | None:
        if self.name not in self.shop or not self.merged:
            return None
        first_seqs = (
            self.timely().groupBy(*self.target).agg(F.min("seq").alias("first_seq"))
        )
        affected = lookup_join(self._recorded(), first_seqs, "id", "inner")
        return materialize(affected.filter(col("seq") > col("first_seq")).select("seq"))


def is_create_request() -> Column:
    return col("kind").rlike("_(create|add)$")


def is_delete_request() -> Column:
    return col("kind").endswith("_delete")


def is_applied() -> Column:
    return col("outcome") == APPLIED


def any_empty(*col_names: str) -> Column:
    return array_contains(array(*map(is_empty, col_names)), True)


def open_crud_journal(
    shop: Shop,
    name: str,
    kinds: Sequence[str],
    id_column: str,
    mergeable_kinds: Sequence[str] = (),
) -> CrudJournal:
    """Open a journal of service requests. All but create requests identify their row by `id_column`."""
    target_id = when(~is_create_request(), col(id_column)).alias("id")
    return CrudJournal(
        shop,
        name,
        SERVICE_FEED,
        kinds=kinds,
        target=[target_id],
        successes=[APPLIED],
        merged=mergeable_kinds,
    )


def evaluate_crud_requests(
    requests: DataFrame,
    existing_df: DataFrame,
    history: CrudHistory,
    owner_col: str | None = None,
) -> CrudResult:
    """Evaluate requests that have seq, kind, the target `id` and the new row's columns.

    A request with a non-null `problem` is rejected. Otherwise it is 'not_found' if its target row
    does not exist at that point or has a different value in `owner_col`. New ids continue from
    those in `history`. A replayed update is applied even if its caller has since lost permission,
    and does not produce a second outcome.
    """
    if history.replayed is None:
        requests = requests.withColumn("is_replayed", lit(False))
    else:
        requests = flag_matching(requests, history.replayed, "seq", "is_replayed")
    requests = materialize(
        update_where(requests, col("is_replayed"), {"problem": None})
    )
    is_valid = col("problem").isNull()
    created = assign_surrogate_ids(
        requests.filter(is_create_request() & is_valid).drop("id"), history.ids, ["seq"]
    )
    all_rows = union_all([existing_df, created.withColumnRenamed("seq", "created_seq")])
    targets = all_rows.select(
        "id", struct("created_seq", *filter(None, [owner_col])).alias("target")
    )

    target_exists = col("target").isNotNull() & ~is_true(
        col("target.created_seq") > col("seq")
    )
    if owner_col:
        target_exists &= is_true(col("target")[owner_col] == col(owner_col))
    joined = lookup_join(
        requests.filter(~is_create_request() | ~is_valid), targets, "id"
    )
    joined = with_first_seq(
        joined, is_delete_request() & is_valid & target_exists, "id", "deleted_seq"
    )
    is_found = target_exists & ~is_true(col("deleted_seq") < col("seq"))
    outcome = coalesce("problem", when(is_found, APPLIED).otherwise("not_found"))
    evaluated_dfs = [
        joined.withColumn("outcome", outcome),
        created.withColumn("outcome", lit(APPLIED)),
    ]
    result = apply_crud_requests(
        union_all(evaluated_dfs).drop("target", "deleted_seq"), existing_df
    )
    if history.replayed is None:
        return result
    return replace(
        result, outcomes=result.outcomes.join(history.replayed, "seq", "left_anti")
    )


def apply_crud_requests(evaluated_df: DataFrame, existing_df: DataFrame) -> CrudResult:
    """Apply the inserts and deletes of requests that already have an `outcome` and `id`."""
    evaluated_df = materialize(evaluated_df)
    applied = evaluated_df.filter(is_applied())
    all_rows = existing_df.unionByName(
        conform_to_schema(applied.filter(is_create_request()), existing_df.schema)
    )
    return CrudResult(
        outcomes=evaluated_df.select("seq", "kind", "id", "outcome"),
        rows=anti_join(all_rows, applied.filter(is_delete_request()), "id"),
        changes=applied.filter(~is_create_request() & ~is_delete_request()),
    )
