"""First-come, first-served allocation of limited resources to all-or-nothing requests.

The result is equivalent to processing requests sequentially by `seq`. A running sum alone is not
enough, because a rejected request consumes nothing: with a stock of 3, requests for 2, 5 and 1 are
granted, rejected and granted. Multi-resource requests also create dependencies between resources.

Each parallel pass therefore computes bounds on every resource's balance at every request. The
lower bound assumes that all earlier pending requests are granted, the upper bound that none are.
A request is granted if it fits all lower bounds and rejected if it exceeds any upper bound. Once
the passes stall, the remaining rows are split into independent connected components (the `chain`
column), and each is processed in a single sequential scan.
"""

from collections.abc import Iterator, Mapping, Sequence
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    lit,
    min_by,
    when,
)

from haberdash.functions.values import is_false, is_true
from haberdash.operators.components import connected_components
from haberdash.operators.joins import lookup_join, union_all
from haberdash.operators.replay import RowIterator, replay
from haberdash.operators.running import (
    SortOrder,
    max_before,
    sum_before,
    with_running_aggregates,
)
from haberdash.sources.storage import materialize

# Up to this many remaining rows run in a single task; splitting into components is not worth it.
MAX_TASK_ROWS = 100_000

# A pass that retains more than this fraction of the ledger has stalled on long dependency chains.
_STALL_RATIO = 0.75


def with_running_balances(
    ledger_df: DataFrame,
    resource_cols: Sequence[str],
    order_by: SortOrder,
    deltas: Mapping[str, Column],
) -> DataFrame:
    """Add the resource's running balance before each row, as one column per entry in `deltas`.

    Balances start from the `opening` column. If the ledger has a `floor` column, a non-null value
    raises the balance to at least that value after the row's own delta is applied.
    """
    running_sums = {name: sum_before(delta) for name, delta in deltas.items()}
    cumulative_df = with_running_aggregates(
        ledger_df, order_by, resource_cols, **running_sums
    )
    if "floor" not in ledger_df.columns:
        return cumulative_df.withColumns(
            {name: col("opening") + col(name) for name in deltas}
        )

    # Clamping to a floor is equivalent to starting from a higher opening balance.
    implied_openings = {
        f"{name}_lift": max_before(col("floor") - col(name) - delta)
        for name, delta in deltas.items()
    }
    balances = {
        name: greatest("opening", f"{name}_lift") + col(name) for name in deltas
    }
    return (
        with_running_aggregates(
            cumulative_df, order_by, resource_cols, **implied_openings
        )
        .withColumns(balances)
        .drop(*implied_openings)
    )


def allocate_in_order(
    ledger_df: DataFrame,
    resource_cols: Sequence[str],
    max_task_rows: int = MAX_TASK_ROWS,
) -> DataFrame:
    """Return the `seq` of each request that leaves all of its resource balances non-negative.

    `ledger_df` has one row per seq and resource, with the resource's `opening` balance, the
    `change` to it and an optional `floor` (see `with_running_balances`). Rows flagged `undecided`
    are requests; the rest are unconditional adjustments, such as restocks. An undecided row whose
    optional `request` column references an earlier seq is a conditional adjustment, applied only
    if that request is granted, such as restocking a cancelled order.
    """
    if "request" not in ledger_df.columns:
        ledger_df = ledger_df.withColumn("request", col("seq"))
    decisions_df, ledger_df = _resolve_by_bounds(ledger_df, resource_cols)
    return _select_granted(
        [decisions_df, *_resolve_pending(ledger_df, resource_cols, max_task_rows)]
    )


def assign_first_owners(
    claims_df: DataFrame,
    resource_cols: Sequence[str],
    max_task_rows: int = MAX_TASK_ROWS,
) -> DataFrame:
    """Assign each resource to at most one request, returned as `owner_seq`.

    `claims_df` lists the resources that each `seq` requires. A request that is the earliest for
    all of its resources is granted and conflicting requests are rejected, which resolves most
    requests with two aggregations.
    """
    claims_df = claims_df.select("seq", *resource_cols)
    first_claims_df = claims_df.groupBy(*resource_cols).agg(
        F.min("seq").alias("first_seq")
    )
    request_window = Window.partitionBy("seq")
    is_first_for_all = bool_and(col("seq") == col("first_seq")).over(request_window)
    flagged_df = materialize(
        lookup_join(claims_df, first_claims_df, resource_cols)
        .withColumn("leads", is_first_for_all)
        .distinct()
    )
    granted_df = flagged_df.filter("leads").select(claims_df.columns)
    pending_df = materialize(
        lookup_join(
            flagged_df,
            granted_df.select(*resource_cols, col("seq").alias("owner_seq")),
            resource_cols,
        )
        .withColumn("settled", count("owner_seq").over(request_window) > 0)
        .filter(~col("settled"))
        .select(claims_df.columns)
    )
    unit_capacity_cols = {"opening": lit(1), "change": lit(-1), "undecided": lit(True)}
    ledger_df = pending_df.withColumns({**unit_capacity_cols, "request": col("seq")})
    if decision_dfs := list(_resolve_pending(ledger_df, resource_cols, max_task_rows)):
        granted_df = granted_df.unionByName(
            pending_df.join(_select_granted(decision_dfs), "seq", "left_semi")
        )
    return granted_df.select(*resource_cols, col("seq").alias("owner_seq"))


def _select_granted(decision_dfs: Sequence[DataFrame]) -> DataFrame:
    return union_all(decision_dfs).filter("granted").select(col("request").alias("seq"))


def _resolve_pending(
    ledger_df: DataFrame, resource_cols: Sequence[str], max_task_rows: int
) -> Iterator[DataFrame]:
    """Yield (request, granted) DataFrames covering all requests pending after the first pass."""
    row_count, is_stalled = ledger_df.count(), False
    while row_count > max_task_rows and not is_stalled:
        decisions_df, ledger_df = _resolve_by_bounds(ledger_df, resource_cols)
        yield decisions_df
        previous_count = row_count
        row_count = ledger_df.count()
        is_stalled = row_count > previous_count * _STALL_RATIO
    if row_count > max_task_rows:
        yield _resolve_sequentially(
            _with_component_ids(ledger_df, resource_cols), resource_cols
        )
    elif row_count:
        yield _resolve_sequentially(
            ledger_df.withColumn("chain", lit(0)), resource_cols
        )


def _resolve_by_bounds(
    ledger_df: DataFrame, resource_cols: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Run one parallel pass and return its (request, granted) decisions and the remaining ledger."""
    delta = col("change")
    is_pending = col("undecided")
    bound_deltas = {
        "low": when(is_pending & (delta > 0), 0).otherwise(delta),
        "high": when(is_pending & (delta < 0), 0).otherwise(delta),
    }
    balances_df = with_running_balances(ledger_df, resource_cols, ["seq"], bound_deltas)
    fits_lower = bool_and(col("low") + delta >= 0)
    exceeds_upper = bool_or(col("high") + delta < 0)
    decisions_df = materialize(
        balances_df.filter(is_pending & (col("request") == col("seq")))
        .groupBy("request")
        .agg(when(fits_lower, True).when(exceeds_upper, False).alias("granted"))
        .dropna()
    )

    # Prune the ledger: rows before a resource's first request are rolled into its opening balance,
    # and rows after its last pending request cannot affect any decision.
    with_decisions_df = balances_df.join(decisions_df, "request", "left")
    pending_ranges_df = (
        with_decisions_df.filter(is_pending)
        .groupBy(*resource_cols)
        .agg(
            F.min("seq").alias("from_seq"),
            min_by("high", "seq").alias("from_level"),
            F.max(when(col("granted").isNull(), col("seq"))).alias("to_seq"),
        )
        .dropna(subset="to_seq")
    )
    remaining_df = (
        lookup_join(
            _apply_decisions(with_decisions_df),
            pending_ranges_df,
            resource_cols,
            "inner",
        )
        .filter(col("seq").between(col("from_seq"), col("to_seq")))
        .withColumn("opening", col("from_level"))
    )
    return decisions_df, materialize(remaining_df.select(ledger_df.columns))


def _apply_decisions(with_decisions_df: DataFrame) -> DataFrame:
    """Drop rejected requests and convert granted ones to unconditional adjustments."""
    is_pending = col("undecided") & ~is_true("granted")
    return with_decisions_df.filter(~is_false("granted")).withColumn(
        "undecided", is_pending
    )


def _with_component_ids(
    ledger_df: DataFrame, resource_cols: Sequence[str]
) -> DataFrame:
    """Add a connected component ID, `chain`, so that no request or resource spans two components."""
    first_requests_df = ledger_df.groupBy(*resource_cols).agg(
        F.min("request").alias("rival")
    )
    components_df = connected_components(
        lookup_join(ledger_df, first_requests_df, resource_cols).select(
            "request", "rival"
        )
    )
    joined_df = ledger_df.join(
        components_df.withColumnRenamed("node", "request"), "request", "left"
    )
    return joined_df.withColumn("chain", coalesce("root", "request")).drop("root")


def _resolve_sequentially(
    ledger_df: DataFrame, resource_cols: Sequence[str]
) -> DataFrame:
    """Resolve each `chain`'s requests in order, keeping only balances and rejections in memory."""

    def resolve_requests(rows: RowIterator) -> RowIterator:
        get_resource_key = itemgetter(*resource_cols)
        balances, rejected = {}, set()
        for (seq, request), seq_rows in groupby(rows, itemgetter("seq", "request")):
            new_balances, is_request = {}, False
            for row in seq_rows:
                balance = (
                    balances.get(get_resource_key(row), row["opening"]) + row["change"]
                )
                floor = row.get("floor")
                new_balances[get_resource_key(row)] = (
                    balance if floor is None else max(balance, floor)
                )
                is_request = row["undecided"] and seq == request
            if is_request:
                if min(new_balances.values()) < 0:
                    rejected.add(request)
                yield {"request": request, "granted": request not in rejected}
            if request not in rejected:
                balances.update(new_balances)

    return replay(
        ledger_df, ["chain"], resolve_requests, "request bigint, granted boolean"
    )
