"""Stateful operators for streaming steps, backed by Spark's state store. State never expires."""

import json
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from operator import itemgetter
from typing import Protocol

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    from_json,
    inline,
    inline_outer,
    lit,
    pmod,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from haberdash.operators.changes import conform_to_schema
from haberdash.operators.joins import flag_matching, lookup_join, union_all
from haberdash.sources.storage import Folder, materialize
from haberdash.sources.text_files import TIME_FORMAT
from haberdash.streaming.inbox import StagingQueue
from haberdash.streaming.scopes import KeyScope, filter_to_scope

# Maximum number of rows stored under one state store key.
ROWS_PER_KEY = 2_000

# With a backlog of at least `LARGE_BACKLOG` rows, keys are hashed into shared slots that start with
# at most `ROWS_PER_SLOT` rows on average. The remaining capacity is headroom for growth.
LARGE_BACKLOG = 50_000
ROWS_PER_SLOT = 64
FEWEST_SLOTS = 8_192

_SLOTS_FILE = "slots"

_JSON_OPTIONS = {"timestampFormat": TIME_FORMAT, "timeZone": "UTC"}
_KEEP_NULLS_OPTIONS = {"ignoreNullFields": "false"}


class Memory(Protocol):
    """A step's stateful operator, with its batch pre-processing and post-processing."""

    def admit(self, rows: DataFrame) -> DataFrame:
        """Prepare a micro-batch from the previous step for this step's staging queue."""
        return rows

    def sized_for(self, queue: StagingQueue, checkpoint_dir: Folder) -> "Memory":
        """Return this operator with its checkpointed state layout, which the first run may set."""
        return self

    def advance(self, stream: DataFrame) -> DataFrame:
        """Build the stateful streaming query, which runs in update mode."""

    def results(self, batch_df: DataFrame, queue: StagingQueue) -> DataFrame:
        """Convert a micro-batch of the query's output into the step's rows."""
        return batch_df


@dataclass(frozen=True)
class NativeStateOperator(Memory):
    """An operator whose state Spark manages itself, such as an aggregation or `dropDuplicates`."""

    query: Callable[[DataFrame], DataFrame]

    def advance(self, stream: DataFrame) -> DataFrame:
        return self.query(stream)


@dataclass(frozen=True)
class StateMachine(Memory):
    """Processes the rows of each `key` in seq order, consuming and emitting a changelog.

    A row can arrive late or be retracted, so a key's state holds all its rows. When they change,
    `fold` runs over both the old and the new rows, as dictionaries with null fields omitted, and
    the difference is emitted. The output has the same schema as the input. Rows with a null key
    pass through unchanged.

    A key that exceeds `ROWS_PER_KEY` permanently becomes a *hot key*, reported in the `crowded`
    column. Its rows are neither kept in state nor processed by a single task: they are reread from
    the staging queue and passed to `table_form`, which implements `fold` with joins and running
    totals.

    Transferring one state to Python costs far more than folding a few rows, so a stream that starts
    with a large backlog hashes its keys into `slots`, with one state per slot. Only changed keys
    are recomputed. If a slot exceeds `ROWS_PER_KEY`, all of its keys become hot keys.
    """

    key: Callable[[], Column]
    fold: Callable[[list[dict]], Iterable[dict]]
    table_form: Callable[[DataFrame], DataFrame]
    slots: int | None = None

    def admit(self, rows: DataFrame) -> DataFrame:
        """Key the rows. A key that is hot in this batch alone sends only a null marker to state."""
        row = struct(*rows.drop("weight").columns).alias("row")
        keyed_df = rows.select(self.key().cast("string").alias("key"), row, "weight")
        key_counts = keyed_df.dropna(subset="key").groupBy("key").count()
        hot_keys = key_counts.filter(col("count") > ROWS_PER_KEY).select("key")
        flagged_df = flag_matching(keyed_df, hot_keys, "key", "is_held_back")
        return union_all([flagged_df, hot_keys.withColumn("is_held_back", lit(False))])

    def sized_for(self, queue: StagingQueue, checkpoint_dir: Folder) -> "StateMachine":
        """Load the slot count, which is fixed before the first batch as state cannot be rehashed."""
        if not checkpoint_dir.holds(_SLOTS_FILE) and not checkpoint_dir.holds(
            "offsets"
        ):
            backlog = queue.history().filter(_is_stateful_row()).count()
            if backlog >= LARGE_BACKLOG:
                checkpoint_dir.create_text(
                    _SLOTS_FILE, str(max(backlog // ROWS_PER_SLOT, FEWEST_SLOTS))
                )
        if not checkpoint_dir.holds(_SLOTS_FILE):
            return self
        return replace(self, slots=int(checkpoint_dir.read_text(_SLOTS_FILE)))

    def advance(self, stream: DataFrame) -> DataFrame:
        slot = pmod(xxhash64("key"), lit(self.slots)) if self.slots else col("key")
        change = struct(
            "key", to_json("row", _JSON_OPTIONS).alias("row"), "weight", "logged_in"
        )
        reports_df = (
            stream.filter(_is_stateful_row())
            .select(
                slot.alias("key"), to_json(change, _KEEP_NULLS_OPTIONS).alias("change")
            )
            .groupBy("key")
            .applyInPandasWithState(
                _make_state_update_fn(
                    self.fold, ROWS_PER_KEY, is_shared=bool(self.slots)
                ),
                "report string",
                "rows string",
                "update",
                GroupStateTimeout.NoTimeout,
            )
        )
        report_schema = f"""
            changes array<struct<row:{stream.schema["row"].dataType.simpleString()}, weight:int>>,
            crowded struct<key:string, since:bigint, through:bigint>
        """
        parsed_df = reports_df.select(
            inline(array(from_json("report", report_schema, _JSON_OPTIONS)))
        )
        passthrough_df = stream.filter(col("key").isNull()).select("row", "weight")
        return union_all(
            [parsed_df.select("crowded", inline_outer("changes")), passthrough_df]
        )

    def results(self, batch_df: DataFrame, queue: StagingQueue) -> DataFrame:
        changes = batch_df.dropna(subset="weight").select("row.*", "weight")
        hot_keys = batch_df.dropna(subset="crowded").select("crowded.*")
        if hot_keys.isEmpty():
            return changes
        history = lookup_join(
            filter_to_scope(queue.history(), KeyScope.of(hot_keys, ["key"])),
            hot_keys,
            "key",
        )

        def recompute_results(batch_filter: Column, weight: int) -> DataFrame:
            weights = (
                history.filter(batch_filter)
                .groupBy("row")
                .agg(F.sum("weight").alias("net"))
            )
            rows = materialize(weights.filter(col("net") > 0).select("row.*"))
            return conform_to_schema(self.table_form(rows), rows.schema).withColumn(
                "weight", lit(weight)
            )

        before_df = recompute_results(col("logged_in") < col("since"), -1)
        after_df = recompute_results(col("logged_in") <= col("through"), 1)
        return changes.unionByName(
            materialize(net_changes(before_df.unionByName(after_df)))
        )


def net_changes(changes: DataFrame) -> DataFrame:
    """Sum the weights of identical rows and drop those that cancel out."""
    summed_df = changes.groupBy(changes.drop("weight").columns).agg(
        F.sum("weight").alias("weight")
    )
    return summed_df.filter(col("weight") != 0).withColumn(
        "weight", col("weight").cast("int")
    )


def _is_stateful_row() -> Column:
    return col("key").isNotNull() & ~col("is_held_back")


def _make_state_update_fn(
    fold: Callable[[list[dict]], Iterable[dict]], max_rows: int, is_shared: bool
) -> Callable:
    """Build the state update function for `applyInPandasWithState`.

    A key's state maps its JSON-encoded rows to their counts, and a shared slot holds one such
    mapping per key. The state of a hot key or slot is null.
    """
    encode = json.JSONEncoder(sort_keys=True, check_circular=False).encode

    def diff_results(before: Iterable[str], after: Iterable[str]) -> list[str]:
        weights = defaultdict(int)
        for json_rows, weight in ((after, 1), (before, -1)):
            rows = json.loads(f"[{','.join(sorted(json_rows))}]") if json_rows else []
            for result in fold(sorted(rows, key=itemgetter("seq"))):
                weights[encode(result)] += weight
        return [f'{{"row": {row}, "weight": {n}}}' for row, n in weights.items() if n]

    def update_state(
        group_key: tuple, pdf_iter: Iterator[pd.DataFrame], state: GroupState
    ):
        (state_json,) = state.getOption or ("{}",)
        previous = json.loads(state_json or "{}")
        if not is_shared:
            previous = {group_key[0]: previous}
        row_count = sum(map(len, previous.values()))
        is_hot = state_json is None
        changed, batch_ids = {}, defaultdict(set)
        for pdf in pdf_iter:
            for change in json.loads(f"[{','.join(pdf['change'].tolist())}]"):
                key, row = change["key"], change["row"]
                batch_ids[key].add(change["logged_in"])
                is_hot = is_hot or row is None or row_count > max_rows
                if not is_hot:
                    if key not in changed:
                        changed[key] = dict(previous.get(key, ()))
                    row_count += row not in changed[key]
                    changed[key][row] = changed[key].get(row, 0) + change["weight"]
        updated = {
            key: {row: n for row, n in rows.items() if n > 0}
            for key, rows in changed.items()
        }
        new_state = {key: rows for key, rows in (previous | updated).items() if rows}
        if is_hot or sum(map(len, new_state.values())) > max_rows:
            state.update((None,))
            reports = [
                json.dumps(
                    {"crowded": {"key": key, "since": min(ids), "through": max(ids)}}
                )
                for key, ids in batch_ids.items()
            ]
            yield pd.DataFrame({"report": reports})
            return
        state.update((json.dumps(new_state if is_shared else updated[group_key[0]]),))
        if diffs := [
            diff
            for key in updated
            for diff in diff_results(previous.get(key, ()), updated[key])
        ]:
            yield pd.DataFrame({"report": [f'{{"changes": [{", ".join(diffs)}]}}']})

    return update_state
