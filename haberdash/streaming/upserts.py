"""Merge-on-read upserts, which keep a stream's tables current by writing only what changed.

Rows are never updated in place. A micro-batch appends new or changed rows under its own
`revision`, and writes tombstones for the keys of outdated rows to the companion table
`<name>_withdrawn`. This requires reading neither table. A consumer that tracks the last revision
it read, such as an outbox mailer, sees each row once. Tombstones are retained indefinitely, and
`withdrawn_in` is the revision that wrote them.
"""

import dataclasses
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from haberdash.functions.values import is_true
from haberdash.operators.joins import semi_join, lookup_join, union_all
from haberdash.sources.shop import Output, Shop
from haberdash.sources.storage import materialize
from haberdash.streaming.memory import net_changes
from haberdash.streaming.scopes import with_bloom_filters

# Compact this many directories into one when each holds the same number of appends.
COMPACT_AFTER = 16


@dataclass(frozen=True)
class Upsert:
    """Rows to insert into a table after deleting those whose `key` is in `withdrawn`.

    If `withdrawn` is None, `rows` replaces the whole table. A key is never null, and may be shared
    by rows that change together. `layout` selects the file format.
    """

    rows: DataFrame
    key: Sequence[str]
    withdrawn: DataFrame | None = None
    layout: Callable[[DataFrame], Output] = with_bloom_filters


def diff_to_upsert(old: DataFrame, new: DataFrame, key: Sequence[str]) -> Upsert:
    """Build the upsert that turns `old` into `new`, skipping keys whose rows are unchanged."""
    weighted_dfs = [old.withColumn("weight", lit(-1)), new.withColumn("weight", lit(1))]
    changed_keys = materialize(net_changes(union_all(weighted_dfs)).select(*key))
    added_df = semi_join(new, changed_keys, key).select(new.columns)
    return Upsert(added_df, key, semi_join(old.select(*key), changed_keys, key))


def read_current_rows(state: Shop, name: str) -> DataFrame:
    """Read the current snapshot of a table maintained by a streaming job."""
    return _apply_tombstones(state.table(name), _read_tombstones(state, name)).drop(
        "revision"
    )


def prepare_append(state: Shop, name: str) -> tuple[Shop, list[DataFrame]]:
    """Increment a table's append count and split off any rows that are due for compaction.

    Compaction is tiered: directories merge like carries in a base-`COMPACT_AFTER` counter. Both the
    directory count and write amplification thus grow only logarithmically with the append count.
    """
    append_count = state.marks.get(f"{name}_appends", 0) + 1
    state = dataclasses.replace(
        state, marks={**state.marks, f"{name}_appends": append_count}
    )
    if append_count % COMPACT_AFTER:
        return state, []
    dir_count = 0
    while append_count:
        append_count, digit = divmod(append_count, COMPACT_AFTER)
        dir_count += digit
    retained, to_compact = state.split(name, dir_count - 1)
    return retained, [to_compact.table(name)]


def publish_upserts(
    state: Shop, upserts: Mapping[str, Upsert], marks: Mapping[str, object]
) -> Shop:
    """Apply upserts to several tables and publish them as one new version of `state`."""
    previous_state, appends = state, {}
    revision = lit(state.version + 1)
    for name, upsert in upserts.items():
        if name not in previous_state and upsert.withdrawn is not None:
            raise LookupError(
                f"{state.root} has lost its table {name}; take a new progress folder"
            )
        change, tombstones = upsert, []
        if name in previous_state:
            if upsert.withdrawn is None:
                change = diff_to_upsert(
                    read_current_rows(previous_state, name), upsert.rows, upsert.key
                )
            tombstones = [change.withdrawn.withColumn("withdrawn_in", revision)]
            state, tombstones_to_compact = prepare_append(state, f"{name}_withdrawn")
            appends[f"{name}_withdrawn"] = with_bloom_filters(
                union_all(tombstones + tombstones_to_compact)
            )

        state, to_compact = prepare_append(state, name)
        live_dfs = (
            _apply_tombstones(rows, tombstones + _read_tombstones(previous_state, name))
            for rows in to_compact
        )
        added_df = change.rows.withColumn("revision", revision)
        appends[name] = upsert.layout(union_all([added_df, *live_dfs]))
        if to_compact and not state.paths(name):
            marks = {**marks, f"{name}_compacted_in": state.version + 1}
    return state.publish(state.root, append=appends, marks=marks)


def _read_tombstones(state: Shop, name: str) -> list[DataFrame]:
    """Read any tombstones newer than the last full compaction, whose rows may still be stored."""
    if f"{name}_withdrawn" not in state:
        return []
    is_recent = col("withdrawn_in") > state.marks.get(f"{name}_compacted_in", 0)
    return [state.table(f"{name}_withdrawn").filter(is_recent)]


def _apply_tombstones(rows: DataFrame, tombstones: Sequence[DataFrame]) -> DataFrame:
    if not tombstones:
        return rows
    key = tombstones[0].drop("withdrawn_in").columns
    latest_df = (
        union_all(tombstones)
        .groupBy(key)
        .agg(F.max("withdrawn_in").alias("withdrawn_in"))
    )
    is_deleted = is_true(col("withdrawn_in") > col("revision"))
    return lookup_join(rows, latest_df, key).filter(~is_deleted).select(rows.columns)
