"""Multi-hop shuffle that routes blocks of bigrams to the cells of a large grid.

Partitioning a block across a hundred thousand cells at once produces tiny fragments, each with its
own vocabularies. Instead, a block is partitioned into at most `MOST_CUTS` squared *regions*:
squares of cells identified by their first cell. A relay merges one region's fragments into full
blocks and repartitions them for the next hop. The cost of a hop is therefore independent of the
grid size, and two hops are enough for a hundred terabytes.

A block's first fragment carries its routing table (`ticket`), which maps the block's results back
to their source.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import count
from statistics import fmean
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import floor, pmod, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from haberdash.llm.bigrams import Bigrams, partition_into_regions, pack, unpack

# Maximum fan-out per hop along each grid axis (contexts and words).
MOST_CUTS = 56
# A relay flushes a block once it contains this many bigrams.
RELAYED_PAIRS = 1_000_000

_FRAGMENT_ARROW_SCHEMA = pa.schema(
    {
        "block": pa.int64(),
        "cell": pa.int64(),
        "traffic": pa.float64(),
        "ticket": pa.binary(),
        "arrays": pa.list_(pa.binary()),
    }
)
FRAGMENT_SCHEMA = from_arrow_schema(_FRAGMENT_ARROW_SCHEMA)


class BlockFragment(NamedTuple):
    """A block's bigrams in one region. `traffic` is the region's estimated load, in blocks."""

    block: int
    cell: int
    traffic: float
    ticket: bytes | None
    pairs: Bigrams


MergeFn = Callable[[list[BlockFragment]], tuple[Bigrams, pa.Table | None]]


def compute_hop_widths(side: int) -> list[int]:
    """Return the width, in stripes, of each hop's target regions. The last width is always 1."""
    n_hops = next(n for n in count(1) if MOST_CUTS**n >= side)
    fan_out = next(n for n in count(1) if n**n_hops >= side)
    return [fan_out**remaining_hops for remaining_hops in reversed(range(n_hops))]


def generate_block_ids() -> Iterator[int]:
    """Generate block ids for this task that are unique across all tasks in the stage."""
    return count(TaskContext.get().partitionId() << 32)


def to_fragment_batch(
    block: int,
    parts: Iterable[tuple[int, Bigrams]],
    traffic: float,
    ticket: pa.Table | None = None,
) -> pa.RecordBatch:
    """Convert a block's parts to `FRAGMENT_SCHEMA` rows, apportioning `traffic` by part size."""
    packed_parts = [
        (cell, len(bigrams.value), pack(*bigrams)) for cell, bigrams in parts
    ]
    total_size = sum(size for _, size, _ in packed_parts)
    rows = [
        {
            "block": block,
            "cell": cell,
            "traffic": traffic * size / total_size,
            "arrays": arrays,
        }
        for cell, size, arrays in packed_parts
    ]
    if rows and ticket is not None:
        rows[0]["ticket"] = _serialize(ticket)
    return pa.RecordBatch.from_pylist(rows, _FRAGMENT_ARROW_SCHEMA)


def read_routing_table(results: pa.Table) -> pa.Table:
    """Deserialize the routing table returned with a block's results."""
    return pa.ipc.open_stream(results["ticket"].drop_null()[0].as_buffer()).read_all()


def relay(
    fragments_df: DataFrame, side: int, region_width: int, merge_fn: MergeFn
) -> DataFrame:
    """Run one hop: merge each region's fragments into blocks and split them by `region_width`.

    Each region is salted in proportion to its traffic, so a hot region does not overload one task.
    """
    max_bigrams = RELAYED_PAIRS

    def relay_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_id, fragments in zip(
            generate_block_ids(), _group_fragments(batches, max_bigrams)
        ):
            bigrams, routing_table = merge_fn(fragments)
            traffic = fmean(fragment.traffic for fragment in fragments)
            yield to_fragment_batch(
                block_id,
                partition_into_regions(bigrams, side, region_width),
                traffic,
                routing_table,
            )

    salt = pmod(xxhash64("block"), floor("traffic") + 1)
    # Sort so that a task retried after executor loss builds identical blocks.
    sorted_df = fragments_df.repartition("cell", salt).sortWithinPartitions(
        "cell", "block"
    )
    return sorted_df.mapInArrow(relay_partition, FRAGMENT_SCHEMA)


def _group_fragments(
    batches: Iterator[pa.RecordBatch], max_bigrams: int
) -> Iterator[list[BlockFragment]]:
    buffer, n_bigrams = [], 0
    for row in (row for batch in batches for row in batch.to_pylist()):
        fragment = BlockFragment(pairs=Bigrams(*unpack(row.pop("arrays"))), **row)
        if buffer and (fragment.cell != buffer[0].cell or n_bigrams >= max_bigrams):
            yield buffer
            buffer, n_bigrams = [], 0
        buffer.append(fragment)
        n_bigrams += len(fragment.pairs.value)
    if buffer:
        yield buffer


def _serialize(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()
