"""Sequential request processing for rules that joins and running aggregates cannot express."""

from collections.abc import Callable, Iterator, Sequence
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from haberdash.sources.storage import materialize

RowIterator = Iterator[dict]

_RESULTS_PER_BATCH = 10_000


def replay(
    df: DataFrame,
    partition_by: Sequence[str],
    process_group: Callable[[RowIterator], RowIterator],
    schema: str,
) -> DataFrame:
    """Stream each group through `process_group` in `seq` order and materialize the output.

    Null `seq` values sort first. Spark does the sorting and spills to disk if needed, so a task
    holds only the state that `process_group` keeps in memory.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        records = chain.from_iterable(batch.to_pylist() for batch in batches)
        groups = groupby(records, itemgetter(*partition_by))
        results = chain.from_iterable(process_group(group) for _, group in groups)
        while chunk := list(islice(results, _RESULTS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    sorted_df = df.repartition(*partition_by).sortWithinPartitions(*partition_by, "seq")
    return materialize(sorted_df.mapInArrow(process_partition, schema))
