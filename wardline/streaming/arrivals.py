"""Deduplication of redelivered rows in a stream."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame


def first_arrivals(rows: DataFrame, *key: str) -> DataFrame:
    """Keep the first row per key over the lifetime of the stream. Only the keys are stored as state.

    Streaming ``dropDuplicates`` has no map-side aggregation, so a producer that keeps resending one record would
    overload a single task. Exact duplicates are therefore dropped within each Arrow batch before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return rows.mapInArrow(
        deduplicate_batches, rows.schema.toNullable()
    ).dropDuplicates(list(key))
