"""Broadcast and partitioning decisions based on Spark's size estimates. Reading an estimate does not trigger a job."""

from pyspark.sql import DataFrame

# Below this range a shuffle is not worth its cost. Above it, a table is guaranteed to have multiple row groups.
_REPARTITION_BYTES_RANGE = range(2**20, 2**27)


def is_broadcastable(df: DataFrame) -> bool:
    """Whether the table is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return threshold >= 0 and _estimate_size_bytes(df) <= threshold


def repartition_for_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a medium-sized DataFrame across all cores before expensive per-row work.

    The input may be a single row group, which would otherwise be processed by a single task.
    """
    if _estimate_size_bytes(df) not in _REPARTITION_BYTES_RANGE:
        return df
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism)


def _estimate_size_bytes(df: DataFrame) -> int:
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
