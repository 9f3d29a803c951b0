"""Utilities for running this package's NumPy code in Spark's Python workers."""

import io
import zipfile
from collections import deque
from collections.abc import Callable
from contextlib import closing
from itertools import islice
from pathlib import Path
from threading import Event, Lock, Thread
from typing import Iterator, TypeVar
from weakref import WeakSet

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

import wardline
from wardline.sources.files import get_file_system
from wardline.sources.scratch import create_app_scratch_folder

ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
DEFAULT_BATCH_BYTES = 4 * 2**20
# A worker that is blocked on writing a result for this long prefetches one more input batch.
STALL_SECONDS = 2.0

Batch = TypeVar("Batch")
Result = TypeVar("Result")

_prepared_contexts: WeakSet[SparkContext] = WeakSet()
_prepare_lock = Lock()


def prepare_workers(spark: SparkSession) -> None:
    """Ship the package to the executors and cap the Arrow batch size, unless the session already sets a limit.

    Vectorized text processing needs about 30 times the batch size in memory, which is too much at Spark's default size.
    """
    if spark.conf.get(ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_KEY, str(DEFAULT_BATCH_BYTES))
    with _prepare_lock:
        if spark.sparkContext not in _prepared_contexts:
            spark.sparkContext.addPyFile(_write_package_archive(spark))
            _prepared_contexts.add(spark.sparkContext)


def make_arrow_udf(
    spark: SparkSession, compute: Callable[..., pa.Array], result_type: str
) -> Callable[..., Column]:
    """Create a vectorized UDF that applies ``compute`` to each Arrow batch.

    The UDF is marked non-deterministic only to stop Spark from inlining it into a filter and evaluating it twice.
    """

    def compute_batches(
        batches: Iterator[pa.Array | tuple[pa.Array, ...]],
    ) -> Iterator[pa.Array]:
        return (
            compute(*batch) if isinstance(batch, tuple) else compute(batch)
            for batch in batches
        )

    def evaluate_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return compute_with_prefetch(compute_batches, batches)

    prepare_workers(spark)
    return arrow_udf(evaluate_udf, result_type).asNondeterministic()


def map_batches(
    df: DataFrame,
    compute: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Prepare the workers and apply ``compute`` with ``mapInArrow``."""
    prepare_workers(df.sparkSession)
    return df.mapInArrow(
        lambda batches: compute_with_prefetch(compute, batches), schema
    )


def compute_with_prefetch(
    compute: Callable[[Iterator[Batch]], Iterator[Result]], batches: Iterator[Batch]
) -> Iterator[Result]:
    """Yield the results of ``compute(batches)``, prefetching input while the output is blocked.

    Spark sends input to a worker without waiting for results. If that overflows the socket's receive buffer, some
    Linux kernels also drop the ACKs for the worker's output, and the task hangs until the worker reads more input.
    """
    prefetched, read_lock = deque(), Lock()

    def get_next_batch() -> Batch | None:
        with read_lock:
            return prefetched.popleft() if prefetched else next(batches, None)

    def iter_batches() -> Iterator[Batch]:
        while (batch := get_next_batch()) is not None:
            yield batch

    def prefetch_until(result_consumed: Event) -> None:
        while not result_consumed.wait(STALL_SECONDS):
            with read_lock:
                prefetched.extend(islice(batches, 1))

    for result in compute(iter_batches()):
        result_consumed = Event()
        Thread(target=prefetch_until, args=[result_consumed], daemon=True).start()
        try:
            yield result
        finally:
            result_consumed.set()


def count_slots(
    docs: DataFrame, extract_slots: Callable[[pa.Array], np.ndarray], size: int
) -> np.ndarray:
    """Count occurrences of each of ``size`` hash slots across all texts, pre-aggregating within each partition."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(size, np.int64)
        for batch in batches:
            np.add.at(totals, extract_slots(batch["text"]), 1)
        nonzero_slots = np.flatnonzero(totals)
        yield pa.record_batch({"slot": nonzero_slots, "n": totals[nonzero_slots]})

    partial_counts = map_batches(
        docs.select("text"), count_partition, "slot bigint, n bigint"
    )
    total_counts = partial_counts.groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(size, np.int64)
    counts[total_counts["slot"].to_numpy()] = total_counts["n"].to_numpy()
    return counts


def _write_package_archive(spark: SparkSession) -> str:
    package_dir = Path(wardline.__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    fs, archive_path = get_file_system(
        spark, f"{create_app_scratch_folder(spark)}/wardline-workers.zip"
    )
    with closing(fs.create(archive_path)) as stream:
        stream.write(buffer.getvalue())
    return fs.makeQualified(archive_path).toString()
