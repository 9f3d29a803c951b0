"""Base class for streaming jobs, with explicit input schemas and exactly-once batch writes.

Hospital records can arrive years late and must not be dropped, so no watermarks are used. Streaming state is kept
small, mostly deduplication keys, and is stored in RocksDB so that it is not limited by executor memory.

Writes are idempotent: each batch is committed to its ``StoredTable`` under a label derived from the batch ID. If the
job stops before the batch is checkpointed, Spark replays it with the same ID and rows, and committed writes are skipped.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from wardline.operators.changes import IS_DELETED, UPDATE_ID
from wardline.session import session_settings
from wardline.sources import files
from wardline.sources.dataset import Dataset
from wardline.sources.dictionary import STANDARD_DICTIONARY
from wardline.sources.outputs import pin_settings
from wardline.sources.scratch import scratch_scope, stage
from wardline.sources.stored import StoredTable
from wardline.sources.updates import RECEIVED_AT
from wardline.streaming.lookups import PatientLookup

STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count adds a lookup to every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def raw_schema(table: str) -> str:
    """Return the DDL schema for a feed of raw rows."""
    return ", ".join(f"{field.name} string" for field in STANDARD_DICTIONARY[table])


def update_schema(table: str) -> str:
    """Return the DDL schema for a raw table's change feed."""
    return f"{UPDATE_ID} bigint, {RECEIVED_AT} timestamp_ntz, {IS_DELETED} boolean, {raw_schema(table)}"


class StreamJob(ABC):
    """A job that streams Parquet files from input directories and maintains stored tables under ``output``."""

    # Directory name for the job's tables and checkpoint, and the schema of each input feed.
    name: str
    feed_schemas: Sequence[str]
    output_mode = "append"
    # Set when the job starts.
    state_partitions: int

    def __init__(self, spark: SparkSession, output: str, *settings: object) -> None:
        """``settings`` determine the job's state and tables, so they must not change across restarts."""
        self.spark = spark
        self.folder = f"{output}/{self.name}"
        pin_settings(spark, self.folder, settings)

    @abstractmethod
    def transform(self, *feeds: DataFrame) -> DataFrame:
        """Apply the job's stateful streaming transformations."""

    @abstractmethod
    def store(self, batch: DataFrame, label: str) -> None:
        """Update the stored tables with one micro-batch of ``transform``'s output."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output as of the last completed batch."""

    def run(
        self,
        *input_paths: str,
        files_per_batch: int | None = None,
        state_partitions: int | None = None,
    ) -> DataFrame:
        """Process all new input since the last run, then stop and return the result."""
        self.start(
            *input_paths,
            files_per_batch=files_per_batch,
            state_partitions=state_partitions,
        ).awaitTermination()
        return self.result()

    def start(
        self,
        *input_paths: str,
        every: str | None = None,
        files_per_batch: int | None = None,
        state_partitions: int | None = None,
    ) -> StreamingQuery:
        """Start or resume the job.

        Args:
            input_paths: One input directory per feed.
            every: Trigger interval, such as ``"1 minute"``. If omitted, the job processes all available input and
                stops.
            files_per_batch: Maximum number of files per feed in each batch.
            state_partitions: Number of state store partitions. Defaults to ``spark.sql.shuffle.partitions``.
                Ignored after the first start.
        """
        # By default, Spark ignores files last modified more than a week before the newest one.
        options = {
            "maxFileAge": "36500d",
            **({"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}),
        }
        feeds = [
            self.spark.readStream.schema(schema).options(**options).parquet(input_path)
            for input_path, schema in zip(input_paths, self.feed_schemas, strict=True)
        ]
        self.state_partitions = self._pin_state_partitions(state_partitions)
        writer = (
            self.transform(*feeds)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._on_batch)
            .option("checkpointLocation", f"{self.folder}/_checkpoint")
            .trigger(**({"processingTime": every} if every else {"availableNow": True}))
        )
        partition_settings = {
            "spark.sql.shuffle.partitions": str(self.state_partitions)
        }
        # A query copies the session config at startup, so the overrides are only needed during `start`.
        with session_settings(self.spark, STATE_STORE_SETTINGS | partition_settings):
            return writer.start()

    def table(
        self,
        name: str,
        schema: str,
        keys: Sequence[str] = (),
        cluster_by: Sequence[str] = (),
    ) -> StoredTable:
        """Return a stored table under the job's output directory."""
        return StoredTable(
            self.spark,
            f"{self.folder}/{name}",
            StructType.fromDDL(schema),
            keys,
            cluster_by,
        )

    def lookup(
        self,
        dataset: Dataset,
        source_table: str,
        projection: Callable[[Dataset], DataFrame],
    ) -> PatientLookup:
        """Return a lookup that caches a projection of ``source_table`` under the job's output directory."""
        return PatientLookup(
            self.spark,
            f"{self.folder}/{source_table.replace('raw_', 'known_')}",
            dataset,
            source_table,
            projection,
        )

    def _pin_state_partitions(self, requested: int | None) -> int:
        if marker_files := files.list_names(
            self.spark, f"{self.folder}/_state_partitions"
        ):
            return int(marker_files[0])
        num_partitions = requested or int(
            self.spark.conf.get("spark.sql.shuffle.partitions")
        )
        files.touch(self.spark, f"{self.folder}/_state_partitions/{num_partitions}")
        return num_partitions

    def _on_batch(self, batch: DataFrame, batch_id: int) -> None:
        # Materialize the batch so its stateful operators run exactly once, however often `store` reads it. Read it back
        # in the job's session, because the stream's session disables AQE and therefore skew handling.
        with scratch_scope():
            self.store(stage(batch, self.spark), f"batch-{batch_id}")
