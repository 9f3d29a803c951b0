"""Upsert updates into stored, normalized source tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from wardline import columns as c
from wardline.maintenance.deliveries import Delivery, monthly_deliveries
from wardline.operators.changes import IS_DELETED, UPDATE_ID, get_latest_per_key
from wardline.operators.joins import null_safe_join
from wardline.plans.normalize import normalize_encounters, normalize_medications
from wardline.sources.dataset import Dataset, Source
from wardline.sources.dictionary import ENCOUNTERS, MEDICATIONS
from wardline.sources.outputs import resolve_output_folder
from wardline.sources.scratch import scratch_scope, stage
from wardline.sources.stored import StoredTable
from wardline.sources.updates import UPDATE_FEEDS
from wardline.sources.versions import pin_extract

LAST_UPDATE_ID = "last_update_id"
PREVIOUS_PATIENT_ID = "former_patient_id"
INITIAL_LOAD = "initial"

_TOMBSTONE_COLUMN = "removed"


def merge_encounter_updates(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Store the normalized encounters, merge each month's updates by encounter ID, and return the final table."""
    dataset = Dataset.open(spark, source)
    return _merge_all_deliveries(
        dataset,
        ENCOUNTERS,
        normalize_encounters(spark, dataset),
        resolve_output_folder(spark, output),
    )


def merge_medication_updates(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Store the normalized medications, merge each month's updates, and return the final table.

    The merge key is patient, encounter, code and start date, any of which may be null.
    """
    dataset = Dataset.open(spark, source)
    return _merge_all_deliveries(
        dataset,
        MEDICATIONS,
        normalize_medications(spark, dataset),
        resolve_output_folder(spark, output),
    )


class UpsertTable:
    """A source table stored under ``folder``, where each key reflects the update with the highest ID.

    Each row records the ID of the update that wrote it, and deletes are kept as tombstones. A late-arriving update
    therefore never overwrites a newer one, and deliveries can safely be replayed, split or reordered.
    """

    def __init__(
        self, dataset: Dataset, source: str, initial: DataFrame, folder: str
    ) -> None:
        """Open the table and write the ``initial`` snapshot if missing. Fails if it was built from a different extract."""
        spark = initial.sparkSession
        path = f"{folder}/{source.replace('raw_', 'merged_')}"
        key = UPDATE_FEEDS[source].key
        pin_extract(spark, path, dataset, source)
        metadata_defaults = {
            LAST_UPDATE_ID: lit(None).cast("bigint"),
            PREVIOUS_PATIENT_ID: lit(None).cast("string"),
        }
        snapshot = initial.withColumns(
            {**metadata_defaults, _TOMBSTONE_COLUMN: lit(False)}
        )
        self.source = source
        self.table = StoredTable(spark, path, snapshot.schema, key, cluster_by=key[:1])
        self.table.write_snapshot(snapshot, INITIAL_LOAD)

    def merge(self, delivery: Delivery) -> None:
        """Upsert the delivery's updates that are newer than the stored row with the same key.

        Where rows can move between patients, ``PREVIOUS_PATIENT_ID`` records the patient ID of the replaced row.
        """
        if self.table.has(delivery.label):
            return
        key = self.table.keys
        with scratch_scope():
            incoming = stage(
                get_latest_per_key(delivery.updates[self.source], key, UPDATE_ID)
            )
            existing = self.table.read_keys(incoming)
            if c.PATIENT_ID in key:
                # The patient cannot change, so only previously updated rows matter. Parquet statistics skip the initial extract.
                existing = existing.where(col(LAST_UPDATE_ID).isNotNull())
            existing_versions = existing.groupBy(*key).agg(
                F.max(LAST_UPDATE_ID).alias(LAST_UPDATE_ID),
                F.max(c.PATIENT_ID).alias(PREVIOUS_PATIENT_ID),
            )
            is_newer = coalesce(col(UPDATE_ID) > col(LAST_UPDATE_ID), lit(True))
            newer_updates = (
                null_safe_join(incoming, existing_versions, key, "left")
                .where(is_newer)
                .drop(LAST_UPDATE_ID)
            )
            changes = newer_updates.withColumnsRenamed(
                {UPDATE_ID: LAST_UPDATE_ID, IS_DELETED: _TOMBSTONE_COLUMN}
            )
            self.table.write_changes(changes, delivery.label)

    def read(self, lookup_keys: DataFrame | None = None) -> DataFrame:
        """Return the non-deleted rows with their last update ID, which is null for rows that were never updated.

        ``lookup_keys`` optionally narrows the read, as in ``StoredTable.read``.
        """
        return (
            self.table.read(lookup_keys)
            .where(~col(_TOMBSTONE_COLUMN))
            .drop(_TOMBSTONE_COLUMN, PREVIOUS_PATIENT_ID)
        )


def _merge_all_deliveries(
    dataset: Dataset, source: str, initial: DataFrame, folder: str
) -> DataFrame:
    table = UpsertTable(dataset, source, initial, folder)
    for delivery in monthly_deliveries(dataset, [source]):
        table.merge(delivery)
    return table.read()
