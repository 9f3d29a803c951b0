"""Incremental refresh of a stored cohort from the update feeds, and diffs between cohort releases."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_distinct, array_join, col, explode, when
from pyspark.sql.types import StructType

from wardline import columns as c
from wardline.functions.logic import matching_labels
from wardline.maintenance.deliveries import Delivery, monthly_deliveries
from wardline.maintenance.merge import PREVIOUS_PATIENT_ID, INITIAL_LOAD, UpsertTable
from wardline.operators.changes import IS_DELETED, compute_changes, diff_tables
from wardline.operators.joins import union_by_name
from wardline.parallel import map_in_parallel
from wardline.plans.cohort import (
    VISIT_COLUMNS,
    build_cohort,
    select_index_visits,
    is_qualifying_encounter,
    build_readmission_pool,
    with_features,
)
from wardline.plans.medications import PRESCRIPTION_COLUMNS
from wardline.sources.dataset import Dataset, Source
from wardline.sources.dictionary import ENCOUNTERS, MEDICATIONS, PATIENTS
from wardline.sources.outputs import resolve_output_folder, pin_settings
from wardline.sources.scratch import scratch_scope, stage
from wardline.sources.stored import StoredTable
from wardline.sources.updates import UPDATE_FEEDS, with_updates
from wardline.study import OVERDOSE_STUDY, Study


def cohort_incremental_refresh(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    study: Study = OVERDOSE_STUDY,
) -> DataFrame:
    """Create or open the stored cohort, apply any pending monthly deliveries, and return the result."""
    dataset = Dataset.open(spark, source)
    cohort = IncrementalCohort(
        spark, dataset, resolve_output_folder(spark, output), study
    )
    for delivery in monthly_deliveries(dataset, list(UPDATE_FEEDS)):
        cohort.apply(delivery)
    return cohort.table.read()


def cohort_release_diff(
    spark: SparkSession, source: Source, study: Study = OVERDOSE_STUDY
) -> DataFrame:
    """Return the visits that the updates add, remove or change in the published cohort, with the changed columns."""
    dataset = Dataset.open(spark, source)
    return diff_releases(
        build_cohort(dataset, study), build_cohort(with_updates(dataset), study)
    )


def diff_releases(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return one row per visit that differs between two cohort releases."""
    before, after = col("old"), col("new")
    change_type = (
        when(before.isNull(), "added")
        .when(after.isNull(), "removed")
        .otherwise("changed")
    )
    change_flags = {
        name: ~before[name].eqNullSafe(after[name])
        for name in sorted(new_df.columns)
        if name not in c.VISIT_KEY
    }
    return diff_tables(old_df, new_df, c.VISIT_KEY).select(
        *c.VISIT_KEY,
        change_type.alias("change_type"),
        when(
            change_type == "changed", array_join(matching_labels(change_flags), ",")
        ).alias("changed_columns"),
    )


class IncrementalCohort:
    """An incrementally maintained cohort, stored under ``folder`` with its merged source tables.

    A visit's features depend only on that patient's records, so a delivery recomputes only the affected patients and
    reads only their files. Encounter updates are keyed by encounter ID, so a second copy of the qualifying encounters
    is stored for lookup by patient.

    The cohort table is committed last, and that commit marks the delivery as applied. An interrupted delivery is safe
    to retry: sources that have already merged it skip it.
    """

    def __init__(
        self,
        spark: SparkSession,
        dataset: Dataset,
        folder: str,
        study: Study = OVERDOSE_STUDY,
    ) -> None:
        """Open the stored cohort, running the initial load from the dataset's extract if needed."""
        self.spark = spark
        self.study = study
        pin_settings(spark, f"{folder}/live_cohort", study)
        # Encounters outside the study can be skipped: they only enter it through an update, which carries the full row.
        initial_dfs = {
            PATIENTS: dataset.patients(),
            ENCOUNTERS: dataset.encounters(
                *VISIT_COLUMNS, c.REASON, reasons=[study.reason]
            ).distinct(),
            MEDICATIONS: dataset.medications(),
        }

        def open_source_table(name: str) -> UpsertTable:
            return UpsertTable(dataset, name, initial_dfs[name], f"{folder}/sources")

        def open_visit_table(name: str, schema: str) -> StoredTable:
            return StoredTable(
                spark,
                f"{folder}/{name}",
                StructType.fromDDL(schema),
                c.VISIT_KEY,
                [c.PATIENT_ID],
            )

        self.sources = dict(
            zip(initial_dfs, map_in_parallel(spark, open_source_table, initial_dfs))
        )
        self.qualifying = open_visit_table(
            "sources/qualifying_encounters", c.build_result_schema(*VISIT_COLUMNS)
        )
        self.table = open_visit_table("live_cohort", c.RESULT_SCHEMA)
        if not self.table.has(INITIAL_LOAD):
            self.qualifying.write_snapshot(
                self.sources[ENCOUNTERS].read().where(is_qualifying_encounter(study)),
                INITIAL_LOAD,
            )
            with scratch_scope():
                pool = self._pool(self.qualifying.read(), self.sources[PATIENTS].read())
                self.table.write_snapshot(
                    self._build(pool, self.sources[MEDICATIONS].read()), INITIAL_LOAD
                )

    def apply(self, delivery: Delivery) -> None:
        """Merge a delivery into the source tables, then insert, update and delete the affected cohort rows."""
        if self.table.has(delivery.label):
            return
        map_in_parallel(
            self.spark,
            lambda name: self.sources[name].merge(delivery),
            delivery.updates,
        )
        source_changes = {
            name: source.table.history(delivery.label)
            for name, source in self.sources.items()
        }
        affected_patient_id = explode(
            array_distinct(array(c.PATIENT_ID, PREVIOUS_PATIENT_ID))
        ).alias(c.PATIENT_ID)
        affected_visit_keys = (
            source_changes[ENCOUNTERS]
            .select(affected_patient_id, c.ENCOUNTER_ID)
            .dropna()
        )
        with scratch_scope():
            if not self.qualifying.has(delivery.label):
                self.qualifying.write_changes(
                    self._as_they_stand(affected_visit_keys), delivery.label
                )
            change_dfs = (
                source_changes[PATIENTS],
                source_changes[MEDICATIONS],
                self.qualifying.history(delivery.label),
            )
            affected_patients = stage(
                union_by_name(df.select(c.PATIENT_ID) for df in change_dfs)
                .dropna()
                .distinct()
            )
            tables = self.qualifying, self.sources[PATIENTS], self.table
            qualifying_df, patients, stored_df = map_in_parallel(
                self.spark, lambda table: stage(table.read(affected_patients)), tables
            )
            pool = self._pool(qualifying_df, patients)
            cohort_patients = stage(
                select_index_visits(pool, self.study).select(c.PATIENT_ID).distinct()
            )
            rebuilt_df = self._build(
                pool,
                stage(
                    self.sources[MEDICATIONS]
                    .read(cohort_patients)
                    .select(*PRESCRIPTION_COLUMNS)
                ),
            )
            self.table.write_changes(
                compute_changes(stored_df, rebuilt_df, c.VISIT_KEY), delivery.label
            )

    def _as_they_stand(self, visit_keys: DataFrame) -> DataFrame:
        """Return each key's current qualifying encounter, or a tombstone if it no longer qualifies.

        The source may already include a later delivery. Encounters that qualified neither before nor now are omitted,
        so they do not trigger a recompute of their patients.
        """
        current_encounters = (
            self.sources[ENCOUNTERS]
            .read(visit_keys)
            .where(is_qualifying_encounter(self.study))
        )
        existing_keys = self.qualifying.read_keys(visit_keys).select(*c.VISIT_KEY)
        upserts = current_encounters.select(*VISIT_COLUMNS).join(
            visit_keys, c.VISIT_KEY, "left_semi"
        )
        upserts, existing_keys = map_in_parallel(
            self.spark, stage, (upserts, existing_keys)
        )
        deleted_keys = existing_keys.distinct().join(upserts, c.VISIT_KEY, "left_anti")
        return union_by_name([upserts, deleted_keys]).withColumn(
            IS_DELETED, col(c.START).isNull()
        )

    def _pool(self, qualifying_df: DataFrame, patients: DataFrame) -> DataFrame:
        """Build and stage the readmission pool for the given patients."""
        return stage(
            build_readmission_pool(
                qualifying_df,
                patients.select(c.PATIENT_ID, c.BIRTHDATE, c.DEATHDATE),
                self.study,
            )
        )

    def _build(self, pool: DataFrame, medications: DataFrame) -> DataFrame:
        """Build the cohort rows for the patients in the readmission pool."""
        features_df = with_features(
            select_index_visits(pool, self.study),
            pool,
            medications.select(*PRESCRIPTION_COLUMNS),
            self.study,
        )
        return features_df.select(*c.RESULT_COLUMNS)
