"""Streaming ingestion of new encounters and encounter updates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, max_by, struct, when

from wardline import columns as c
from wardline.operators.changes import IS_DELETED, UPDATE_ID
from wardline.sources.dictionary import ENCOUNTERS
from wardline.sources.typed import parse_raw_table, typed_column
from wardline.streaming.arrivals import first_arrivals
from wardline.streaming.job import StreamJob, raw_schema, update_schema

_VALUES = (c.PATIENT_ID, c.START, c.STOP, c.REASON)
_VALUES_SCHEMA = f"{c.PATIENT_ID} string, {c.START} timestamp_ntz, {c.STOP} timestamp_ntz, {c.REASON} string"


class EncounterIntake(StreamJob):
    """Deduplicate encounters by ID and normalize them. Rows missing a patient or start are quarantined in raw form."""

    name = "encounter_intake"
    feed_schemas = (raw_schema(ENCOUNTERS),)

    def __init__(self, spark: SparkSession, output: str) -> None:
        super().__init__(spark, output)
        self.accepted = self.table(
            "accepted", f"{c.ENCOUNTER_ID} string, {_VALUES_SCHEMA}"
        )
        self.quarantine = self.table(
            "quarantine", f"{raw_schema(ENCOUNTERS)}, status string"
        )

    def transform(self, encounters: DataFrame) -> DataFrame:
        status = (
            when(typed_column(ENCOUNTERS, c.PATIENT_ID).isNull(), "no_patient")
            .when(typed_column(ENCOUNTERS, c.START).isNull(), "no_start")
            .otherwise("accepted")
        )
        return first_arrivals(encounters, "id").withColumn("status", status)

    def store(self, batch: DataFrame, label: str) -> None:
        is_accepted = col("status") == "accepted"
        self.accepted.write_changes(
            parse_raw_table(
                batch.where(is_accepted), ENCOUNTERS, self.accepted.columns
            ),
            label,
        )
        self.quarantine.write_changes(batch.where(~is_accepted), label)

    def result(self) -> DataFrame:
        """Return the union of accepted and quarantined encounters, with typed columns and a status."""
        quarantined = parse_raw_table(
            self.quarantine.read(), ENCOUNTERS, self.accepted.columns, keep=["status"]
        )
        return (
            self.accepted.read()
            .withColumn("status", lit("accepted"))
            .unionByName(quarantined)
        )


class EncounterUpserts(StreamJob):
    """Upsert each encounter's latest version by update ID, regardless of arrival order. Deletes leave a tombstone."""

    name = "encounter_upserts"
    feed_schemas = (update_schema(ENCOUNTERS),)
    output_mode = "update"

    def __init__(self, spark: SparkSession, output: str) -> None:
        super().__init__(spark, output)
        schema = f"{c.ENCOUNTER_ID} string, last_update_id bigint, removed boolean, {_VALUES_SCHEMA}, version_count bigint"
        self.latest = self.table("latest", schema, [c.ENCOUNTER_ID])

    def transform(self, updates: DataFrame) -> DataFrame:
        versions = parse_raw_table(
            updates,
            ENCOUNTERS,
            (c.ENCOUNTER_ID, *_VALUES),
            keep=(UPDATE_ID, IS_DELETED),
        )
        version_struct = struct(
            col(UPDATE_ID).alias("last_update_id"),
            col(IS_DELETED).alias("removed"),
            *(when(~col(IS_DELETED), col(name)).alias(name) for name in _VALUES),
        )
        return (
            first_arrivals(versions, UPDATE_ID)
            .groupBy(c.ENCOUNTER_ID)
            .agg(
                max_by(version_struct, UPDATE_ID).alias("latest"),
                count("*").alias("version_count"),
            )
            .select(c.ENCOUNTER_ID, "latest.*", "version_count")
        )

    def store(self, batch: DataFrame, label: str) -> None:
        self.latest.write_changes(batch, label)

    def result(self) -> DataFrame:
        return self.latest.read().withColumnRenamed("removed", IS_DELETED)
