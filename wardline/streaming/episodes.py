"""Streaming jobs in which a new encounter can update previously written rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_distinct, coalesce, col, explode, lit

from wardline import columns as c
from wardline.functions.dates import date_bucket
from wardline.functions.logic import flag, all_not_null
from wardline.operators.changes import compute_changes
from wardline.operators.intervals import merge_intervals
from wardline.plans.cohort import (
    VISIT_COLUMNS,
    select_index_visits,
    is_qualifying_encounter,
    build_readmission_pool,
)
from wardline.plans.readmissions import with_readmissions
from wardline.sources.dataset import Dataset, Source
from wardline.sources.dictionary import ENCOUNTERS, PATIENTS
from wardline.sources.scratch import stage
from wardline.sources.typed import parse_raw_table
from wardline.streaming.arrivals import first_arrivals
from wardline.streaming.job import StreamJob, raw_schema
from wardline.study import ACUTE_CLASSES, OVERDOSE_STUDY, Study


class ReadmissionFlags(StreamJob):
    """Incrementally update each cohort visit's readmission flags. A readmission may arrive before its index visit.

    Dates are grouped into buckets the size of the readmission window. A new visit can only be a readmission of one that
    ended in the same or the previous bucket, so a batch recomputes those buckets rather than full patient histories.
    The pool stores each visit under both its start and stop buckets (the ``block`` column) to allow lookups by either.
    """

    name = "readmission_flags"
    feed_schemas = (raw_schema(ENCOUNTERS),)

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        source: Source,
        study: Study = OVERDOSE_STUDY,
    ) -> None:
        """``source`` provides the patients table. Each batch reads its latest version."""
        super().__init__(spark, output, study)
        dataset = Dataset.open(spark, source)
        self.patients = self.lookup(
            dataset, PATIENTS, lambda ds: ds.patients(c.PATIENT_ID, c.BIRTHDATE)
        )
        self.study = study
        self.pool = self.table(
            "pool",
            f"{c.build_result_schema(*VISIT_COLUMNS, c.AGE)}, block bigint",
            cluster_by=[c.PATIENT_ID, "block"],
        )
        schema = c.build_result_schema(
            *c.VISIT_KEY, c.READMIT_90, c.READMIT_30, c.READMITTED_AT
        )
        self.flags = self.table("flags", schema, c.VISIT_KEY)

    def transform(self, encounters: DataFrame) -> DataFrame:
        visits = parse_raw_table(encounters, ENCOUNTERS, (*VISIT_COLUMNS, c.REASON))
        return first_arrivals(
            visits.where(is_qualifying_encounter(self.study)).drop(c.REASON),
            c.ENCOUNTER_ID,
        )

    def store(self, batch: DataFrame, label: str) -> None:
        start_bucket = self._block(c.START)
        stop_bucket = self._block(c.STOP)
        buckets = explode(
            array_distinct(array(start_bucket, coalesce(stop_bucket, start_bucket)))
        )
        visits = build_readmission_pool(batch, self.patients.around(batch), self.study)
        self.pool.write_changes(visits.withColumn("block", buckets), label)
        new_visits = self.pool.history(label).drop("block")
        prior_visits = self._in_blocks(
            stop_bucket, new_visits, [start_bucket - 1, start_bucket]
        )
        affected_visits = stage(
            select_index_visits(prior_visits.union(new_visits), self.study).distinct()
        )
        candidates = self._in_blocks(
            start_bucket, affected_visits, [stop_bucket, stop_bucket + 1]
        )
        self.flags.write_changes(
            with_readmissions(affected_visits, candidates, self.study), label
        )

    def result(self) -> DataFrame:
        return self.flags.read()

    def _block(self, column_name: str) -> Column:
        return date_bucket(col(column_name), max(self.study.long_days, 1))

    def _in_blocks(
        self, pool_bucket: Column, visits: DataFrame, lookup_buckets: list[Column]
    ) -> DataFrame:
        """Return pool rows matching ``visits`` on patient, where ``pool_bucket`` is one of the ``lookup_buckets``."""
        lookup_keys = (
            visits.select(c.PATIENT_ID, explode(array(*lookup_buckets)).alias("block"))
            .dropna()
            .distinct()
        )
        return (
            self.pool.read(lookup_keys).where(col("block") == pool_bucket).drop("block")
        )


class HospitalStays(StreamJob):
    """Merge acute encounters into stays, so that a transfer within a day is not counted as a readmission.

    Stays and encounters are both merged as intervals, so a batch only needs the existing stays of its patients. A
    late-arriving encounter can bridge two stays, in which case the merged stay replaces both.
    """

    name = "hospital_stays"
    feed_schemas = (raw_schema(ENCOUNTERS),)

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        study: Study = OVERDOSE_STUDY,
        gap_days: int = 1,
    ) -> None:
        super().__init__(spark, output, study, gap_days)
        self.study = study
        self.gap_days = gap_days
        schema = "stay_start timestamp_ntz, stay_stop timestamp_ntz, encounters bigint, overdose_ind int"
        self.stays = self.table(
            "stays",
            f"{c.PATIENT_ID} string, {schema}",
            [c.PATIENT_ID, "stay_start"],
            [c.PATIENT_ID],
        )

    def transform(self, encounters: DataFrame) -> DataFrame:
        is_acute = col(c.ENCOUNTER_CLASS).isin(*ACUTE_CLASSES)
        return (
            parse_raw_table(
                encounters, ENCOUNTERS, (*VISIT_COLUMNS, c.ENCOUNTER_CLASS, c.REASON)
            )
            .where(
                is_acute & all_not_null(c.PATIENT_ID) & (col(c.STOP) >= col(c.START))
            )
            .select(
                *c.VISIT_KEY,
                col(c.START).alias("stay_start"),
                col(c.STOP).alias("stay_stop"),
                lit(1).alias("encounters"),
                flag(col(c.REASON) == self.study.reason).alias("overdose_ind"),
            )
            .transform(first_arrivals, c.ENCOUNTER_ID)
            .drop(c.ENCOUNTER_ID)
        )

    def store(self, batch: DataFrame, label: str) -> None:
        existing_stays = self.stays.read(batch.select(c.PATIENT_ID).distinct())
        aggregations = {"encounters": F.sum, "overdose_ind": F.max}
        intervals = existing_stays.unionByName(batch)
        merged_stays = merge_intervals(
            intervals,
            [c.PATIENT_ID],
            "stay_start",
            "stay_stop",
            self.gap_days,
            aggregations,
        )
        self.stays.write_changes(
            compute_changes(existing_stays, merged_stays, self.stays.keys), label
        )

    def result(self) -> DataFrame:
        return self.stays.read()
