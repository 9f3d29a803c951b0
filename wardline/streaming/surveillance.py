"""Streaming overdose surveillance: alerts, weekly counts, and post-overdose opioid prescriptions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    datediff,
    explode,
    lit,
    pmod,
    to_date,
    trunc,
)

from wardline import columns as c
from wardline.functions.dates import date_bucket
from wardline.functions.logic import flag, all_not_null
from wardline.operators.intervals import max_over_covering_intervals
from wardline.operators.joins import lookup_join, union_by_name
from wardline.plans.cohort import (
    select_index_visits,
    is_qualifying_encounter,
    build_readmission_pool,
)
from wardline.plans.medications import (
    is_exposure,
    last_active_day,
    medication_day,
    filter_medications_to_visit_range,
)
from wardline.sources.dataset import Dataset, Source
from wardline.sources.dictionary import ENCOUNTERS, MEDICATIONS, PATIENTS
from wardline.sources.scratch import stage
from wardline.sources.typed import parse_raw_table
from wardline.streaming.arrivals import first_arrivals
from wardline.streaming.job import StreamJob, raw_schema
from wardline.study import OVERDOSE_STUDY, Study


class OpioidOverdoseAlerts(StreamJob):
    """Append one alert for each cohort visit with an active opioid, in the batch in which the visit arrives."""

    name = "opioid_overdose_alerts"
    feed_schemas = (raw_schema(ENCOUNTERS),)

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        source: Source,
        study: Study = OVERDOSE_STUDY,
    ) -> None:
        """``source`` provides the patients and medications tables. Each batch reads their latest versions."""
        super().__init__(spark, output, study)
        dataset = Dataset.open(spark, source)
        self.study = study
        self.patients = self.lookup(
            dataset, PATIENTS, lambda ds: ds.patients(c.PATIENT_ID, c.BIRTHDATE)
        )
        self.opioids = self.lookup(dataset, MEDICATIONS, self._opioid_courses)
        self.alerts = self.table(
            "alerts",
            f"{c.build_result_schema(*c.VISIT_KEY, c.START, c.AGE)}, latest_opioid_start date",
        )

    def transform(self, encounters: DataFrame) -> DataFrame:
        visits = parse_raw_table(
            encounters, ENCOUNTERS, (*c.VISIT_KEY, c.START, c.REASON)
        )
        return first_arrivals(
            visits.where(is_qualifying_encounter(self.study)).drop(c.REASON),
            c.ENCOUNTER_ID,
        )

    def store(self, batch: DataFrame, label: str) -> None:
        pool = build_readmission_pool(batch, self.patients.around(batch), self.study)
        visits = stage(select_index_visits(pool, self.study))
        as_of_date = medication_day(self.study)
        opioids = filter_medications_to_visit_range(
            visits, self.opioids.around(visits), as_of_date
        )
        exposed_visits = max_over_covering_intervals(
            visits,
            as_of_date,
            opioids,
            col(c.MED_START),
            last_active_day(),
            [c.PATIENT_ID],
            c.MED_START,
        )
        self.alerts.write_changes(
            exposed_visits.withColumnRenamed(c.MED_START, "latest_opioid_start"), label
        )

    def result(self) -> DataFrame:
        return self.alerts.read()

    def _opioid_courses(self, dataset: Dataset) -> DataFrame:
        prescriptions = dataset.medications(
            c.PATIENT_ID, c.MED_DESCRIPTION, c.MED_START, c.MED_STOP
        )
        opioids_by_start = prescriptions.where(is_exposure(self.study)).groupBy(
            c.PATIENT_ID, c.MED_START
        )
        return opioids_by_start.agg(F.max(last_active_day()).alias(c.MED_STOP))


class WeeklyOverdoseCounts(StreamJob):
    """Count encounters and overdoses per week and state. Late-arriving encounters update their week, however old."""

    name = "weekly_overdose_counts"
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
        self.patients = self.lookup(
            Dataset.open(spark, source),
            PATIENTS,
            lambda ds: ds.patients(c.PATIENT_ID, c.STATE),
        )
        self.study = study
        schema = (
            f"week_start date, {c.STATE} string, encounters bigint, overdoses bigint"
        )
        self.counts = self.table(
            "counts", schema, ["week_start", c.STATE], cluster_by=["week_start"]
        )

    def transform(self, encounters: DataFrame) -> DataFrame:
        valid_encounters = parse_raw_table(
            encounters, ENCOUNTERS, (*c.VISIT_KEY, c.START, c.REASON)
        ).where(all_not_null(c.START))
        return valid_encounters.select(
            *c.VISIT_KEY,
            trunc(to_date(c.START), "week").alias("week_start"),
            flag(col(c.REASON) == self.study.reason).alias("is_overdose"),
        ).transform(first_arrivals, c.ENCOUNTER_ID)

    def store(self, batch: DataFrame, label: str) -> None:
        keys = self.counts.keys
        enriched_batch = lookup_join(
            batch, self.patients.around(batch), [c.PATIENT_ID], "left"
        )
        batch_counts = (
            enriched_batch.fillna("unknown", [c.STATE])
            .groupBy(*keys)
            .agg(
                count("*").alias("encounters"),
                F.sum("is_overdose").alias("overdoses"),
                lit(True).alias("is_new"),
            )
        )
        totals = (
            union_by_name([batch_counts, self.counts.read_around(batch)])
            .groupBy(*keys)
            .agg(
                *(F.sum(name).alias(name) for name in ("encounters", "overdoses")),
                F.max("is_new").alias("revised"),
            )
        )
        self.counts.write_changes(totals.where("revised"), label)

    def result(self) -> DataFrame:
        return self.counts.read().withColumn(
            "overdose_share", col("overdoses") / col("encounters")
        )


class PostOverdoseOpioids(StreamJob):
    """Join the encounter and prescription streams to find opioids that start within ``days`` after an overdose.

    Either side may arrive first. The join is keyed by patient and date bucket, so each overdose is only compared with
    the distinct start dates in two buckets. ``lanes`` is the number of salt values used to spread skewed join keys, at
    the cost of replicating each start date once per salt. It defaults to the number of state partitions.
    """

    name = "post_overdose_opioids"
    feed_schemas = (raw_schema(ENCOUNTERS), raw_schema(MEDICATIONS))

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        study: Study = OVERDOSE_STUDY,
        days: int = 30,
        lanes: int | None = None,
    ) -> None:
        super().__init__(spark, output, study, days, lanes)
        self.study = study
        self.days = days
        self.lanes = lanes
        self.matches = self.table(
            "matches",
            f"{c.build_result_schema(*c.VISIT_KEY)}, {c.MED_START} date, days_after int",
        )

    def transform(self, encounters: DataFrame, medications: DataFrame) -> DataFrame:
        start_bucket = date_bucket(col(c.START), self.days + 1)
        num_salts = self.lanes or self.state_partitions
        overdoses = (
            parse_raw_table(encounters, ENCOUNTERS, (*c.VISIT_KEY, c.START, c.REASON))
            .where(
                (col(c.REASON) == self.study.reason)
                & all_not_null(c.PATIENT_ID, c.START)
            )
            .drop(c.REASON)
            .transform(first_arrivals, c.ENCOUNTER_ID)
            .withColumn("block", explode(array(start_bucket, start_bucket + 1)))
            .withColumn("lane", pmod(F.hash(c.ENCOUNTER_ID), lit(num_salts)))
        )
        opioid_starts = (
            parse_raw_table(
                medications, MEDICATIONS, (c.PATIENT_ID, c.MED_DESCRIPTION, c.MED_START)
            )
            .where(is_exposure(self.study) & all_not_null(c.PATIENT_ID, c.MED_START))
            .drop(c.MED_DESCRIPTION)
            .transform(first_arrivals, c.PATIENT_ID, c.MED_START)
            .withColumn("block", date_bucket(col(c.MED_START), self.days + 1))
            .withColumn("lane", explode(lit(list(range(num_salts)))))
        )
        candidates = overdoses.join(opioid_starts, [c.PATIENT_ID, "block", "lane"])
        matches = candidates.withColumn(
            "days_after", datediff(c.MED_START, to_date(c.START))
        )
        return matches.where(col("days_after").between(0, self.days)).select(
            *self.matches.columns
        )

    def store(self, batch: DataFrame, label: str) -> None:
        self.matches.write_changes(batch, label)

    def result(self) -> DataFrame:
        return self.matches.read()
