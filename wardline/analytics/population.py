"""Population-level metrics over all patients and encounters, used as baselines for the cohort."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    make_date,
    month,
    sequence,
    year,
)

from wardline import columns as c
from wardline.functions.dates import add_days
from wardline.functions.logic import all_not_null
from wardline.plans.cohort import VISIT_COLUMNS
from wardline.plans.readmissions import with_first_readmission
from wardline.profiling.statistics import SKETCH_BITS
from wardline.sources.dataset import Dataset, Source
from wardline.sources.outputs import resolve_output_folder, save
from wardline.sources.scratch import stage
from wardline.study import ACUTE_CLASSES, END_OF_DATA, OVERDOSE_STUDY, Study


def all_cause_readmissions(spark: SparkSession, source: Source) -> DataFrame:
    """Count readmissions after all emergency and inpatient visits by diagnosis and year, as an overdose benchmark."""
    encounters = Dataset.open(spark, source).encounters(
        *VISIT_COLUMNS, c.REASON, classes=ACUTE_CLASSES
    )
    is_valid = all_not_null(c.PATIENT_ID) & (col(c.STOP) >= col(c.START))
    acute_visits = stage(encounters.where(is_valid).distinct().drop(c.ENCOUNTER_ID))
    visits = with_first_readmission(acute_visits, acute_visits, 90).withColumnRenamed(
        c.READMITTED_AT, "any_reason_at"
    )
    visits = with_first_readmission(
        visits, acute_visits, 90, keys=(c.PATIENT_ID, c.REASON), probes=acute_visits
    )
    return visits.groupBy(c.REASON, year(c.START).alias("visit_year")).agg(
        count("*").alias("visits"),
        count_if(col("any_reason_at") <= add_days(col(c.STOP), 30)).alias("readmit_30"),
        count("any_reason_at").alias("readmit_90"),
        count(c.READMITTED_AT).alias("same_reason_90"),
    )


def overdose_incidence(
    spark: SparkSession,
    source: Source,
    study: Study = OVERDOSE_STUDY,
    first_year: int = 2000,
    last_year: int = END_OF_DATA.year,
) -> DataFrame:
    """Compute overdose patients per 100,000 by year and state, among those alive and in the age range on 1 July."""
    dataset = Dataset.open(spark, source)
    birth_date = col(c.BIRTHDATE)
    death_date = col(c.DEATHDATE)
    first_july_alive = year(birth_date) + (
        birth_date > make_date(year(birth_date), lit(7), lit(1))
    ).cast("int")
    last_july_alive = year(death_date) - (month(death_date) < 7).cast("int")
    eligible_patients = (
        dataset.patients(c.PATIENT_ID, c.BIRTHDATE, c.DEATHDATE, c.STATE)
        .where(birth_date.isNotNull())
        .select(
            c.PATIENT_ID,
            coalesce(c.STATE, lit("unknown")).alias(c.STATE),
            greatest(first_july_alive + study.min_age, lit(first_year)).alias("since"),
            least(
                first_july_alive + study.max_age, last_july_alive, lit(last_year)
            ).alias("until"),
        )
        .where(col("since") <= col("until"))
    )
    # Pre-aggregate patients with the same eligibility range before exploding it into one row per year.
    population = (
        eligible_patients.groupBy(c.STATE, "since", "until")
        .count()
        .withColumn("visit_year", explode(sequence("since", "until")))
        .groupBy("visit_year", c.STATE)
        .agg(F.sum("count").alias("population"))
    )
    overdoses = (
        dataset.encounters(*c.VISIT_KEY, c.START, reasons=[study.reason])
        .groupBy(c.PATIENT_ID, year(c.START).alias("visit_year"))
        .agg(count_distinct(c.ENCOUNTER_ID).alias("visits"))
        .join(eligible_patients, c.PATIENT_ID)
        .where(col("visit_year").between(col("since"), col("until")))
        .groupBy("visit_year", c.STATE)
        .agg(
            F.sum("visits").alias("overdose_visits"),
            count("*").alias("overdose_patients"),
        )
    )
    counts = population.join(overdoses, ["visit_year", c.STATE], "left").fillna(0)
    return counts.withColumn(
        "patients_per_100k", col("overdose_patients") * 100_000 / col("population")
    )


def approx_distinct_patients(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Save a mergeable HyperLogLog sketch of patient IDs per diagnosis and year, then roll up the saved sketches."""
    encounters = (
        Dataset.open(spark, source).encounters(*c.VISIT_KEY, c.START, c.REASON).dropna()
    )
    sketches = (
        encounters.select(*c.VISIT_KEY, c.REASON, year(c.START).alias("visit_year"))
        .distinct()
        .groupBy(c.REASON, "visit_year")
        .agg(
            count("*").alias("encounters"),
            hll_sketch_agg(c.PATIENT_ID, SKETCH_BITS).alias("patients"),
        )
    )
    return roll_up_patients(
        save(sketches, resolve_output_folder(spark, output), "patient_sketches")
    )


def roll_up_patients(sketches: DataFrame) -> DataFrame:
    """Roll up sketches into encounter counts and approximate distinct patients by diagnosis, year, both and overall."""
    levels = lit(["reason_year", "reason", "year", "total"])
    totals = sketches.cube(c.REASON, "visit_year").agg(
        levels[grouping_id().cast("int")].alias("rollup_level"),
        F.sum("encounters").alias("encounters"),
        hll_sketch_estimate(hll_union_agg("patients")).alias("approx_patients"),
    )
    return totals.select(
        "rollup_level", c.REASON, "visit_year", "encounters", "approx_patients"
    )
