"""Backfill the cohort into a Parquet table partitioned by visit year, where each year can be rebuilt independently."""

import hashlib
from collections.abc import Iterable
from datetime import MAXYEAR, MINYEAR

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit

from wardline import columns as c
from wardline.errors import ReleaseError
from wardline.plans.cohort import CohortStages, with_features
from wardline.sources import files
from wardline.sources.dataset import Dataset, Source
from wardline.sources.outputs import claim_output_path, resolve_output_folder
from wardline.sources.scratch import stage
from wardline.sources.typed import NORMALIZED_COLUMNS
from wardline.sources.versions import get_source_versions
from wardline.study import OVERDOSE_STUDY, Study
from wardline.validation.structure import find_grain_violations

YEAR_COLUMN = "visit_year"


def cohort_yearly_backfill(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    study: Study = OVERDOSE_STUDY,
    first_year: int = MINYEAR,
    last_year: int = MAXYEAR,
) -> DataFrame:
    """Backfill a range of years (all by default) and return a per-year summary of the table.

    An interrupted run is resumed if its sources and study are unchanged; otherwise the whole range is rebuilt.
    The latest year in the range, which may still be receiving data, is then rebuilt on its own.
    """
    stages = CohortStages(Dataset.open(spark, source), study)
    table = YearlyCohort(spark, resolve_output_folder(spark, output))
    known_years = sorted(table.years() | _collect_visit_years(stages.visits))
    years = [year for year in known_years if first_year <= year <= last_year]
    medications = stage(stages.nearby_medications)
    table.publish(stages, years, medications=medications)
    table.publish(stages, years[-1:], medications=medications)
    return (
        table.read()
        .groupBy(YEAR_COLUMN)
        .agg(
            count("*").alias("visits"),
            count_distinct(c.PATIENT_ID).alias("patients"),
            F.sum(c.DEATH_FLAG).alias("deaths"),
            F.sum(c.MED_COUNT).alias("total_meds"),
            F.sum(c.OPIOID_FLAG).alias("opioid_visits"),
            F.sum(c.READMIT_90).alias("readmit_90"),
            F.sum(c.READMIT_30).alias("readmit_30"),
        )
    )


class YearlyCohort:
    """The ``cohort_by_year`` table under ``folder``, with checkpoints recording the years each run has completed."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.path = claim_output_path(spark, folder, "cohort_by_year")
        files.make_folder(spark, self.path)

    def read(self) -> DataFrame:
        """Read all published partitions."""
        return self.spark.read.schema(f"{c.RESULT_SCHEMA}, {YEAR_COLUMN} int").parquet(
            self.path
        )

    def years(self) -> set[int]:
        """Return the years that have a partition."""
        names = files.list_names(self.spark, self.path)
        return {
            int(name.removeprefix(f"{YEAR_COLUMN}="))
            for name in names
            if name.startswith(f"{YEAR_COLUMN}=")
        }

    def finished_years(self) -> set[int]:
        """Return the years published by the latest run."""
        folders = (f"{self.path}/_runs/{run}/finished" for run in self._runs()[-1:])
        return {
            int(name)
            for folder in folders
            for name in files.list_names(self.spark, folder)
        }

    def publish(
        self,
        stages: CohortStages,
        years: Iterable[int],
        years_per_pass: int = 16,
        medications: DataFrame | None = None,
    ) -> None:
        """Overwrite only the partitions for ``years``.

        Years completed by an interrupted run with the same study and sources are skipped, so an interruption loses at
        most one pass. All passes reuse ``medications``, the staged ``nearby_medications``.
        """
        run_path = self._begin_or_resume(stages)
        pending_years = sorted(set(years) - self.finished_years())
        medications = (
            stage(stages.nearby_medications) if medications is None else medications
        )
        for offset in range(0, len(pending_years), years_per_pass):
            batch_years = pending_years[offset : offset + years_per_pass]
            visits = stages.visits.where(F.year(c.START).isin(batch_years))
            cohort = with_features(
                visits, stages.pool, medications, stages.study, narrowed=True
            )
            self._replace(batch_years, stage(cohort.select(*c.RESULT_COLUMNS)))
            for year in batch_years:
                files.touch(self.spark, f"{run_path}/finished/{year}")
        files.touch(self.spark, f"{run_path}/complete")

    def _begin_or_resume(self, stages: CohortStages) -> str:
        """Return the run's checkpoint folder. Only the latest run is resumable, as earlier output may have been overwritten."""
        inputs = (stages.study, get_source_versions(stages.dataset, NORMALIZED_COLUMNS))
        fingerprint = hashlib.sha256(repr(inputs).encode()).hexdigest()
        run_count = len(self._runs())
        latest_path, new_path = (
            f"{self.path}/_runs/{number:08d}-{fingerprint}"
            for number in (run_count - 1, run_count)
        )
        if files.exists(self.spark, latest_path) and not files.exists(
            self.spark, f"{latest_path}/complete"
        ):
            return latest_path
        files.make_folder(self.spark, new_path)
        return new_path

    def _runs(self) -> list[str]:
        return [
            name
            for name in files.list_names(self.spark, f"{self.path}/_runs")
            if name[:8].isdigit()
        ]

    def _replace(self, years: list[int], df: DataFrame) -> None:
        if violation := find_grain_violations(df, c.VISIT_KEY).first():
            raise ReleaseError(
                f"Not publishing {years[0]} to {years[-1]}: {violation.violation_type}."
            )
        # Rebalance to avoid small files and to split any year that is too large for one task.
        rebalanced = df.withColumn(YEAR_COLUMN, F.year(c.START)).hint(
            "rebalance", YEAR_COLUMN
        )
        rebalanced.write.option("partitionOverwriteMode", "dynamic").parquet(
            self.path, "overwrite", partitionBy=YEAR_COLUMN
        )
        # Dynamic partition overwrite skips years that no longer have any visits, so clear those explicitly.
        for year in (self.years() & set(years)) - _collect_visit_years(df):
            df.where(lit(False)).write.parquet(
                f"{self.path}/{YEAR_COLUMN}={year}", "overwrite"
            )


def _collect_visit_years(visits: DataFrame) -> set[int]:
    return {row[0] for row in visits.select(F.year(c.START)).distinct().collect()}
