"""Profile key uniqueness and code consistency in a delivery."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_distinct,
    lit,
    lower,
    struct,
    to_date,
    when,
)

from wardline import columns as c
from wardline.functions.logic import sum_or_zero
from wardline.operators.joins import union_by_name
from wardline.plans.medications import is_exposure
from wardline.sources.dataset import Dataset, Source
from wardline.sources.dictionary import (
    ALLERGIES,
    ENCOUNTERS,
    MEDICATIONS,
    PATIENTS,
    PROCEDURES,
)
from wardline.sources.typed import parse_raw_table, typed_column
from wardline.study import OVERDOSE_STUDY, Study

# The expected unique key and the date column of each raw source table.
KEY_AND_DATE_COLUMNS = {
    PATIENTS: (("id",), "birthdate"),
    ENCOUNTERS: (("id",), "start_time"),
    MEDICATIONS: (("patient", "encounter", "code", "start_date"), "start_date"),
    ALLERGIES: (("patient", "encounter", "code", "start_date"), "start_date"),
    PROCEDURES: (("patient", "encounter", "code", "procedure_date"), "procedure_date"),
}


def profile_primary_key(spark: SparkSession, source: Source) -> DataFrame:
    """Profile primary key uniqueness and date coverage for patients and encounters."""
    return profile_source_keys(Dataset.open(spark, source), [PATIENTS, ENCOUNTERS])


def profile_candidate_key(spark: SparkSession, source: Source) -> DataFrame:
    """Profile the composite key (patient, encounter, code, date) and date coverage for sources without an ID."""
    dataset = Dataset.open(spark, source)
    return profile_source_keys(
        dataset,
        [name for name in dataset.raw_tables() if name not in (PATIENTS, ENCOUNTERS)],
    )


def profile_key_after_dedup(
    spark: SparkSession, source: Source, table: str = MEDICATIONS
) -> DataFrame:
    """Profile a source's key after dropping exact duplicate rows. Any remaining duplicate keys are conflicts."""
    key, date_column = KEY_AND_DATE_COLUMNS[table]
    deduplicated_df = Dataset.open(spark, source).table(table).distinct()
    return profile_table_key(
        f"{table}_deduped", deduplicated_df, key, typed_column(table, date_column)
    )


def medication_key_clashes(spark: SparkSession, source: Source) -> DataFrame:
    """Classify duplicate medication keys as exact duplicates, duplicates after normalization, or conflicts."""
    raw_df = Dataset.open(spark, source).table(MEDICATIONS)
    versions_df = parse_raw_table(
        raw_df.groupBy(*raw_df.columns).agg(count("*").alias("copies")),
        MEDICATIONS,
        keep=["copies"],
    )
    key_stats_df = versions_df.groupBy(*c.MEDICATION_KEY).agg(
        F.sum("copies").alias("row_count"),
        count("*").alias("raw_versions"),
        count_distinct(struct(c.MED_DESCRIPTION, c.MED_STOP)).alias(
            "normalized_versions"
        ),
    )
    duplicate_type = (
        when(col("raw_versions") == 1, "exact_copies")
        .when(col("normalized_versions") == 1, "merged_by_normalization")
        .otherwise("conflict")
    )
    return key_stats_df.where(col("row_count") > 1).withColumn(
        "clash_type", duplicate_type
    )


def code_description_conflicts(
    spark: SparkSession, source: Source, study: Study = OVERDOSE_STUDY
) -> DataFrame:
    """Find medication codes with multiple descriptions. Matching by code is unreliable if only some are opioids."""
    medications_df = (
        Dataset.open(spark, source).medications(c.MED_CODE, c.MED_DESCRIPTION).dropna()
    )
    description_counts_df = medications_df.groupBy(
        c.MED_CODE, lower(c.MED_DESCRIPTION).alias(c.MED_DESCRIPTION)
    ).count()
    code_stats_df = description_counts_df.groupBy(c.MED_CODE).agg(
        F.sum("count").alias("row_count"),
        count("*").alias("description_count"),
        F.min(struct(-col("count"), c.MED_DESCRIPTION))[c.MED_DESCRIPTION].alias(
            "top_description"
        ),
        sum_or_zero(when(is_exposure(study), col("count"))).alias("opioid_rows"),
    )
    is_mixed_opioid = (col("opioid_rows") > 0) & (col("opioid_rows") < col("row_count"))
    return code_stats_df.where(col("description_count") > 1).withColumn(
        "mixed_opioid", is_mixed_opioid
    )


def profile_source_keys(dataset: Dataset, table_names: Iterable[str]) -> DataFrame:
    """Run ``profile_table_key`` on each of the named source tables and union the results."""
    columns_by_table = {table: KEY_AND_DATE_COLUMNS[table] for table in table_names}
    return union_by_name(
        profile_table_key(
            table, dataset.table(table), key, typed_column(table, date_column)
        )
        for table, (key, date_column) in columns_by_table.items()
    )


def profile_table_key(
    table_name: str, table: DataFrame, key: Sequence[str], date_expr: Column
) -> DataFrame:
    """Return a single row with a table's size, distinct and duplicate key counts, and date range.

    Key columns are concatenated with ``|``, skipping nulls, so keys that differ only in the position of a null collide.
    """
    row_count = count("*")
    distinct_keys = count_distinct("key")
    return table.select(
        concat_ws("|", *key).alias("key"), to_date(date_expr).alias("day")
    ).agg(
        lit(table_name).alias("dataset"),
        row_count.alias("row_count"),
        lit(len(table.columns)).cast("bigint").alias("column_count"),
        distinct_keys.alias("distinct_keys"),
        (row_count - distinct_keys).alias("duplicate_count"),
        F.min("day").alias("min_date"),
        F.max("day").alias("max_date"),
        (row_count - count("day")).alias("null_date_count"),
    )
