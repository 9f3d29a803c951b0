"""Source data quality checks: study assumptions, data dictionary conformance and referential integrity."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    inline,
    least,
    lit,
    size,
    struct,
    to_date,
    when,
)

from wardline import columns as c
from wardline.functions.logic import any_of, matching_labels, sum_or_zero
from wardline.functions.parsing import PARSERS, clean_text
from wardline.operators.joins import lookup_join, union_by_name
from wardline.operators.sizing import repartition_for_parallelism
from wardline.parallel import map_in_parallel
from wardline.plans.cohort import VISIT_COLUMNS
from wardline.sources.dataset import Dataset, Source
from wardline.sources.dictionary import (
    ALLERGIES,
    ENCOUNTERS,
    MEDICATIONS,
    PROCEDURES,
    Field,
)
from wardline.sources.inline import inline_table
from wardline.sources.outputs import resolve_output_folder, save
from wardline.sources.typed import require_columns, parse_raw_table
from wardline.validation.verdicts import find_rule_violations, status_column

_MISSING = "missing_columns"
_MALFORMED = "malformed_columns"


def check_source_constraints(
    spark: SparkSession,
    source: Source,
    earliest: date = date(1901, 1, 1),
    before: date = date(2027, 1, 1),
) -> DataFrame:
    """Return encounters with duplicate IDs or with null or implausible timestamps.

    The plausible range is from midnight of ``earliest`` (inclusive) to midnight of ``before`` (exclusive).
    """
    dataset = Dataset.open(spark, source)
    start, stop = col(c.START), col(c.STOP)
    row_rules = {
        "null_start": start.isNull(),
        "null_stop": stop.isNull(),
        "stop_before_start": stop < start,
        "implausible_time": (to_date(least(start, stop)) < earliest)
        | (to_date(greatest(start, stop)) >= before),
    }
    encounters = (
        dataset.encounters(*VISIT_COLUMNS)
        .groupBy(c.ENCOUNTER_ID)
        .agg(
            F.min(c.PATIENT_ID).alias(c.PATIENT_ID),
            to_date(F.min(start)).alias("start_day"),
            (count("*") > 1).alias("duplicate_id"),
            *(
                bool_or(is_violated).alias(code)
                for code, is_violated in row_rules.items()
            ),
        )
    )
    rules = {
        **{code: col(code) for code in ("duplicate_id", *row_rules)},
        "before_birth": col("start_day") < col(c.BIRTHDATE),
        "after_death": col("start_day") > col(c.DEATHDATE),
    }
    return find_rule_violations(
        lookup_join(encounters, dataset.patients(), [c.PATIENT_ID], "left"),
        rules,
        [c.ENCOUNTER_ID, c.PATIENT_ID],
    )


def check_dictionary_conformance(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Validate each source against the data dictionary, quarantine invalid rows and count violations per column.

    Each source is written once, unchanged, partitioned into ``conformance=accepted`` and ``conformance=quarantined``.
    Each row lists its missing required columns and its malformed columns.
    """
    dataset = Dataset.open(spark, source)
    fields = dataset.dictionary
    flagged_tables = {
        name: flag_schema_violations(repartition_for_parallelism(table), fields[name])
        for name, table in dataset.raw_tables().items()
    }
    folder = resolve_output_folder(spark, output)

    def save_and_report(name: str) -> DataFrame:
        return _build_conformance_report(
            save(flagged_tables[name], folder, name, partition_by="conformance"),
            name,
            fields[name],
        )

    return union_by_name(map_in_parallel(spark, save_and_report, flagged_tables))


def check_foreign_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Count null keys, orphan rows and patient mismatches for each patient or encounter foreign key."""
    dataset = Dataset.open(spark, source)
    child_tables = [
        name
        for name in (MEDICATIONS, ALLERGIES, PROCEDURES)
        if dataset.find(name) is not None
    ]
    exists = lit(True).alias("exists")

    # Aggregate by foreign key before joining, so a skewed patient key contributes only one row per table.
    patient_refs = _count_foreign_keys(
        dataset, [ENCOUNTERS, *child_tables], [c.PATIENT_ID]
    )
    patient_refs = patient_refs.join(
        dataset.patients(c.PATIENT_ID).distinct().select("*", exists),
        c.PATIENT_ID,
        "left",
    )

    encounter_patients = (
        dataset.encounters(*c.VISIT_KEY)
        .groupBy(c.ENCOUNTER_ID)
        .agg(F.min(c.PATIENT_ID).alias("owner"), exists)
    )
    encounter_refs = lookup_join(
        _count_foreign_keys(dataset, child_tables, c.VISIT_KEY),
        encounter_patients,
        [c.ENCOUNTER_ID],
        "left",
    )
    wrong_patient_count = sum_or_zero(
        when(col(c.PATIENT_ID) != col("owner"), col("rows"))
    )
    return union_by_name(
        [
            _build_foreign_key_report(
                patient_refs,
                [ENCOUNTERS, *child_tables],
                c.PATIENT_ID,
                lit(None).cast("bigint"),
            ),
            _build_foreign_key_report(
                encounter_refs, child_tables, c.ENCOUNTER_ID, wrong_patient_count
            ),
        ]
    )


def flag_schema_violations(table: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Annotate each raw row with its missing and malformed column names and its ``conformance`` status."""
    require_columns(table, (field.name for field in fields), "The table")
    has_value = {
        field.name: clean_text(col(field.name)).isNotNull() for field in fields
    }
    missing = {
        field.name: ~has_value[field.name] for field in fields if field.is_required
    }
    malformed = {
        field.name: has_value[field.name]
        & PARSERS[field.declared_type](col(field.name)).isNull()
        for field in fields
        if field.declared_type != "text"
    }
    flagged = table.withColumns(
        {_MISSING: matching_labels(missing), _MALFORMED: matching_labels(malformed)}
    )
    has_violations = any_of(size(name) > 0 for name in (_MISSING, _MALFORMED))
    return flagged.withColumn(
        "conformance", when(has_violations, "quarantined").otherwise("accepted")
    )


def _build_conformance_report(
    flagged: DataFrame, table_name: str, fields: Sequence[Field]
) -> DataFrame:
    column_stats = (
        struct(
            lit(field.name).alias("column_name"),
            count_if(array_contains(_MISSING, field.name)).alias("required_missing"),
            count_if(array_contains(_MALFORMED, field.name)).alias("malformed"),
        )
        for field in fields
    )
    totals = flagged.agg(
        count("*").alias("row_count"),
        count_if(col("conformance") == "quarantined").alias("quarantined_rows"),
        array(*column_stats).alias("columns"),
    )
    return totals.select("*", inline("columns")).select(
        lit(table_name).alias("dataset"),
        "column_name",
        "row_count",
        "required_missing",
        "malformed",
        status_column(col("required_missing") + col("malformed") > 0),
        "quarantined_rows",
    )


def _count_foreign_keys(
    dataset: Dataset, tables: Sequence[str], names: Sequence[str]
) -> DataFrame:
    foreign_keys = union_by_name(
        parse_raw_table(dataset.table(table), table, names).withColumn(
            "dataset", lit(table)
        )
        for table in tables
    )
    return foreign_keys.groupBy("dataset", *names).agg(count("*").alias("rows"))


def _build_foreign_key_report(
    key_counts: DataFrame,
    tables: Sequence[str],
    key_column: str,
    wrong_patient_count: Column,
) -> DataFrame:
    foreign_key = col(key_column)
    row_count = col("rows")
    is_orphan = foreign_key.isNotNull() & col("exists").isNull()
    all_tables = inline_table(
        key_counts.sparkSession, [(table,) for table in tables], "dataset string"
    )
    return (
        union_by_name([key_counts, all_tables])
        .groupBy("dataset")
        .agg(
            lit(key_column.removesuffix("_id")).alias("column_name"),
            sum_or_zero(row_count).alias("row_count"),
            sum_or_zero(when(foreign_key.isNull(), row_count)).alias("missing_links"),
            sum_or_zero(when(is_orphan, row_count)).alias("orphan_rows"),
            count_distinct(when(is_orphan, foreign_key)).alias("orphan_ids"),
            wrong_patient_count.alias("wrong_patient_rows"),
        )
    )
