"""Parse raw string tables into typed tables with standard column names. Supports batch and streaming DataFrames."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from wardline import columns as c
from wardline.errors import SchemaError
from wardline.functions.logic import evaluate_once
from wardline.functions.parsing import PARSERS
from wardline.sources.dictionary import (
    ALLERGIES,
    ENCOUNTERS,
    MEDICATIONS,
    PATIENTS,
    PROCEDURES,
    STANDARD_DICTIONARY,
)

# Standard name -> raw name. A column that is not listed keeps its raw name.
_RAW_NAMES = {
    PATIENTS: {c.PATIENT_ID: "id"},
    ENCOUNTERS: {
        c.PATIENT_ID: "patient",
        c.ENCOUNTER_ID: "id",
        c.ENCOUNTER_CODE: "code",
        c.ENCOUNTER_DESCRIPTION: "description",
        c.START: "start_time",
        c.STOP: "stop_time",
        c.REASON: "reasondescription",
        c.ENCOUNTER_CLASS: "encounterclass",
        c.PROVIDER_ID: "provider",
    },
    MEDICATIONS: {
        c.PATIENT_ID: "patient",
        c.ENCOUNTER_ID: "encounter",
        c.MED_CODE: "code",
        c.MED_DESCRIPTION: "description",
        c.MED_START: "start_date",
        c.MED_STOP: "stop_date",
    },
    ALLERGIES: {c.PATIENT_ID: "patient", c.ENCOUNTER_ID: "encounter"},
    PROCEDURES: {c.PATIENT_ID: "patient", c.ENCOUNTER_ID: "encounter"},
}

_DECLARED_TYPES = {
    table: {f.name: f.declared_type for f in fields}
    for table, fields in STANDARD_DICTIONARY.items()
}

# The columns that the study uses from each source table.
NORMALIZED_COLUMNS = {
    PATIENTS: (c.PATIENT_ID, c.BIRTHDATE, c.DEATHDATE),
    ENCOUNTERS: (
        c.PATIENT_ID,
        c.ENCOUNTER_ID,
        c.ENCOUNTER_CODE,
        c.ENCOUNTER_DESCRIPTION,
        c.START,
        c.STOP,
        c.REASON,
    ),
    MEDICATIONS: (
        c.PATIENT_ID,
        c.ENCOUNTER_ID,
        c.MED_CODE,
        c.MED_DESCRIPTION,
        c.MED_START,
        c.MED_STOP,
    ),
}


def get_raw_column_name(table: str, name: str) -> str:
    """Return the raw column name for a standard column name."""
    return _RAW_NAMES[table].get(name, name)


def declared_type(table: str, name: str) -> str:
    """Return the declared type of a column, given its standard or raw name."""
    return _DECLARED_TYPES[table][get_raw_column_name(table, name)]


def select_study_columns(raw_df: DataFrame, table: str) -> DataFrame:
    """Select the raw columns from which the normalized columns are derived."""
    raw_columns = [
        get_raw_column_name(table, name) for name in NORMALIZED_COLUMNS[table]
    ]
    require_columns(raw_df, raw_columns, table)
    return raw_df.select(*raw_columns)


def typed_column(table: str, name: str) -> Column:
    """Return an expression that cleans and parses a standard column from the raw table."""
    return PARSERS[declared_type(table, name)](
        col(get_raw_column_name(table, name))
    ).alias(name)


def parse_raw_table(
    raw_df: DataFrame, table: str, columns: Sequence[str] = (), keep: Sequence[str] = ()
) -> DataFrame:
    """Parse each raw row into a typed row. Missing and malformed values become null.

    Args:
        raw_df: Rows with the raw schema of ``table``. Columns that are already ``timestamp_ntz`` are not parsed again.
        table: The name of a raw table.
        columns: The standard columns to return. Defaults to the normalized columns.
        keep: Columns of ``raw_df`` to pass through unchanged.
    """
    columns = columns or NORMALIZED_COLUMNS[table]
    require_columns(
        raw_df, (get_raw_column_name(table, name) for name in columns), table
    )
    text_columns = [name for name in columns if declared_type(table, name) == "text"]
    exprs = [typed_column(table, name) for name in text_columns]

    def parse_column(name: str) -> Column:
        source = get_raw_column_name(table, name)
        return (
            col(source).alias(name)
            if (source, "timestamp_ntz") in raw_df.dtypes
            else typed_column(table, name)
        )

    if parsed_exprs := [
        parse_column(name) for name in columns if name not in text_columns
    ]:
        exprs.append(evaluate_once(*parsed_exprs))
    return raw_df.select(*exprs, *keep).select(*columns, *keep)


def require_columns(df: DataFrame, columns: Iterable[str], label: str) -> None:
    """Raise ``SchemaError`` if any required columns are missing, listing all of them."""
    if missing_columns := [name for name in columns if name not in df.columns]:
        raise SchemaError(f"{label} lacks the columns: {', '.join(missing_columns)}")
