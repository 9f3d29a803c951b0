"""Ingest prescriptions from pharmacy CSV files with inconsistent headers.

The input has one row per file: ``file_id`` and ``csv_text``. Line 1 is the header, and no field spans lines. The header
is parsed once per file and the records are then parsed row by row, without a shuffle.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_position,
    array_remove,
    coalesce,
    col,
    concat,
    count,
    get,
    lit,
    map_from_arrays,
    nullif,
    posexplode,
    regexp_replace,
    sha2,
    size,
    split,
    substring_index,
    transform,
    try_element_at,
    upper,
    when,
    zeroifnull,
)

from wardline import columns as c
from wardline.functions.csv_text import has_open_quote, split_fields, unquote
from wardline.functions.logic import evaluate_once, sum_or_zero
from wardline.functions.parsing import (
    NULL_TEXT,
    clean_text,
    parse_date,
    parse_integer,
    parse_number,
)
from wardline.operators.joins import lookup_join, union_by_name
from wardline.operators.sizing import repartition_for_parallelism
from wardline.parallel import map_in_parallel
from wardline.sources.dataset import Dataset, Source
from wardline.sources.dictionary import HEADER_ALIASES, MEDICATIONS, STANDARD_DICTIONARY
from wardline.sources.outputs import resolve_output_folder, save
from wardline.sources.scratch import stage

EXPECTED_HEADERS = [field.csv_header for field in STANDARD_DICTIONARY[MEDICATIONS]]

# Files missing any of these headers are quarantined.
REQUIRED_HEADERS = ["START", "PATIENT", "CODE", "DESCRIPTION"]

# Output column -> CSV header and parser.
LOADED_COLUMNS = {
    c.PATIENT_ID: ("PATIENT", clean_text),
    c.ENCOUNTER_ID: ("ENCOUNTER", clean_text),
    c.MED_CODE: ("CODE", clean_text),
    c.MED_DESCRIPTION: ("DESCRIPTION", clean_text),
    c.MED_START: ("START", parse_date),
    c.MED_STOP: ("STOP", parse_date),
    "base_cost": ("COST", parse_number),
    "dispenses": ("DISPENSES", parse_integer),
}


def medication_files_ingest(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Load the pharmacy files into one typed table, and quarantine invalid files and records with a rejection reason."""
    files = _with_header(Dataset.open(spark, source).table("medication_files"))
    missing_required = _missing_headers(REQUIRED_HEADERS)
    records = _records(files.where(size(missing_required) == 0))
    invalid_files = files.where(size(missing_required) > 0).select(
        "file_id",
        lit(1).cast("bigint").alias("line_no"),
        when(size("header") == 0, "no header")
        .otherwise(concat(lit("header lacks "), array_join(missing_required, ",")))
        .alias("reason"),
        col("csv_text").alias("text"),
    )
    malformed_records = records.where(col("reason").isNotNull()).select(
        *invalid_files.columns
    )
    tables = {
        "pharmacy_medications": _parse_records(records.where(col("reason").isNull())),
        "pharmacy_quarantine": union_by_name([invalid_files, malformed_records]),
    }
    folder = resolve_output_folder(spark, output)
    valid_records, _ = map_in_parallel(
        spark, lambda name: save(tables[name], folder, name), tables
    )
    return valid_records


def medication_files_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Report each pharmacy file's header drift, malformed records, null placeholders and the file it duplicates, if any."""
    files = _with_header(Dataset.open(spark, source).table("medication_files"))
    non_placeholder_fields = array_remove(
        array_remove("fields", NULL_TEXT), f'"{NULL_TEXT}"'
    )
    record_metrics = (
        _records(files)
        .groupBy("file_id")
        .agg(
            count("*").alias("record_count"),
            count("reason").alias("broken_records"),
            sum_or_zero(
                when(
                    col("reason").isNull(),
                    size("fields") - size(non_placeholder_fields),
                )
            ).alias("na_fields"),
        )
    )
    summaries = stage(
        files.select(
            "file_id",
            size("header").cast("bigint").alias("header_fields"),
            array_join(_missing_headers(EXPECTED_HEADERS), ",").alias("absent_columns"),
            sha2(nullif("csv_text", lit("")), 256).alias("digest"),
        )
    )
    originals = summaries.groupBy("digest").agg(F.min("file_id").alias("original"))
    return (
        lookup_join(summaries, originals, ["digest"], "left")
        .join(record_metrics, "file_id", "left")
        .select(
            "file_id",
            "header_fields",
            "absent_columns",
            *(
                zeroifnull(name).alias(name)
                for name in ("record_count", "broken_records", "na_fields")
            ),
            nullif("original", "file_id").alias("copy_of"),
        )
    )


def _with_header(files: DataFrame) -> DataFrame:
    """Add ``header``: the upper-cased column names of each file, with aliases resolved; empty if it has none."""
    aliases = map_from_arrays(
        lit(list(HEADER_ALIASES)), lit(list(HEADER_ALIASES.values()))
    )

    def normalize_column_name(field: Column) -> Column:
        name = upper(unquote(field))
        return coalesce(try_element_at(aliases, name), name)

    first_line = regexp_replace(substring_index("csv_text", "\n", 1), r"\r\z", "")
    column_names = transform(split_fields(first_line), normalize_column_name)
    return repartition_for_parallelism(files).select(
        "*",
        evaluate_once(
            when(first_line != "", column_names).otherwise(array()).alias("header")
        ),
    )


def _missing_headers(headers: list[str]) -> Column:
    return array_except(lit(headers), "header")


def _records(files: DataFrame) -> DataFrame:
    """Explode files into one row per non-empty data line, with its fields and a rejection ``reason`` if malformed."""
    lines = files.select(
        "file_id",
        "header",
        posexplode(split("csv_text", r"\r?\n")).alias("index", "text"),
    )
    records = lines.where((col("index") > 0) & (col("text") != "")).select(
        "*",
        (col("index").cast("bigint") + 1).alias("line_no"),
        evaluate_once(split_fields(col("text")).alias("fields")),
    )
    reason = when(has_open_quote(col("text")), "unclosed quote").when(
        size("fields") != size("header"), "wrong number of fields"
    )
    return records.withColumn("reason", reason)


def _parse_records(records: DataFrame) -> DataFrame:
    """Parse each of ``LOADED_COLUMNS`` from the first field with a matching header, or null if the header is missing."""
    fields = (
        get("fields", array_position("header", header).cast("int") - 1).alias(name)
        for name, (header, _) in LOADED_COLUMNS.items()
    )
    return (
        records.select("file_id", "line_no", *fields)
        .withColumns({name: unquote(col(name)) for name in LOADED_COLUMNS})
        .withColumns(
            {name: parse(col(name)) for name, (_, parse) in LOADED_COLUMNS.items()}
        )
    )
