"""Export the cohort as sorted CSV files, in the format agreed with downstream consumers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, lit, posexplode, size

from wardline import columns as c
from wardline.functions.csv_text import split_records
from wardline.operators.ordering import with_running_total
from wardline.sources.csv_files import CSV_OPTIONS
from wardline.sources.outputs import claim_output_path
from wardline.sources.typed import require_columns

# Result column -> CSV header. The two DATE columns hold full timestamps; the stop time is not exported.
EXPORT_HEADERS = {
    c.PATIENT_ID: "PATIENT_ID",
    c.ENCOUNTER_ID: "ENCOUNTER_ID",
    c.START: "HOSPITAL_ENCOUNTER_DATE",
    c.AGE: "AGE_AT_VISIT",
    c.DEATH_FLAG: "DEATH_AT_VISIT_IND",
    c.MED_COUNT: "COUNT_CURRENT_MEDS",
    c.OPIOID_FLAG: "CURRENT_OPIOID_IND",
    c.READMIT_90: "READMISSION_90_DAY_IND",
    c.READMIT_30: "READMISSION_30_DAY_IND",
    c.READMITTED_AT: "FIRST_READMISSION_DATE",
}

# About 30 MB per file: small enough for consumers to open and for a task to hold in memory.
ROWS_PER_FILE = 250_000

_EXPORT_CSV_OPTIONS = {
    **CSV_OPTIONS,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
    "lineSep": "\n",
}


def select_export_columns(df: DataFrame) -> DataFrame:
    """Select the exported columns and rename them to their CSV headers."""
    require_columns(df, EXPORT_HEADERS, "The result")
    return df.select(*EXPORT_HEADERS).toDF(*EXPORT_HEADERS.values())


def write_export(
    df: DataFrame, output_folder: str, rows_per_file: int = ROWS_PER_FILE
) -> str:
    """Write the folder ``overdose_cohort.csv`` under ``output``, in place of an earlier export, and return its path.

    Rows ascend by start, patient and encounter through the files in name order. The export is complete once the folder
    has a ``_SUCCESS`` file, and the next run replaces whatever a stopped one has left.
    """
    path = claim_output_path(df.sparkSession, output_folder, "overdose_cohort.csv")
    sorted_df = select_export_columns(df).orderBy(
        *(asc_nulls_last(EXPORT_HEADERS[n]) for n in (c.START, *c.VISIT_KEY))
    )
    # Cast to string so that timestamps include fractional seconds only when nonzero.
    string_df = sorted_df.select(
        *(col(header).cast("string") for header in sorted_df.columns)
    )
    string_df.write.options(**_EXPORT_CSV_OPTIONS, maxRecordsPerFile=rows_per_file).csv(
        path, mode="overwrite"
    )
    return path


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read an export as a typed DataFrame. A header mismatch or a malformed value fails the read."""
    schema = ", ".join(
        f"{header} {c.RESULT_TYPES[name]}" for name, header in EXPORT_HEADERS.items()
    )
    return spark.read.options(**_EXPORT_CSV_OPTIONS).csv(
        path, schema, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )


def read_export_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read an export's data lines as ``(line_no, line_text)``, numbered from 1 across the files in name order."""
    records = split_records(col("value")).alias("records")
    files_df = spark.read.text(path, wholetext=True).select(
        "_metadata.file_name", records
    )
    line_counts_df = files_df.select(
        lit(path).alias("export"), "file_name", (size("records") - 1).alias("lines")
    )
    offsets_df = with_running_total(
        line_counts_df, ["export"], ["file_name"], col("lines"), "last_line"
    )
    return (
        files_df.join(offsets_df, "file_name")
        .select(
            (col("last_line") - col("lines")).alias("earlier"), posexplode("records")
        )
        .where(col("pos") > 0)
        .select(
            (col("earlier") + col("pos")).alias("line_no"),
            col("col").alias("line_text"),
        )
    )
