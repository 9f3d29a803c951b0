"""Reading and writing CSV extracts.

Every column is read as a string and parsed afterwards, so codes keep their leading zeros, a malformed value cannot
change a column's type, and no extra pass is needed for schema inference.
"""

import re
from collections import defaultdict
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, raise_error, when
from pyspark.sql.types import StructType

from wardline.errors import SchemaError
from wardline.functions.logic import column
from wardline.functions.parsing import clean_text
from wardline.parallel import map_in_parallel
from wardline.sources import files
from wardline.sources.dictionary import HEADER_ALIASES, Field

# RFC 4180: a quote inside a quoted field is escaped by doubling it, and spaces are part of the value.
CSV_OPTIONS = {
    "escape": '"',
    "header": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# A quoted value longer than this many characters is treated as an unclosed quote.
MAX_VALUE_LENGTH = 2**22


def csv_path(root: str, table_name: str) -> str:
    """Where a delivery keeps a table: ``raw_patients`` is the file, or folder of files, ``patients.csv``."""
    return f"{root}/{table_name.removeprefix('raw_')}.csv"


def read_csv(
    spark: SparkSession,
    path: str,
    null_text: str | None = None,
    multiline: bool = True,
    longest_value: int = MAX_VALUE_LENGTH,
) -> DataFrame:
    """Read a CSV file or folder as string columns named by the header.

    Empty fields are read as null, as is ``null_text`` if given. All files in a folder must have the same header; a
    mismatch fails the read instead of mapping columns by position.

    With ``multiline``, line breaks in quoted values are preserved and each file is read by a single task. Disable it
    when the source guarantees no embedded line breaks, so the same parser can read large files in splits. In multiline
    mode, a value longer than ``longest_value`` fails the read instead of consuming the rest of the file or truncating.
    """
    if multiline:
        df = _read_multiline_csv(spark, path, longest_value)
    else:
        df = spark.read.options(**CSV_OPTIONS).csv(path, enforceSchema=False)
    if null_text is None:
        return df
    return df.select(
        *(clean_text(column(name), null_text).alias(name) for name in df.columns)
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Write a new folder of CSV files that round-trip through ``read_csv``."""
    df.write.options(**CSV_OPTIONS).csv(path)


def map_headers_to_fields(df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Rename and reorder CSV columns to match the data dictionary.

    Headers are matched case-insensitively. Columns not in the dictionary are appended under their original headers.
    """
    header_lookup: dict[str, str] = {}
    for header in df.columns:
        header_lookup.setdefault(_normalize_header(header), header)
    rename_map = {
        header_lookup[key]: field.name
        for field in fields
        if (key := _normalize_header(field.csv_header)) in header_lookup
    }
    extra_headers = [
        header
        for header in df.columns
        if header not in rename_map and header.lower() not in rename_map.values()
    ]
    return df.select(
        *(column(header).alias(name) for header, name in rename_map.items()),
        *map(column, extra_headers),
    )


def with_csv_headers(df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Rename the columns of a raw table to their CSV headers."""
    headers = {field.name: field.csv_header for field in fields}
    return df.toDF(*(headers.get(name, name) for name in df.columns))


def _read_multiline_csv(
    spark: SparkSession, path: str, longest_value: int
) -> DataFrame:
    """Read with ``lineSep`` set from each file's header, since auto-detection also rewrites line breaks in values."""

    def detect_line_sep(file_path: str) -> str | None:
        first_bytes = files.read_first_bytes(spark, file_path, 2**14)
        header_match = re.match(rb"\s*+[^\r\n]*+(\r\n?|\n)", first_bytes + b"\n")
        return header_match[1].decode() if header_match else None

    def read_files(paths: str | list[str], line_sep: str) -> DataFrame:
        options = {
            "multiLine": True,
            "enforceSchema": False,
            "lineSep": line_sep,
            "maxCharsPerColumn": longest_value,
        }
        reader = spark.read.options(**CSV_OPTIONS, **options)
        df = reader.csv(paths)
        if line_sep == "\n":
            return df
        # With a CR or CRLF separator, a record ending in a bare LF would merge with the next one, which would be lost.
        checked_df = reader.csv(
            paths, StructType(list(df.schema)).add("_corrupt_record", "string")
        )
        is_merged_record = col("_corrupt_record").isNotNull() & column(
            df.columns[-1]
        ).contains("\n")
        line_sep_error = raise_error(
            f"A record of {path} does not end as its header does."
        )
        return checked_df.where(
            when(is_merged_record, line_sep_error).otherwise(True)
        ).drop("_corrupt_record")

    file_paths = files.list_data_files(spark, path)
    paths_by_line_sep = defaultdict(list)
    for file_path, line_sep in zip(
        file_paths, map_in_parallel(spark, detect_line_sep, file_paths)
    ):
        if line_sep:
            paths_by_line_sep[line_sep].append(file_path)
    if len(paths_by_line_sep) <= 1:
        return read_files(path, next(iter(paths_by_line_sep), "\n"))
    first_df, *other_dfs = (
        read_files(paths, line_sep) for line_sep, paths in paths_by_line_sep.items()
    )
    if any(df.columns != first_df.columns for df in other_dfs):
        raise SchemaError(f"A file of {path} has a different header.")
    return reduce(lambda acc, df: acc.union(df), other_dfs, first_df)


def _normalize_header(header: str) -> str:
    return HEADER_ALIASES.get(header.upper(), header.upper())
