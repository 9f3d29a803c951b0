"""The entry point through which every job reads the input tables of a hospital data delivery."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col

from wardline import columns as c
from wardline.errors import ConfigurationError, SchemaError
from wardline.sources import files
from wardline.sources.csv_files import map_headers_to_fields, csv_path, read_csv
from wardline.sources.dictionary import (
    ALLERGIES,
    ENCOUNTERS,
    MEDICATIONS,
    PATIENTS,
    PROCEDURES,
    RAW_TABLES,
    STANDARD_DICTIONARY,
    Dictionary,
    Field,
)
from wardline.sources.typed import get_raw_column_name, require_columns, parse_raw_table

# Dictionaries, keyword lists and study definitions are embedded in the query plan, so their size is capped.
MAX_SETTINGS_ROWS = 10_000


class Dataset:
    """The tables of one delivery, loaded lazily.

    ``table`` returns a raw table. ``patients``, ``encounters`` and similar methods return the requested standard
    columns (by default the normalized ones), cleaned and typed. They do not deduplicate: each job does that after
    filtering rows and pruning columns, when there is far less data to shuffle.
    """

    def __init__(self, loader: Callable[[str], DataFrame | None]) -> None:
        """``loader`` returns the table with a given name, or ``None`` if the delivery does not include it."""
        self._find = loader
        self._opened: dict[str, DataFrame | None] = {}

    @staticmethod
    def of(**tables: DataFrame) -> Dataset:
        """Create a dataset from DataFrames, e.g. ``Dataset.of(raw_patients=spark.table("ehr.patients"))``."""
        return Dataset(tables.get)

    @staticmethod
    def open(
        spark: SparkSession, source: Source, multiline_csv: bool = True
    ) -> Dataset:
        """The dataset under a root folder, which holds ``raw_patients.parquet`` or ``patients.csv``, and so on."""
        return (
            source
            if isinstance(source, Dataset)
            else _FolderReader(spark, str(source), multiline_csv)
        )

    def find(self, name: str) -> DataFrame | None:
        """Return a table as delivered, or ``None`` if it does not exist."""
        if name not in self._opened:
            self._opened[name] = self._find(name)
        return self._opened[name]

    def table(self, name: str) -> DataFrame:
        """Return a table as delivered, or raise ``SchemaError`` if it does not exist."""
        if (df := self.find(name)) is None:
            raise SchemaError(f"The dataset has no table {name}.")
        return df

    def is_csv(self, name: str) -> bool:
        """Return whether a table is read from CSV, where every scan parses all columns again."""
        return False

    def file_stamp(self, name: str) -> str | None:
        """Return a fingerprint of a table's file metadata, or ``None`` if it is not read directly from files."""
        return None

    def reopened(self) -> Dataset:
        """Return a copy that sees the current files. An open table keeps the file listing it was opened with."""
        return Dataset(self._find)

    def replacing(self, **tables: DataFrame) -> Dataset:
        """Return a copy of the dataset with the given tables overridden."""
        return Dataset(lambda name: tables[name] if name in tables else self.find(name))

    def raw_tables(self) -> dict[str, DataFrame]:
        """Return the raw tables present in the delivery, keyed by name."""
        tables = {
            name: df for name in RAW_TABLES if (df := self.find(name)) is not None
        }
        if not tables:
            raise SchemaError(
                f"The dataset has none of the tables {', '.join(RAW_TABLES)}."
            )
        return tables

    def patients(self, *columns: str) -> DataFrame:
        """Return typed patient registrations."""
        return parse_raw_table(self.table(PATIENTS), PATIENTS, columns)

    def encounters(
        self,
        *columns: str,
        reasons: Sequence[str] | None = None,
        classes: Sequence[str] | None = None,
    ) -> DataFrame:
        """Return typed encounters. ``reasons`` and ``classes`` filter the raw columns to allow predicate pushdown."""
        raw_df = self.table(ENCOUNTERS)
        for column, allowed_values in (
            (c.REASON, reasons),
            (c.ENCOUNTER_CLASS, classes),
        ):
            if allowed_values is not None:
                require_columns(
                    raw_df, [get_raw_column_name(ENCOUNTERS, column)], ENCOUNTERS
                )
                raw_df = raw_df.where(
                    col(get_raw_column_name(ENCOUNTERS, column)).isin(
                        list(allowed_values)
                    )
                )
        return parse_raw_table(raw_df, ENCOUNTERS, columns)

    def medications(self, *columns: str) -> DataFrame:
        """Return typed prescriptions."""
        return parse_raw_table(self.table(MEDICATIONS), MEDICATIONS, columns)

    def allergies(self, *columns: str) -> DataFrame:
        """Return the requested allergy columns, typed."""
        return parse_raw_table(self.table(ALLERGIES), ALLERGIES, columns)

    def procedures(self, *columns: str) -> DataFrame:
        """Return the requested procedure columns, typed."""
        return parse_raw_table(self.table(PROCEDURES), PROCEDURES, columns)

    def settings(self, name: str) -> list[Row]:
        """Collect all rows of a small configuration table to the driver."""
        rows = self.table(name).take(MAX_SETTINGS_ROWS + 1)
        if len(rows) > MAX_SETTINGS_ROWS:
            raise ConfigurationError(
                f"{name} has more than {MAX_SETTINGS_ROWS} rows, too many for a settings table."
            )
        return rows

    @cached_property
    def dictionary(self) -> Dictionary:
        """The delivery's data dictionary, falling back to the standard one."""
        if self.find("field_dictionary") is None:
            return STANDARD_DICTIONARY
        fields = defaultdict(list)
        for row in sorted(
            self.settings("field_dictionary"), key=lambda row: row.column_no
        ):
            fields[row.dataset].append(
                Field(
                    row.column_label, row.csv_header, row.declared_type, row.is_required
                )
            )
        return {table: tuple(table_fields) for table, table_fields in fields.items()}

    @cached_property
    def concepts(self) -> dict[str, tuple[str, ...]]:
        """The keywords of each drug class."""
        keywords = defaultdict(list)
        for row in self.settings("concept_keywords"):
            keywords[row.concept].append(row.keyword)
        return {
            concept: tuple(concept_keywords)
            for concept, concept_keywords in keywords.items()
        }


class _FolderReader(Dataset):
    def __init__(self, spark: SparkSession, root: str, multiline_csv: bool) -> None:
        super().__init__(self._read)
        self._spark = spark
        self._root = root
        self._multiline_csv = multiline_csv

    def is_csv(self, name: str) -> bool:
        has_csv = name in RAW_TABLES and files.exists(
            self._spark, csv_path(self._root, name)
        )
        return has_csv and not self._has_parquet(name)

    def file_stamp(self, name: str) -> str | None:
        if self._has_parquet(name):
            return files.fingerprint_file_metadata(
                self._spark, f"{self._root}/{name}.parquet"
            )
        return (
            files.fingerprint_file_metadata(self._spark, csv_path(self._root, name))
            if self.is_csv(name)
            else None
        )

    def _has_parquet(self, name: str) -> bool:
        return files.exists(self._spark, f"{self._root}/{name}.parquet")

    def _read(self, name: str) -> DataFrame | None:
        if self._has_parquet(name):
            return self._spark.read.parquet(f"{self._root}/{name}.parquet")
        if self.is_csv(name):
            csv_df = read_csv(
                self._spark, csv_path(self._root, name), multiline=self._multiline_csv
            )
            return map_headers_to_fields(csv_df, self.dictionary[name])
        return None


# A job's input: the root folder of a delivery, or a dataset that is already open.
Source = str | Dataset
