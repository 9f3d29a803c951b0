"""Unpivot any number of string-typed tables into a single long-format DataFrame with one row per cell.

Profiling this format takes one expression and one scan per table, regardless of the number of columns.
"""

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, broadcast, col, count_if, lit, posexplode, when

from wardline.functions.logic import column
from wardline.functions.parsing import PARSERS, clean_text
from wardline.operators.joins import union_by_name
from wardline.operators.sizing import repartition_for_parallelism
from wardline.sources.dataset import Dataset, Source
from wardline.sources.dictionary import STANDARD_DICTIONARY, Dictionary
from wardline.sources.inline import inline_table

COLUMN_ID = "column_id"

# Composite key that identifies a column in a report.
COLUMN_KEY = ["dataset", "column_name"]


class ColumnInfo(NamedTuple):
    """Column metadata. ``column_id`` is unique across tables; ``column_no`` is the 1-based position in its table."""

    column_id: int
    dataset: str
    column_name: str
    column_no: int
    declared_type: str


ColumnPredicate = Callable[[ColumnInfo], bool]


class TableCells:
    """Long-format view of the given tables. Columns missing from the data dictionary default to text."""

    def __init__(
        self,
        tables: Mapping[str, DataFrame],
        dictionary: Dictionary = STANDARD_DICTIONARY,
    ) -> None:
        self.tables = tables
        self.spark = next(iter(tables.values())).sparkSession
        self.columns: list[ColumnInfo] = []
        for table_name, df in tables.items():
            declared_types = {
                field.name: field.declared_type
                for field in dictionary.get(table_name, ())
            }
            for position, name in enumerate(df.columns, 1):
                self.columns.append(
                    ColumnInfo(
                        len(self.columns),
                        table_name,
                        name,
                        position,
                        declared_types.get(name, "text"),
                    )
                )

    def as_written(self, column_filter: ColumnPredicate | None = None) -> DataFrame:
        """Return the raw ``(column_id, value)`` of every cell. Columns excluded by ``column_filter`` are not read."""
        return self._unpivot(self.tables, column_filter)

    def as_declared(
        self, preprocess: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> DataFrame:
        """Return every cell parsed as its declared type and cast back to string, or null if missing or malformed.

        ``preprocess`` can add columns to the raw cells before they are parsed.
        """
        normalized = clean_text(col("value"))
        for type_name in sorted(
            {info.declared_type for info in self.columns} - {"text"}
        ):
            parsed = PARSERS[type_name](col("value")).cast("string")
            normalized = when(self.is_declared(type_name), parsed).otherwise(normalized)
        tables = {
            name: repartition_for_parallelism(df) for name, df in self.tables.items()
        }
        return preprocess(self._unpivot(tables, None)).withColumn("value", normalized)

    def is_declared(self, type_name: str) -> Column:
        """Return a predicate that matches cells whose column is declared as ``type_name``."""
        return col(COLUMN_ID).isin(
            [info.column_id for info in self.columns if info.declared_type == type_name]
        )

    def report(self, *stats_dfs: DataFrame) -> DataFrame:
        """Left-join the statistics to each ``ColumnInfo``, returning one row per column even for empty tables."""
        schema = f"{COLUMN_ID} int, dataset string, column_name string, column_no int, declared_type string"
        report_df = inline_table(self.spark, self.columns, schema)
        for stats_df in stats_dfs:
            report_df = report_df.join(broadcast(stats_df), COLUMN_ID, "left")
        return report_df

    def count_where(self, **conditions: Column) -> DataFrame:
        """Return a per-column report counting the raw cells that match each condition on ``value``."""
        count_exprs = [
            count_if(condition).alias(name) for name, condition in conditions.items()
        ]
        return self.report(
            self.as_written().groupBy(COLUMN_ID).agg(*count_exprs)
        ).fillna(0, list(conditions))

    def _unpivot(
        self, tables: Mapping[str, DataFrame], column_filter: ColumnPredicate | None
    ) -> DataFrame:
        unpivoted_dfs = []
        for table_name, df in tables.items():
            if selected_columns := [
                info
                for info in filter(column_filter, self.columns)
                if info.dataset == table_name
            ]:
                column_ids = lit([info.column_id for info in selected_columns])
                values = array(*(column(info.column_name) for info in selected_columns))
                cells_df = df.select(posexplode(values).alias("position", "value"))
                unpivoted_dfs.append(
                    cells_df.select(
                        column_ids[col("position")].alias(COLUMN_ID), "value"
                    )
                )
        return (
            union_by_name(unpivoted_dfs)
            if unpivoted_dfs
            else inline_table(self.spark, [], f"{COLUMN_ID} int, value string")
        )


def load_raw_cells(spark: SparkSession, source: Source) -> TableCells:
    """Load the cells of a delivery's raw tables, for profiling unparsed values."""
    return TableCells(Dataset.open(spark, source).raw_tables())


def declared_cells(spark: SparkSession, source: Source) -> TableCells:
    """Load the cells of a delivery's raw tables with the types declared in its data dictionary."""
    dataset = Dataset.open(spark, source)
    return TableCells(dataset.raw_tables(), dataset.dictionary)
