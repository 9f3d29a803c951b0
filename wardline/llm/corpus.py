"""Row keys for corpus DataFrames, and helpers for joining computed results back to the input rows."""

from collections.abc import Callable, Mapping
from functools import wraps
from typing import Concatenate, ParamSpec

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, struct, xxhash64

from wardline.session import session_settings
from wardline.sources.scratch import create_scratch_folder, scratch_scope

# Ids may be null or duplicated, so the row key combines the id with a hash of the text.
ROW_KEY = ["doc", "text_hash"]
MAX_DOC_ID = 2**63 - 1

Arguments = ParamSpec("Arguments")
Derivation = Callable[[Column], Mapping[str, Column]]
Step = Callable[Concatenate[DataFrame, Arguments], DataFrame]


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit(""))


def row_key_columns() -> list[Column]:
    """Return the expressions that compute ``ROW_KEY`` for a corpus row. Both are non-null."""
    return [
        coalesce(col("doc_id").cast("bigint"), lit(MAX_DOC_ID)),
        xxhash64(text_or_empty()),
    ]


def select_keyed_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id``, ``text`` and ``ROW_KEY``, so columns added later cannot collide with the caller's."""
    key_columns = (
        key_expr.alias(name) for name, key_expr in zip(ROW_KEY, row_key_columns())
    )
    return docs.select("doc_id", text_or_empty().alias("text"), *key_columns)


def pack_rows(docs: DataFrame) -> DataFrame:
    """Return ``ROW_KEY`` and a ``row`` struct containing all input columns."""
    return docs.select(*row_key_columns(), struct("*")).toDF(*ROW_KEY, "row")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it does not collide with an existing column."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def add_derived_columns(
    docs: DataFrame, value: Column, derive_columns: Derivation
) -> DataFrame:
    """Evaluate ``value`` once per row and add the columns that ``derive_columns`` builds from it."""
    temp_name = unique_column_name(docs, "_value")
    return (
        docs.withColumn(temp_name, value)
        .withColumns(dict(derive_columns(col(temp_name))))
        .drop(temp_name)
    )


def attach(
    docs: DataFrame,
    annotations: DataFrame,
    compute_value: Callable[[Column], Column],
    derive_columns: Derivation,
) -> DataFrame:
    """Left join ``annotations`` on ``ROW_KEY``, then apply ``add_derived_columns`` to the result of ``compute_value``.

    ``compute_value`` receives the matching row as a struct, or null if there is no match. ``annotations`` must have at
    most one row per ``ROW_KEY``. Duplicate texts have different ids, so they do not skew the join.
    """
    temp_name = unique_column_name(docs, "_facts")
    packed_annotations = annotations.select(
        struct(*annotations.columns).alias(temp_name)
    )
    join_condition = [
        key_expr == col(temp_name)[key_name]
        for key_name, key_expr in zip(ROW_KEY, row_key_columns())
    ]
    return add_derived_columns(
        docs.join(packed_annotations, join_condition, "left"),
        compute_value(col(temp_name)),
        derive_columns,
    ).drop(temp_name)


def sample_texts(
    docs: DataFrame, ids: DataFrame, limit: int, seed: int = 0
) -> DataFrame:
    """Return ``(doc_id, text)`` for a hash-based sample of up to ``limit`` ids. Unsampled documents are not shuffled.

    Null ids are never sampled. If several rows share an id, the lexicographically greatest text is used.
    """
    distinct_ids = ids.select("doc_id").dropna().distinct()
    sampled_ids = distinct_ids.orderBy(xxhash64(lit(seed), "doc_id"), "doc_id").limit(
        limit
    )
    return (
        select_keyed_text(docs)
        .join(broadcast(sampled_ids), "doc_id")
        .groupBy("doc_id")
        .agg(F.max("text").alias("text"))
    )


def staged(step: Step[Arguments]) -> Step[Arguments]:
    """Decorate a step to materialize its result in shared scratch space and clean up its shuffle files and staged tables."""

    @wraps(step)
    def wrapper(
        df: DataFrame, /, *args: Arguments.args, **kwargs: Arguments.kwargs
    ) -> DataFrame:
        spark = df.sparkSession
        path = f"{create_scratch_folder(spark)}/rows"
        shuffle_cleanup_conf = {
            "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
        }
        with scratch_scope(), session_settings(spark, shuffle_cleanup_conf):
            result = step(df, *args, **kwargs)
            result.write.parquet(path)
        return spark.read.schema(result.schema).parquet(path)

    return wrapper
