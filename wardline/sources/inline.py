"""Small constant tables, such as the list of checks, embedded in the query plan."""

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, lit
from pyspark.sql.types import ArrayType, StructType


def inline_table(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema: str
) -> DataFrame:
    """Build a DataFrame from literal rows.

    Unlike ``createDataFrame``, this starts no Python worker, and the optimizer knows the result is small.
    """
    struct_type = StructType.fromDDL(schema)
    rows_json = json.dumps(
        [dict(zip(struct_type.fieldNames(), row, strict=True)) for row in rows]
    )
    return spark.tvf.inline(
        from_json(lit(rows_json), ArrayType(struct_type), {"mode": "FAILFAST"})
    )
