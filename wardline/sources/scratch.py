"""Intermediate tables in the cluster's shared checkpoint folder.

A result that several branches of a job read is materialized once as Parquet. This truncates its lineage, survives
executor loss, lets each reader prune columns, and gives Spark accurate size statistics for choosing join strategies.

Every scratch folder gets a unique random name. It is deleted when the enclosing ``scratch_scope`` exits, or at
application exit if there is no scope. Nothing else is ever deleted.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from wardline.errors import ConfigurationError
from wardline.sources.files import get_file_system

_cleanup: ContextVar[ExitStack | None] = ContextVar("scratch_cleanup", default=None)


def stage(rows: DataFrame, session: SparkSession | None = None) -> DataFrame:
    """Eagerly materialize a DataFrame to scratch space and read it back with ``session`` (by default its own)."""
    path = f"{create_scratch_folder(rows.sparkSession)}/rows"
    rows.write.parquet(path)
    return (session or rows.sparkSession).read.schema(rows.schema).parquet(path)


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty scratch folder accessible to all executors."""
    return _create_folder(spark, _cleanup.get())


def create_app_scratch_folder(spark: SparkSession) -> str:
    """Create a scratch folder that is kept until the application exits, regardless of the enclosing scope."""
    return _create_folder(spark, None)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created inside the block on exit. Long-running loops use one scope per iteration."""
    with ExitStack() as scope:
        scope.callback(_cleanup.reset, _cleanup.set(scope))
        yield


def _create_folder(spark: SparkSession, scope: ExitStack | None) -> str:
    path = f"{_get_shared_root(spark)}/wardline-{uuid.uuid4().hex}"
    fs, hadoop_path = get_file_system(spark, path)
    fs.mkdirs(hadoop_path)
    if scope is None:
        fs.deleteOnExit(hadoop_path)
    else:
        scope.callback(fs.delete, hadoop_path, True)
    return path


def _get_shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise ConfigurationError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    fs, hadoop_path = get_file_system(spark, _get_private_local_root())
    fs.deleteOnExit(hadoop_path)
    return _get_private_local_root()


@cache
def _get_private_local_root() -> str:
    return f"file://{tempfile.mkdtemp(prefix='wardline-')}"
