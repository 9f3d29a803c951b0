"""Output paths and overwrite protection for the tables that jobs write.

A job writes only to named entries under its output folder, never to the folder itself. A rerun overwrites those
entries, but only if this package created them: the job fails if a folder of the same name came from anywhere else.
"""

import hashlib

from pyspark.sql import DataFrame, SparkSession

from wardline.errors import ConfigurationError
from wardline.sources import files
from wardline.sources.scratch import create_scratch_folder


def resolve_output_folder(spark: SparkSession, folder: str | None) -> str:
    """Return the given folder, or a new scratch folder for a trial run whose output can be discarded."""
    return folder or create_scratch_folder(spark)


def claim_output_path(spark: SparkSession, folder: str, name: str) -> str:
    """Mark ``folder/name`` as owned by this package, and therefore safe to overwrite, and return the path."""
    path = f"{folder}/{name}"
    ownership_marker = f"{folder}/_wardline/{name}"
    if not files.exists(spark, ownership_marker):
        if files.exists(spark, path):
            raise ConfigurationError(
                f"{path} was not written by wardline and will not be replaced."
            )
        files.touch(spark, ownership_marker)
    return path


def pin_settings(spark: SparkSession, folder: str, settings: object) -> None:
    """Pin an incrementally built folder to the settings of its first run, and reject different settings."""
    fingerprint = hashlib.sha256(repr(settings).encode()).hexdigest()
    if set(files.list_names(spark, f"{folder}/_settings")) - {fingerprint}:
        raise ConfigurationError(
            f"{folder} was begun with other settings. Use those, or a new output folder."
        )
    files.touch(spark, f"{folder}/_settings/{fingerprint}")


def save(
    df: DataFrame, folder: str, name: str, partition_by: str | None = None
) -> DataFrame:
    """Write the Parquet table ``folder/name``, overwriting any previous run's output, and read it back."""
    path = claim_output_path(df.sparkSession, folder, name)
    df.write.option("partitionOverwriteMode", "static").parquet(
        path, mode="overwrite", partitionBy=partition_by
    )
    return (
        df.sparkSession.read.schema(df.schema).parquet(path).to(df.schema.toNullable())
    )
