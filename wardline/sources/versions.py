"""Source fingerprints for detecting whether a job's input has changed since its first run."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64

from wardline.errors import ConfigurationError
from wardline.sources import files
from wardline.sources.dataset import Dataset
from wardline.sources.typed import select_study_columns


def get_source_versions(dataset: Dataset, tables: Iterable[str]) -> list[str]:
    """Return a fingerprint for each raw table. A table is scanned only if it has no file metadata fingerprint."""
    return [
        dataset.file_stamp(table) or content_fingerprint(dataset.table(table), table)
        for table in tables
    ]


def pin_extract(spark: SparkSession, folder: str, dataset: Dataset, table: str) -> None:
    """Pin a folder to the content of one raw table, and reject an extract with different content.

    Identical content is accepted from any location. Previously accepted files are not scanned again.
    """
    metadata_hash = dataset.file_stamp(table)
    if metadata_hash and files.exists(
        spark, f"{folder}/_extract/files/{metadata_hash}"
    ):
        return
    content_hash = content_fingerprint(dataset.table(table), table)
    if set(files.list_names(spark, f"{folder}/_extract/content")) - {content_hash}:
        raise ConfigurationError(
            f"{folder} was begun with another extract of {table}. Use that, or a new folder."
        )
    files.touch(spark, f"{folder}/_extract/content/{content_hash}")
    if metadata_hash:
        files.touch(spark, f"{folder}/_extract/files/{metadata_hash}")


def content_fingerprint(raw_df: DataFrame, table: str) -> str:
    """Hash the study columns of all rows, ignoring row order. Empty strings and nulls are equivalent, as in CSV."""
    study_df = select_study_columns(raw_df, table).fillna("")
    hash_sum = study_df.agg(
        F.sum(xxhash64(*study_df.columns).cast("decimal(28,0)"))
    ).first()[0]
    return f"{int(hash_sum or 0) % 2**64:016x}"
