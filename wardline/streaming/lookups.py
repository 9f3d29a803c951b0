"""Patient-level lookup tables for enriching streaming batches."""

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from wardline import columns as c
from wardline.sources.dataset import Dataset
from wardline.sources.stored import StoredTable


class PatientLookup:
    """A typed projection of a source table, cached at ``path`` and clustered by patient to avoid a full scan per batch.

    ``projection`` selects the data to cache. The cache is rebuilt whenever the source files change. Changes cannot be
    detected for sources that are not backed by a directory of files, so those are read directly.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        dataset: Dataset,
        source_table: str,
        projection: Callable[[Dataset], DataFrame],
    ) -> None:
        self._dataset = dataset
        self._source = source_table
        self._narrow = projection
        self.copy = StoredTable(
            spark, path, projection(dataset).schema, cluster_by=[c.PATIENT_ID]
        )

    def around(self, batch: DataFrame) -> DataFrame:
        """Return the current source rows for the batch's patients. May also include rows for other patients."""
        fingerprint = self._dataset.file_stamp(self._source)
        if fingerprint is None:
            return self._narrow(self._dataset.reopened())
        if not any(
            commit.label.startswith(fingerprint) for commit in self.copy.live_steps()
        ):
            self.copy.write_snapshot(
                self._narrow(self._dataset.reopened()),
                f"{fingerprint}-{uuid.uuid4().hex}",
            )
        return self.copy.read_around(batch)
