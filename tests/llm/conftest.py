"""Use small Arrow batches and disable automatic broadcast joins so small corpora exercise large-scale code paths."""

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from wardline.llm.workers import ARROW_BATCH_BYTES_KEY
from wardline.session import session_settings


@pytest.fixture(autouse=True)
def many_batches_and_no_broadcasts(spark: SparkSession) -> Iterator[None]:
    with session_settings(
        spark,
        {ARROW_BATCH_BYTES_KEY: "30000", "spark.sql.autoBroadcastJoinThreshold": "-1"},
    ):
        yield
