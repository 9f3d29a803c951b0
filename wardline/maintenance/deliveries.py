"""Group source updates into deliveries, the batches in which they are applied."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, to_date, trunc, xxhash64

from wardline.operators.changes import UPDATE_ID
from wardline.operators.joins import union_by_name
from wardline.sources.dataset import Dataset
from wardline.sources.updates import RECEIVED_AT, normalize_updates


@dataclass(frozen=True)
class Delivery:
    """A batch of typed updates keyed by source. Its label is recorded once applied, so replays are skipped."""

    label: str
    updates: Mapping[str, DataFrame]


def monthly_deliveries(dataset: Dataset, sources: Sequence[str]) -> list[Delivery]:
    """Group the updates for ``sources`` into one delivery per calendar month of arrival, oldest first.

    Each label combines the month with a fingerprint of its updates. A month that receives more updates after being
    applied therefore gets a new label and is reapplied; updates that were already merged have no effect.
    """
    feeds = {source: normalize_updates(dataset, source) for source in sources}
    month = trunc(to_date(RECEIVED_AT), "month")
    update_hashes = union_by_name(
        updates.select(
            month.alias("month"),
            xxhash64(lit(source), UPDATE_ID).cast("decimal(20,0)").alias("mark"),
        )
        for source, updates in feeds.items()
    )
    monthly_fingerprints = (
        update_hashes.groupBy("month").agg(F.sum("mark").alias("fingerprint")).collect()
    )
    return [
        Delivery(
            f"{month_start:%Y-%m}.{int(fingerprint) % 2**64:016x}",
            {
                source: updates.where(month == month_start)
                for source, updates in feeds.items()
            },
        )
        for month_start, fingerprint in sorted(monthly_fingerprints)
    ]
