"""Update feeds: the corrections, deletes and late-arriving rows that follow an extract."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline import columns as c
from wardline.operators.changes import (
    IS_DELETED,
    UPDATE_ID,
    apply_changes,
    get_latest_per_key,
)
from wardline.sources.dataset import Dataset
from wardline.sources.dictionary import ENCOUNTERS, MEDICATIONS, PATIENTS
from wardline.sources.typed import parse_raw_table, typed_column

RECEIVED_AT = "received_at"


@dataclass(frozen=True)
class UpdateFeed:
    """A source's update table and the standard columns that form its merge key."""

    table: str
    key: list[str]


UPDATE_FEEDS = {
    PATIENTS: UpdateFeed("patient_updates", [c.PATIENT_ID]),
    ENCOUNTERS: UpdateFeed("encounter_updates", [c.ENCOUNTER_ID]),
    MEDICATIONS: UpdateFeed("medication_updates", c.MEDICATION_KEY),
}


def with_updates(dataset: Dataset) -> Dataset:
    """Return the dataset with all updates applied. Tables without a feed and columns not in a feed are unchanged."""

    def load_updated_table(name: str) -> DataFrame | None:
        raw_df = dataset.find(name)
        updates_df = (
            dataset.find(UPDATE_FEEDS[name].table) if name in UPDATE_FEEDS else None
        )
        if raw_df is None or updates_df is None:
            return raw_df
        key = {
            f"_key_{column}": typed_column(name, column)
            for column in UPDATE_FEEDS[name].key
        }
        raw_df, latest_df = raw_df.withColumns(key), get_latest_per_key(
            updates_df.withColumns(key), list(key), UPDATE_ID
        )
        if missing_columns := [
            column for column in raw_df.columns if column not in latest_df.columns
        ]:
            # The right side is unique on the join key, so Spark eliminates the join if a job never reads these columns.
            existing_df = raw_df.groupBy(*key).agg(
                *(F.max(column).alias(column) for column in missing_columns)
            )
            latest_df = latest_df.join(existing_df, list(key), "left")
        return apply_changes(raw_df, latest_df, list(key)).drop(*key)

    return Dataset(load_updated_table)


def normalize_updates(dataset: Dataset, name: str) -> DataFrame:
    """Return a source's updates as normalized rows, each with its update ID, arrival time and delete flag."""
    return parse_raw_table(
        dataset.table(UPDATE_FEEDS[name].table),
        name,
        keep=(UPDATE_ID, RECEIVED_AT, IS_DELETED),
    )
