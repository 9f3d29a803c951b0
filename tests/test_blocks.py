"""Tests that singleton blocking keys are pruned before the shuffle and that all shared keys are preserved."""

import random
from collections import Counter
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import col, spark_partition_id

from tests.support import assert_same_rows, table
from wardline.models import linkage, spelling
from wardline.operators import blocks
from wardline.session import session_settings


@pytest.mark.parametrize("at_a_time", [150, blocks.KEYS_AT_A_TIME])
def test_block_split_across_partitions_preserves_shared_keys(
    spark, monkeypatch, at_a_time
):
    monkeypatch.setattr(blocks, "KEYS_AT_A_TIME", at_a_time)
    rng, rows = random.Random(3), []
    for row_id in range(1500):
        block = rng.randrange(1, 300) if row_id % 3 else 0
        keys = [
            block * 1000 + rng.randrange(60 if block else 1000)
            for _ in range(rng.randrange(4))
        ]
        rows.append((row_id, block, [None] * (row_id % 2) + keys))
    all_entries = {
        (row, block, position, key)
        for row, block, keys in rows
        for position, key in enumerate(keys)
        if key is not None
    }
    key_counts = Counter(key for *_, key in all_entries)
    shared_entries = {entry for entry in all_entries if key_counts[entry[-1]] > 1}

    spark_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "25",
    }
    with session_settings(spark, spark_conf):
        input_df = table(spark, rows, "row int, block int, keys array<bigint>")
        exploded_df = blocks.explode_blocking_keys(input_df, col("block"), col("keys"))
        result_rows = exploded_df.select(
            "row", "block", "position", "key", spark_partition_id()
        ).collect()
    actual_entries = {row[:4] for row in result_rows}
    assert shared_entries <= actual_entries <= all_entries and len(
        actual_entries
    ) == len(result_rows)
    assert len({row[-1] for row in result_rows if row.block == 0}) > 1
    singleton_entries = {
        entry for entry in all_entries - shared_entries if entry[1] != 0
    }
    assert len(actual_entries & singleton_entries) < len(singleton_entries) / 4


def test_linkage_prunes_most_blocking_keys_for_unmatched_patients(
    spark, deliver, monkeypatch
):
    """Each synthetic patient has 127 rule keys and about 50 spelling variants."""
    rng, row_counts = random.Random(5), []
    name_columns = ("first_name", "last_name", "birthplace", "city")
    patients = [
        {"id": str(i), "birthdate": str(date(1980, 1, 1) + timedelta(days=i))}
        | {
            column: "".join(rng.choices("bdfgklmnprstaeiou", k=9))
            for column in name_columns
        }
        for i in range(500)
    ]
    original_keys = linkage._keys
    original_star_edges = spelling.star_edges

    def record_row_count(df):
        row_counts.append(df.count())
        return df

    monkeypatch.setattr(
        linkage, "_keys", lambda *args: record_row_count(original_keys(*args))
    )
    monkeypatch.setattr(
        spelling,
        "star_edges",
        lambda variants, group: original_star_edges(record_row_count(variants), group),
    )
    linked_df = linkage.fuzzy_patient_linkage(
        spark, deliver(raw_patients=patients)
    ).select("patient_id", "person_id")
    assert_same_rows(
        linked_df.collect(), [(patient["id"], patient["id"]) for patient in patients]
    )
    assert len(row_counts) == 3 and max(row_counts) < 3 * len(patients)
