"""Blocking to find rows that share a key, where each row has many keys and most keys are unique to one row."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import posexplode, xxhash64
from pyspark.sql.types import ArrayType, LongType

from wardline.functions.logic import all_not_null

# Approximate number of keys a task compares per chunk. Bounds memory without affecting which shared keys are found.
KEYS_AT_A_TIME = 2**20


def explode_blocking_keys(df: DataFrame, block_id: Column, keys: Column) -> DataFrame:
    """Explode the non-null elements of the ``keys`` array into ``position`` and ``key``, pruning most singleton keys.

    Keys are integers. Rows that share a key must have the same ``block_id``, a non-null integer. Rows are shuffled once
    by block, and keys are only computed after the shuffle. A large block is split across tasks, none of which can tell
    whether a key is a singleton, so all keys are retained for any block that may have been split.
    """
    chunk_size = KEYS_AT_A_TIME

    def nullify_singleton_keys(batches: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        table = pa.Table.from_batches(batches)
        block_ids = table["_block"].to_numpy()
        key_lists = table["_keys"].combine_chunks()
        is_boundary_block = (block_ids == block_ids[0]) | (block_ids == block_ids[-1])
        flat_keys = key_lists.flatten()
        is_duplicate = (
            flat_keys.fill_null(0).to_pandas().duplicated(keep=False).to_numpy()
        )
        masked_keys = pc.if_else(
            is_duplicate
            | is_boundary_block[pc.list_parent_indices(key_lists).to_numpy()],
            flat_keys,
            None,
        )
        masked_lists = pa.ListArray.from_arrays(key_lists.offsets, masked_keys)
        return (
            table.drop_columns("_keys")
            .append_column("_keys", masked_lists)
            .to_batches()
        )

    def process_in_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffer_size = [], 0
        for batch in filter(len, batches):
            buffer.append(batch)
            buffer_size += len(batch) + len(batch["_keys"].values)
            if buffer_size >= chunk_size:
                yield from nullify_singleton_keys(buffer)
                buffer, buffer_size = [], 0
        if buffer:
            yield from nullify_singleton_keys(buffer)

    blocked_df = df.withColumn("_block", block_id)
    sorted_df = blocked_df.repartitionByRange(
        "_block", xxhash64(*df.columns)
    ).sortWithinPartitions("_block")
    schema = blocked_df.schema.toNullable().add("_keys", ArrayType(LongType()))
    masked_df = sorted_df.withColumn("_keys", keys.cast("array<bigint>")).mapInArrow(
        process_in_chunks, schema
    )
    return masked_df.select(
        *df.columns, posexplode("_keys").alias("position", "key")
    ).where(all_not_null("key"))
