"""Parquet storage for a tokenized corpus: one row per document, with its token IDs in an array column.

Files, row groups and pages are all ordered by ``doc_id``, and Parquet statistics and page indexes record their ranges.
Queries for a few documents, a range of the token stream, or only the lengths can therefore skip all other data.

``tokens`` has one file per shard and uses shard-local offsets, so all shards can be written in parallel. ``shards``
records each shard's starting offset in the global token stream.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    greatest,
    least,
    lit,
    spark_partition_id,
    struct,
)

from wardline.errors import ConfigurationError
from wardline.llm import ragged
from wardline.llm.corpus import ROW_KEY, select_keyed_text
from wardline.llm.vocabularies import JsonVocabulary, tokenizer_input
from wardline.llm.workers import map_batches
from wardline.sources import files

_TOKENS_SCHEMA = (
    "doc_id bigint, shard int, begin bigint, end bigint, token_ids array<int>"
)
_SHARDS_SCHEMA = "shard int, n_docs bigint, n_tokens bigint, base bigint"


@dataclass(frozen=True)
class ParquetLayout:
    """Encoding, sizing and compression settings for the Parquet files.

    ``dictionary`` encoding bit-packs token IDs to the width needed for a row group's distinct IDs. ``delta`` encoding
    packs the differences between consecutive IDs, and lets a page be decoded without reading a dictionary first.
    """

    encoding: Literal["dictionary", "delta"] = "dictionary"
    row_group_bytes: int = 32 * 2**20
    page_bytes: int = 256 * 2**10
    page_rows: int = 256
    compression: str = "zstd"

    def writer_options(self) -> dict[str, str | int | bool]:
        """Return the options for Spark's Parquet writer."""
        return {
            "compression": self.compression,
            # Parquet v2 delta-encodes integers when dictionary encoding is disabled.
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": False,
            "parquet.enable.dictionary#token_ids.list.element": {
                "dictionary": True,
                "delta": False,
            }[self.encoding],
            "parquet.dictionary.page.size": 2 * 2**20,
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            # Rows are large and vary in size, so check the page size frequently.
            "parquet.page.size.row.check.min": 8,
            "parquet.page.size.row.check.max": 128,
        }


@dataclass(frozen=True)
class TokenStore:
    """Reads and writes a tokenized corpus under ``folder``."""

    spark: SparkSession
    folder: str

    def write(
        self,
        docs: DataFrame,
        vocabulary_path: str | Path,
        eos_id: int,
        layout: ParquetLayout = ParquetLayout(),
    ) -> None:
        """Tokenize each full text with a ``.json`` vocabulary, append ``eos_id``, and write in ``doc_id`` order.

        A null or empty text produces only ``eos_id``. All rows are written: duplicate IDs are ordered by text hash and
        null IDs sort last. Other columns are ignored, and empty input produces an empty store. The store is
        write-once; raises ``ConfigurationError`` if the folder already contains one.
        """
        if files.exists(self.spark, f"{self.folder}/tokens"):
            raise ConfigurationError(
                f"{self.folder} already holds tokens. Use a new folder."
            )
        vocabulary = self.spark.sparkContext.broadcast(JsonVocabulary(vocabulary_path))

        def encode_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            shard = TaskContext.get().partitionId()
            tokens_written = 0
            for batch in batches:
                ids, offsets = vocabulary.value.cache.encode(
                    *vocabulary.value.split(batch["text"])
                )
                ids = np.insert(ids, offsets[1:], eos_id)
                offsets = offsets + np.arange(len(offsets))
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"].cast(pa.int64()),
                        "shard": np.full(len(batch), shard, np.int32),
                        "begin": tokens_written + offsets[:-1],
                        "end": tokens_written + offsets[1:],
                        "token_ids": ragged.to_list_array(ids, offsets),
                    }
                )
                tokens_written += len(ids)

        # Include the input partition ID so that range partitioning can split even identical rows.
        partitioned = (
            select_keyed_text(docs)
            .withColumn("origin", spark_partition_id())
            .repartitionByRange(*ROW_KEY, "origin")
        )
        ordered = partitioned.sortWithinPartitions(*ROW_KEY).select(
            "doc_id", tokenizer_input().alias("text")
        )
        map_batches(ordered, encode_batches, _TOKENS_SCHEMA).write.options(
            **layout.writer_options()
        ).parquet(f"{self.folder}/tokens")

        shard_sizes = (
            self._tokens()
            .groupBy("shard")
            .agg(count("*").alias("n_docs"), F.max("end").alias("n_tokens"))
        )
        base_offset = F.sum("n_tokens").over(Window.orderBy("shard")) - col("n_tokens")
        shard_sizes.withColumn("base", base_offset).write.parquet(
            f"{self.folder}/shards"
        )

    def shards(self) -> DataFrame:
        """Return one row per file: ``shard``, ``n_docs``, ``n_tokens`` and ``base`` (its global token offset)."""
        return self.spark.read.schema(_SHARDS_SCHEMA).parquet(f"{self.folder}/shards")

    def documents(self) -> DataFrame:
        """Return each document's ``doc_id``, ``start`` (its global token offset), ``n_tokens`` and ``token_ids``.

        Filters on ``doc_id`` prune row groups and pages, and ``token_ids`` is only read when selected.
        """
        return self._placed(self._tokens())

    def stretch(self, start: int, stop: int) -> DataFrame:
        """Return the ``documents`` rows that overlap the global token range ``[start, stop)``, trimmed to that range."""
        base_offset = col("base")
        overlapping_shards = self.shards().where(
            (base_offset < stop) & (base_offset + col("n_tokens") > start)
        )
        first, last = overlapping_shards.agg(
            F.min(struct("shard", "base")), F.max(struct("shard", "base"))
        ).first()
        if first is None or start >= stop:
            return self.documents().where(lit(False))
        shard = col("shard")
        after_start = (shard > first.shard) | (
            (shard == first.shard) & (col("end") > start - first.base)
        )
        before_stop = (shard < last.shard) | (
            (shard == last.shard) & (col("begin") < stop - last.base)
        )
        slice_start = greatest("start", lit(start))
        slice_length = least(col("start") + col("n_tokens"), lit(stop)) - slice_start
        ids = F.slice(
            "token_ids",
            (slice_start - col("start") + 1).cast("int"),
            slice_length.cast("int"),
        )
        overlapping_docs = self._placed(self._tokens().where(after_start & before_stop))
        return overlapping_docs.withColumns(
            {"start": slice_start, "n_tokens": slice_length, "token_ids": ids}
        )

    def _tokens(self) -> DataFrame:
        return self.spark.read.schema(_TOKENS_SCHEMA).parquet(f"{self.folder}/tokens")

    def _placed(self, tokens: DataFrame) -> DataFrame:
        start = col("base") + col("begin")
        length = col("end") - col("begin")
        joined = tokens.join(broadcast(self.shards().select("shard", "base")), "shard")
        return joined.select(
            "doc_id", start.alias("start"), length.alias("n_tokens"), "token_ids"
        )
