"""Top-k maximum inner product search using multiprobe locality-sensitive hashing (LSH) and exact reranking.

Vectors are hash-partitioned by id into shards, and queries into blocks, both of bounded size. Each task builds the hash
tables for one shard and probes them with one block. This spreads skewed buckets over all shards and shuffles only each
shard's top k instead of every candidate. All shards use the same hash functions, so the result does not depend on the
number of shards.
"""

import math
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    sqrt,
    xxhash64,
)

from wardline.llm.corpus import staged
from wardline.llm.stable_hashing import HashFamily, HashTables
from wardline.llm.workers import prepare_workers
from wardline.sources.inline import inline_table
from wardline.sources.scratch import stage

_RESULT_SCHEMA = "query_id bigint, rank int, vec_id bigint, score double"


@dataclass(frozen=True)
class SearchSettings:
    """Settings for the LSH index and for partitioning the search.

    The index is tuned to ``recall`` on at most ``sample_vectors`` vectors and ``sample_queries`` queries, then built on
    all vectors. Neighbours in the full dataset are closer than those in a sample, so recall is at least as high.
    """

    recall: float = 0.97
    tables: int = 32
    projections: int = 10
    sample_vectors: int = 16_384
    sample_queries: int = 256
    shard_vectors: int = 32_768
    block_queries: int = 16_384
    seed: int = 0


@staged
def nearest_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    settings: SearchSettings = SearchSettings(),
    exact: bool = False,
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of each query.

    Both inputs need ``vec_id`` and ``embedding`` columns. Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and
    ``score``, the double-precision inner product. Ties go to the smaller id, and a vector with the query's own id is
    excluded. Queries with fewer than ``k`` candidates fall back to brute-force search; ``exact`` forces it for all.

    Rows are dropped if the id is null, or if the embedding is null, all zeros, contains non-finite values or differs
    from the most common dimension in ``vectors``. Rows are deduplicated by id, keeping the smallest embedding. Other
    columns are ignored. The result is empty if either input is empty.
    """
    vectors = stage(_clean_vectors(vectors))
    dimension = size("embedding")
    squared_norm = aggregate("embedding", lit(0.0), lambda acc, x: acc + x * x)
    radius = sqrt(F.max(squared_norm)).alias("radius")
    dimension_stats_df = vectors.groupBy(dimension.alias("length")).agg(
        count("*").alias("n"), radius
    )
    stats = dimension_stats_df.orderBy(desc("n"), "length").first()
    if stats is None:
        return inline_table(vectors.sparkSession, [], _RESULT_SCHEMA)
    queries = stage(_clean_vectors(queries).where(dimension == stats.length))
    vectors = vectors.where(dimension == stats.length)
    if exact or queries.isEmpty():
        return _search_shards(queries, vectors, k, settings, None)

    untuned = HashFamily.random(
        stats.length, stats.radius, settings.tables, settings.projections, settings.seed
    )
    results_df = stage(
        _search_shards(
            queries,
            vectors,
            k,
            settings,
            _tune_hash_family(untuned, queries, vectors, k, settings),
        )
    )
    complete_ids_df = results_df.where(col("rank") == k).select("query_id")
    fallback_df = stage(
        queries.join(complete_ids_df.toDF("vec_id"), "vec_id", "left_anti")
    )
    if fallback_df.isEmpty():
        return results_df
    return results_df.join(complete_ids_df, "query_id", "left_semi").unionByName(
        _search_shards(fallback_df, vectors, k, settings, None)
    )


def measure_recall(results_df: DataFrame, ground_truth_df: DataFrame) -> float:
    """Return the recall of a search against the results of an ``exact`` search, or 1 if the ground truth is empty."""
    join_keys = ["query_id", "vec_id"]
    num_expected = ground_truth_df.count()
    return (
        ground_truth_df.join(
            results_df.select(*join_keys), join_keys, "left_semi"
        ).count()
        / num_expected
        if num_expected
        else 1.0
    )


def _clean_vectors(df: DataFrame) -> DataFrame:
    typed_df = df.select(
        col("vec_id").cast("bigint"), col("embedding").cast("array<double>")
    )
    is_finite = forall("embedding", lambda x: F.abs(x) < math.inf)
    valid_df = typed_df.where(
        col("vec_id").isNotNull() & is_finite & exists("embedding", lambda x: x != 0)
    )
    return valid_df.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def _tune_hash_family(
    family: HashFamily,
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    settings: SearchSettings,
) -> HashFamily:
    def collect_sample(df: DataFrame, limit: int) -> tuple[np.ndarray, np.ndarray]:
        return _to_matrix(
            df.orderBy(xxhash64(lit(settings.seed), "vec_id")).limit(limit).toArrow()
        )

    (query_ids, query_matrix), (ids, vector_matrix) = collect_sample(
        queries, settings.sample_queries
    ), collect_sample(vectors, settings.sample_vectors)
    neighbour_indices = [
        _rerank(query, vector_matrix, ids, np.flatnonzero(ids != query_id), k)[0]
        for query_id, query in zip(query_ids, query_matrix)
    ]
    return family.tuned(
        query_matrix,
        [vector_matrix[indices] for indices in neighbour_indices],
        settings.recall,
    )


def _search_shards(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    settings: SearchSettings,
    family: HashFamily | None,
) -> DataFrame:
    """Search every shard with every query block, using LSH if ``family`` is given and brute force otherwise."""

    def search_shard(block: pa.Table, shard: pa.Table) -> pa.Table:
        results = {
            "query_id": [np.empty(0, np.int64)],
            "vec_id": [np.empty(0, np.int64)],
            "score": [np.empty(0)],
        }
        if len(block) and len(shard):
            (query_ids, query_matrix), (ids, vector_matrix) = _to_matrix(
                block
            ), _to_matrix(shard)
            candidates = (
                HashTables(family, vector_matrix).candidates(query_matrix)
                if family
                else repeat(np.arange(len(ids)))
            )
            for query_id, query, indices in zip(query_ids, query_matrix, candidates):
                top_k, scores = _rerank(
                    query, vector_matrix, ids, indices[ids[indices] != query_id], k
                )
                for column, values in zip(
                    results.values(),
                    (np.full(len(top_k), query_id), ids[top_k], scores),
                ):
                    column.append(values)
        return pa.table(
            {name: np.concatenate(chunks) for name, chunks in results.items()}
        )

    def hash_partition_id(num_partitions: int) -> Column:
        return pmod(F.hash("vec_id"), lit(num_partitions))

    def explode_partition_ids(num_partitions: int) -> Column:
        return explode(sequence(lit(0), lit(num_partitions - 1)))

    spark = vectors.sparkSession
    prepare_workers(spark)
    num_shards = math.ceil(vectors.count() / settings.shard_vectors)
    num_blocks = math.ceil(
        max(
            queries.count() / settings.block_queries,
            spark.sparkContext.defaultParallelism / num_shards,
        )
    )
    num_tasks = min(
        num_blocks * num_shards, 100 * spark.sparkContext.defaultParallelism
    )

    def group_by_block_and_shard(
        df: DataFrame, block: Column, shard: Column
    ) -> GroupedData:
        keyed_df = df.withColumn("block", block).withColumn("shard", shard)
        task_id = pmod(
            col("block").cast("bigint") * num_shards + col("shard"), lit(num_tasks)
        ).cast("int")
        return (
            keyed_df.withColumn("task", task_id)
            .repartitionById(num_tasks, "task")
            .groupBy("task", "block", "shard")
        )

    cogrouped = group_by_block_and_shard(
        queries, hash_partition_id(num_blocks), explode_partition_ids(num_shards)
    ).cogroup(
        group_by_block_and_shard(
            vectors, explode_partition_ids(num_blocks), hash_partition_id(num_shards)
        )
    )
    shard_top_k_df = cogrouped.applyInArrow(
        search_shard, "query_id bigint, vec_id bigint, score double"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return shard_top_k_df.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).where(col("rank") <= k)


def _rerank(
    query: np.ndarray,
    vectors: np.ndarray,
    ids: np.ndarray,
    candidate_indices: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and scores of the top ``k`` candidates.

    Uses einsum because, unlike a matrix product, it gives identical vectors identical scores.
    """
    scores = np.einsum("ij,j->i", vectors.take(candidate_indices, axis=0), query)
    if len(candidate_indices) > k:
        meets_cutoff = scores >= np.partition(scores, -k)[-k]
        candidate_indices = candidate_indices[meets_cutoff]
        scores = scores[meets_cutoff]
    top_k = np.lexsort((ids[candidate_indices], -scores))[:k]
    return candidate_indices[top_k], scores[top_k]


def _to_matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return table["vec_id"].to_numpy(), table[
        "embedding"
    ].combine_chunks().flatten().to_numpy().reshape(len(table), -1)
