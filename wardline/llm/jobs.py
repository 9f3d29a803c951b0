"""Jobs that run each operator with production settings on the full tables in a corpus folder.

The folder contains these Parquet tables: ``documents`` (doc_id, text), ``labels`` (doc_id, quality, toxic) for a subset
of the documents, ``benchmark`` (item_id, text) and ``embeddings`` (vec_id, embedding). When an operator produces long
texts or lists, its job returns digests so that runs can be compared without storing their full output.
"""

import zlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    avg,
    coalesce,
    col,
    crc32,
    expr,
    lit,
    octet_length,
    sha2,
    size,
)

from wardline.llm.byte_bpe import pack_ids, round_trip
from wardline.llm.corpus import sample_texts, text_or_empty
from wardline.llm.decontamination import mark_contamination
from wardline.llm.line_dedup import dedup_lines
from wardline.llm.near_duplicates import near_duplicate_classes
from wardline.llm.neighbours import nearest_neighbours
from wardline.llm.resampling import importance_ranking
from wardline.llm.substring_dedup import dedup_substrings
from wardline.llm.token_counts import count_tokens
from wardline.llm.token_store import TokenStore
from wardline.llm.toxicity import (
    ToxicityModel,
    score_toxicity,
    estimate_toxic_prior,
    train_toxicity,
)
from wardline.llm.vocabularies import resolve_vocabulary_path
from wardline.llm.workers import make_arrow_udf
from wardline.sources.outputs import resolve_output_folder
from wardline.sources.scratch import scratch_scope

TOXICITY_THRESHOLD = 0.7
CONTEXT_TOKENS = 1024
END_OF_DOCUMENT = 2
COUNTING_VOCABULARY = "byte_bpe_50k.json"
ENCODING_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
STORAGE_VOCABULARY = "word_bpe_49k.json"


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity ``score``, ``predicted`` label and whether it was ``held_out`` from training."""
    scored = score_toxicity(
        read_table(spark, folder, "documents"), toxicity_model(spark, folder)
    )
    predicted = (col("toxicity") >= TOXICITY_THRESHOLD).cast("int")
    return scored.select("doc_id", _is_held_out(), "toxicity", predicted).toDF(
        "doc_id", "held_out", "score", "predicted"
    )


def quality_selection(
    spark: SparkSession, folder: str, max_target_docs: int = 100_000
) -> DataFrame:
    """Return each document's importance weight relative to text labelled high quality, and whether it is ``selected``.

    The sampling fraction equals the fraction of positive quality labels. Without labels, all documents are selected. The
    raw text model is fitted on all documents, and the target model on at most ``max_target_docs`` high-quality ones.
    """
    docs = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels")
    sample_fraction = labels.agg(coalesce(avg("quality"), lit(1.0))).first()[0]
    ranking = importance_ranking(
        docs, sample_texts(docs, labels.where("quality = 1"), max_target_docs)
    )
    selected = col("draw") <= round(sample_fraction * ranking.count())
    return ranking.select("doc_id", "log_weight", "draw", selected.alias("selected"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words covered by ten-word benchmark passages, with a count and digest of the matched items."""
    marked = mark_contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    return marked.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate class, identified by the smallest ``doc_id`` in the class."""
    classes = near_duplicate_classes(read_table(spark, folder, "documents"))
    return classes.select("doc_id", "class_id", "class_size", "is_representative")


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Drop lines seen in earlier documents, and return each document's line counts and a digest of the remaining text."""
    deduped = dedup_lines(read_table(spark, folder, "documents"))
    return deduped.select(
        "doc_id", "n_lines", "n_dropped", sha2("kept_text", 256).alias("kept_sha256")
    )


def token_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's size in bytes and tokens, and whether it exceeds the context length."""
    token_counts = count_tokens(
        read_table(spark, folder, "documents"),
        resolve_vocabulary_path(COUNTING_VOCABULARY),
    )
    n_bytes = octet_length(text_or_empty()).cast("bigint")
    over_limit = col("n_tokens") > CONTEXT_TOKENS
    return token_counts.select(
        "doc_id", n_bytes.alias("n_bytes"), "n_tokens", over_limit.alias("over_limit")
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Drop 50-word passages seen in earlier documents, and return word counts and a digest of each remaining text."""
    deduped = dedup_substrings(read_table(spark, folder, "documents"))
    return deduped.select(
        "doc_id", "n_words", "n_removed", sha2("kept_text", 256).alias("kept_sha256")
    )


def encoding_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Return digests of each document's byte-level BPE token ids and of the decoded bytes."""
    return round_trip(
        read_table(spark, folder, "documents"),
        resolve_vocabulary_path(ENCODING_VOCABULARY),
    ).select(
        "doc_id",
        expr("length(packed_ids) div 4").alias("n_tokens"),
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for each vector whose ``vec_id`` is a multiple of 20."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest_neighbours(vectors.where("vec_id % 20 = 0"), vectors, k=20)


def stored_tokens(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the corpus to a token store, then read back each document's offset, token count and checksum."""
    store = TokenStore(spark, resolve_output_folder(spark, output))
    store.write(
        read_table(spark, folder, "documents"),
        resolve_vocabulary_path(STORAGE_VOCABULARY),
        END_OF_DOCUMENT,
    )
    checksum = make_arrow_udf(spark, _compute_checksums, "bigint")("token_ids")
    return store.documents().select(
        "doc_id", "start", "n_tokens", checksum.alias("ids_crc32")
    )


def toxicity_model(spark: SparkSession, folder: str) -> ToxicityModel:
    """Train on the two thirds of the documents outside the holdout set. Non-toxic labels only set the class prior."""
    docs, labels = (
        read_table(spark, folder, name).where(~_is_held_out())
        for name in ("documents", "labels")
    )
    with scratch_scope():
        groups = near_duplicate_classes(docs)
        return train_toxicity(
            docs,
            labels.where("toxic = 1"),
            estimate_toxic_prior(labels, groups),
            groups=groups,
        )


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the named Parquet table from a corpus folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)


def _compute_checksums(id_lists: pa.ListArray) -> pa.Array:
    return pa.array(map(zlib.crc32, pack_ids(id_lists).to_pylist()), pa.int64())
