"""Pipeline that cleans, deduplicates and tokenizes raw documents for training.

Each stage consumes the output of the previous one, and all but the last preserve the input schema. The corpus
directory also contains the ``labels`` used to train the toxicity model and the ``benchmark`` used for decontamination.

Every stage accepts null ids and texts, duplicate rows, extra columns of any name and empty input. See the underlying
operator for how each case is handled.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct, when

from wardline.llm.byte_bpe import encode_texts
from wardline.llm.corpus import staged
from wardline.llm.decontamination import drop_contaminated
from wardline.llm.jobs import (
    ENCODING_VOCABULARY,
    TOXICITY_THRESHOLD,
    read_table,
    toxicity_model,
)
from wardline.llm.line_dedup import dedup_lines
from wardline.llm.near_duplicates import drop_near_duplicates
from wardline.llm.toxicity import drop_toxic
from wardline.llm.vocabularies import resolve_vocabulary_path


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity model trained on ``sf_dir``. Identical texts get the same prediction."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir), TOXICITY_THRESHOLD)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines that also occur in a document with a smaller ``doc_id``, and update ``n_chars`` if present.

    Rows are never dropped, even if all their lines are. Rows with no lines removed, including null texts, are unchanged.
    """
    deduped = dedup_lines(docs.select("doc_id", "text", struct("*").alias("row")))
    updated_row = col("row").withField("text", col("kept_text"))
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField(
            "n_chars", length("kept_text").cast(docs.schema["n_chars"].dataType)
        )
    return deduped.withColumn(
        "row", when(col("n_dropped") > 0, updated_row).otherwise(col("row"))
    ).select("row.*")


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row (smallest ``doc_id``) per cluster of exact and near duplicates. Null text is treated as empty."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item, or a shorter item in full."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with byte-level BPE ``token_ids`` and their count ``n_tokens``. Null text yields no tokens."""
    encoded = encode_texts(docs, resolve_vocabulary_path(ENCODING_VOCABULARY))
    return encoded.withColumn("n_tokens", size("token_ids").cast("bigint")).drop("text")


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each result in shared scratch storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage_fn in STAGES:
        docs = staged(lambda df, stage_fn=stage_fn: stage_fn(spark, df, sf_dir))(docs)
    return docs
