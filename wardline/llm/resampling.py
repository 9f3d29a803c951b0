"""Select documents that resemble a target corpus using importance resampling (Xie et al., 2023).

A generative bag-of-n-grams model over hashed unigrams and bigrams is fitted to each of the target and raw corpora. A
document's importance weight is its likelihood ratio under the two models. Adding Gumbel noise to the log weights and
keeping the top k samples k documents without replacement, each in proportion to its weight.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, log, shiftrightunsigned, xxhash64

from wardline.llm.corpus import ROW_KEY, select_keyed_text, pack_rows, staged
from wardline.llm.words import VERBATIM, WordBatch, top_bits
from wardline.llm.workers import make_arrow_udf, count_slots
from wardline.operators.ordering import with_running_total
from wardline.sources.scratch import stage


@staged
def importance_ranking(
    docs: DataFrame, target: DataFrame, slot_bits: int = 16, seed: int = 0
) -> DataFrame:
    """Return ``doc_id``, ``log_weight``, ``draw`` (the 1-based sampling order) and ``ROW_KEY`` for each input row.

    Each model is fitted on the full text of all its documents, hashed into ``2 ** slot_bits`` slots. Case and
    punctuation are preserved because they are strong quality signals. Sampling is deterministic for a given seed.

    The log weight is 0 for null or empty text, and for all rows if the target is empty. Identical texts with different
    ids get independent noise, and duplicate rows get consecutive ``draw`` values. Other columns are ignored. Empty
    input produces an empty result.
    """

    def count_ngrams(df: DataFrame) -> np.ndarray:
        return count_slots(
            df, lambda column: _hash_ngrams(column, slot_bits)[1], 2**slot_bits
        )

    log_ratios_bc = docs.sparkSession.sparkContext.broadcast(
        log_ratios(count_ngrams(target), count_ngrams(docs))
    )

    def compute_log_weights(texts: pa.Array) -> pa.Array:
        text_indices, slots = _hash_ngrams(texts, slot_bits)
        return pa.array(
            np.bincount(text_indices, log_ratios_bc.value[slots], len(texts)),
            pa.float64(),
        )

    log_weight = make_arrow_udf(docs.sparkSession, compute_log_weights, "double")(
        "text"
    )
    weighted_df = stage(
        select_keyed_text(docs).select(
            "doc_id", log_weight.alias("log_weight"), *ROW_KEY
        )
    )
    # Derive the noise from a hash of the row key so that task retries are deterministic.
    uniform = (shiftrightunsigned(xxhash64(lit(seed), *ROW_KEY), 12) + 0.5) / 2.0**52
    perturbed_df = weighted_df.withColumns(
        {"race": lit(0), "arrival": log(-log(uniform)) - col("log_weight")}
    )
    ranked_df = with_running_total(
        perturbed_df, ["race"], ["arrival", *ROW_KEY], lit(1), "draw"
    )
    return ranked_df.select("doc_id", "log_weight", "draw", *ROW_KEY)


def resample(
    docs: DataFrame, target: DataFrame, k: int, slot_bits: int = 16, seed: int = 0
) -> DataFrame:
    """Return the top ``k`` rows by ``importance_ranking`` with all columns. Duplicates are kept or dropped together."""
    sampled_df = importance_ranking(docs, target, slot_bits, seed).where(
        col("draw") <= k
    )
    return pack_rows(docs).join(sampled_df, ROW_KEY, "left_semi").select("row.*")


def log_ratios(target_counts: np.ndarray, raw_counts: np.ndarray) -> np.ndarray:
    """Return the log ratio of target to raw probability for each slot.

    The raw model uses add-one smoothing. The target model adds the same total pseudocount, distributed according to the
    raw model, so that a slot with no evidence from the target has little effect on the weight.
    """
    raw_probs = (raw_counts + 1) / (raw_counts.sum() + len(raw_counts))
    target_probs = (target_counts + len(raw_counts) * raw_probs) / (
        target_counts.sum() + len(raw_counts)
    )
    return np.log(target_probs / raw_probs)


def _hash_ngrams(texts: pa.Array, slot_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash slot of every unigram and bigram."""
    words = WordBatch(texts, VERBATIM)
    has_next_word = words.room > 1
    hashes = np.append(words.hashes, words.shingles(2)[has_next_word])
    return np.append(words.owner, words.owner[has_next_word]), top_bits(
        hashes, slot_bits
    )
