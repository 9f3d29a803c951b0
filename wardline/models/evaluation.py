"""Evaluation metrics for binary classifiers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, log, try_divide, when

from wardline.operators.ordering import with_running_total

# Probabilities are clipped to this minimum, so one confidently wrong prediction cannot make the log loss infinite.
_MIN_PROBABILITY = 1e-15


def evaluate_scores(
    df: DataFrame,
    label_col: str,
    probabilities: Sequence[str],
    rankings: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Return one row per score column with its exact ROC AUC and, for ``probabilities``, its log loss.

    AUC is the probability that a positive outranks a negative, with ties counting half. It is computed from a running
    total of negatives over the distinct scores, which avoids both pairwise comparison and binning.
    """
    weighted_df = df.withColumn("_share", col(weight) if weight else lit(1.0))
    scores = weighted_df.unpivot(
        [label_col, "_share"], [*probabilities, *rankings], "scorer", "_score"
    )
    counts_by_score = scores.groupBy("scorer", "_score").agg(
        F.sum(col("_share") * col(label_col)).alias("positives"),
        F.sum(col("_share") * (1 - col(label_col))).alias("negatives"),
    )
    score = col("_score")
    positives = col("positives")
    negatives = col("negatives")
    concordant_pairs = positives * (col("negatives_so_far") - negatives / 2)
    positive_loss, negative_loss = (
        -log(greatest(p, lit(_MIN_PROBABILITY))) for p in (score, 1 - score)
    )
    log_loss = F.sum(positives * positive_loss + negatives * negative_loss) / F.sum(
        positives + negatives
    )
    return (
        with_running_total(
            counts_by_score, ["scorer"], ["_score"], negatives, "negatives_so_far"
        )
        .groupBy("scorer")
        .agg(
            F.sum(positives + negatives).cast("bigint").alias("rows"),
            try_divide(
                F.sum(concordant_pairs), F.sum(positives) * F.sum(negatives)
            ).alias("area_under_roc"),
            when(col("scorer").isin(*probabilities), log_loss).alias("log_loss"),
        )
    )
