"""A toxicity classifier trained on confirmed toxic texts and unlabelled texts, with no labelled negatives.

The unlabelled data is a mixture with a known fraction of toxic text, the class prior. The risk on clean text can
therefore be estimated as the risk on unlabelled text minus the prior times the risk on toxic text. Overfitting drives
this estimate below zero, so it is clamped at zero: non-negative positive-unlabelled learning (Kiryo et al., 2017).

The model is linear in the log counts of hashed words and word prefixes. It uses only the text and scores it by its
most toxic passage, so abuse is not diluted in a long document and isolated words do not accumulate.

Each group of exact and near duplicates counts as one example. Otherwise, ordinary words in a heavily duplicated toxic
text would be learned as toxic, and the words of all other toxic texts would appear rare.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, struct

from wardline.errors import ConfigurationError
from wardline.llm import ragged
from wardline.llm.corpus import sample_texts, text_or_empty
from wardline.llm.near_duplicates import near_duplicate_classes
from wardline.llm.words import NORMALIZED, WordBatch, mix64, top_bits
from wardline.llm.workers import make_arrow_udf, count_slots
from wardline.sources.scratch import scratch_scope, stage

SLOT_BITS = 22
# Word prefixes of these byte lengths are also features, so the model generalizes to other forms of a word.
STEM_BYTES = (4, 5, 6, 7)
PASSAGE_WORDS = 256


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings. Uses at most ``max_toxic`` and ``max_unlabelled`` full texts, one per duplicate group."""

    max_toxic: int = 4_000
    max_unlabelled: int = 16_000
    min_z_score: float = 3.5
    steps: int = 400
    learning_rate: float = 0.1
    # Standard deviation of the Gaussian prior on the weights (L2 regularization).
    weight_deviation: float = 2.5


@dataclass(frozen=True)
class SparseMatrix:
    """A sparse matrix in row-ordered coordinate (COO) format. Supports ``matrix @ vector`` and ``vector @ matrix``."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    # Make NumPy defer to ``__rmatmul__`` for ``vector @ matrix``.
    __array_ufunc__ = None

    def __len__(self) -> int:
        return self.shape[0]

    def __matmul__(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * vector[self.columns], self.shape[0])

    def __rmatmul__(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.columns, self.values * vector[self.rows], self.shape[1])


Matrix = np.ndarray | SparseMatrix


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic regression model with one weight per hashed feature in ``slots``."""

    slots: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        return _sigmoid(
            _featurize_top_passages(texts, self.slots, self.weights) @ self.weights
            + self.bias
        )


def estimate_toxic_prior(labels: DataFrame, groups: DataFrame) -> float:
    """Estimate the toxic fraction of the labelled ``groups`` from ``near_duplicate_classes``.

    Each group counts once, using the mean of its documents' ``toxic`` labels. Returns 0 if no group is labelled.
    """
    labelled = groups.join(labels.select("doc_id", "toxic"), "doc_id")
    group_means = labelled.groupBy("class_id").agg(avg("toxic").alias("share"))
    # Cast to decimal so the result does not depend on summation order.
    return float(
        group_means.agg(avg(col("share").cast("decimal(13, 12)"))).first()[0] or 0
    )


def train_toxicity(
    docs: DataFrame,
    toxic_ids: DataFrame,
    prior: float,
    config: TrainingConfig = TrainingConfig(),
    groups: DataFrame | None = None,
) -> ToxicityModel:
    """Train a model with the documents in ``toxic_ids`` as positives and all ``docs`` as unlabelled examples.

    ``prior`` is the toxic fraction of ``docs``, counting each duplicate group once as in ``estimate_toxic_prior``.
    ``groups`` holds the ``near_duplicate_classes`` of ``docs`` and is computed if not provided.

    Null, duplicate and unknown IDs are ignored. If there are no toxic examples, including when the input is empty, the
    model predicts the prior for every text.
    """
    if not 0 <= prior <= 1:
        raise ConfigurationError("The class prior must lie between 0 and 1.")
    prior = float(np.clip(prior, 1e-6, 1 - 1e-6))
    with scratch_scope():
        groups = near_duplicate_classes(docs) if groups is None else groups
        confirmed_toxic = groups.join(toxic_ids.select("doc_id"), "doc_id", "left_semi")
        toxic = stage(
            sample_texts(docs, _deduplicate_by_group(confirmed_toxic), config.max_toxic)
        )
        unlabelled = stage(
            sample_texts(docs, _deduplicate_by_group(groups), config.max_unlabelled)
        )
        slots = _select_features(toxic, unlabelled, config)
        if len(slots) == 0:
            return ToxicityModel(slots, np.zeros(0), np.log(prior / (1 - prior)))
        feature_matrices = (
            _collect_passages(sample, slots) for sample in (toxic, unlabelled)
        )
        return ToxicityModel(
            slots, *fit_positive_unlabelled(*feature_matrices, prior, config)
        )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``toxicity`` column from 0 to 1, the score of each text's most toxic passage.

    Identical texts get identical scores regardless of ID. A null or empty text scores the same as one with no matching
    features. Other columns are preserved, and empty input produces empty output.
    """
    score_udf = make_arrow_udf(
        docs.sparkSession, lambda texts: pa.array(model.score(texts)), "double"
    )
    return docs.withColumn("toxicity", score_udf(text_or_empty()))


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float) -> DataFrame:
    """Return the rows that ``score_toxicity`` scores below ``threshold``, with all input columns unchanged."""
    packed = docs.select("text", struct("*").alias("row"))
    return (
        score_toxicity(packed, model).where(col("toxicity") < threshold).select("row.*")
    )


def fit_positive_unlabelled(
    positive: Matrix,
    unlabelled: Matrix,
    prior: float,
    config: TrainingConfig = TrainingConfig(),
) -> tuple[np.ndarray, float]:
    """Minimize the non-negative logistic risk with Adam, and return the non-negative weights and the bias."""
    params = np.append(np.zeros(positive.shape[1]), np.log(prior / (1 - prior)))
    first_moment, second_moment = np.zeros((2, len(params)))
    l2_penalty = prior / len(positive) / config.weight_deviation**2

    def compute_risk(features: Matrix, label: int) -> tuple[float, np.ndarray]:
        """Return the mean logistic loss and its gradient, assuming every row has ``label`` (1 or -1)."""
        margins = label * (features @ params[:-1] + params[-1])
        logit_grads = -label * _sigmoid(-margins) / len(features)
        return np.logaddexp(0, -margins).mean(), np.append(
            logit_grads @ features, logit_grads.sum()
        )

    for step in range(1, config.steps + 1):
        (mixture_risk, mixture_grad), (correction, correction_grad) = compute_risk(
            unlabelled, -1
        ), compute_risk(positive, -1)
        negative_risk = mixture_risk - prior * correction
        negative_grad = mixture_grad - prior * correction_grad
        # A risk estimate below zero indicates overfitting, so take a gradient ascent step on it instead.
        grad = (
            prior * compute_risk(positive, 1)[1] + negative_grad
            if negative_risk >= 0
            else -negative_grad
        )
        grad[:-1] += l2_penalty * params[:-1]
        first_moment = 0.9 * first_moment + 0.1 * grad
        second_moment = 0.999 * second_moment + 0.001 * grad**2
        learning_rate = config.learning_rate * (1 - step / config.steps)
        params -= (
            learning_rate
            * first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.999**step)) + 1e-8)
        )
        params[:-1] = np.maximum(params[:-1], 0)
    return params[:-1], float(params[-1])


def _deduplicate_by_group(members: DataFrame) -> DataFrame:
    """Return the minimum ``doc_id`` per group within ``members``, so a clean original never represents a toxic copy."""
    return members.groupBy("class_id").agg(F.min("doc_id").alias("doc_id"))


def _extract_features(words: WordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the position and hash slot of every word and word prefix."""
    lengths = words.ends - words.starts
    positions = [np.arange(len(words))]
    hashes = [words.hashes]
    prefixes = words.content.load(words.starts, lengths)
    for prefix_length in STEM_BYTES:
        positions.append(np.flatnonzero(lengths > prefix_length))
        hashes.append(
            mix64(prefixes[positions[-1]] << np.uint64(64 - 8 * prefix_length))
        )
    return np.concatenate(positions), top_bits(np.concatenate(hashes), SLOT_BITS)


def _featurize_top_passages(
    texts: pa.Array, slots: np.ndarray, weights: np.ndarray
) -> SparseMatrix:
    """Return log feature counts for each text's passage with the highest total weight, taking the first on ties."""
    words = WordBatch(texts, NORMALIZED)
    positions, word_slots = _extract_features(words)
    matches = np.flatnonzero(np.isin(word_slots, slots, kind="table"))
    matches = matches[np.argsort(positions[matches], kind="stable")]
    positions, feature_idx, text_idx = (
        positions[matches],
        np.searchsorted(slots, word_slots[matches]),
        words.owner[positions[matches]],
    )

    # Each match starts a candidate passage. Integer weights keep other texts from adding rounding error to its sum.
    ends = np.searchsorted(
        positions, positions + np.minimum(words.room[positions], PASSAGE_WORDS)
    )
    cumulative_weights = ragged.sizes_to_offsets(
        np.round(weights * 2**20).astype(np.int64)[feature_idx]
    )
    by_weight = np.lexsort(
        (cumulative_weights[:-1] - cumulative_weights[ends], text_idx)
    )
    top_starts = by_weight[np.flatnonzero(np.diff(text_idx, prepend=-1))]
    top_matches = ragged.concat_ranges(top_starts, ends[top_starts] - top_starts)
    cells, counts = np.unique(
        text_idx[top_matches] << SLOT_BITS | feature_idx[top_matches],
        return_counts=True,
    )
    return SparseMatrix(
        cells >> SLOT_BITS,
        cells & (2**SLOT_BITS - 1),
        np.log1p(counts),
        (len(texts), len(slots)),
    )


def _select_features(
    toxic: DataFrame, unlabelled: DataFrame, config: TrainingConfig
) -> np.ndarray:
    """Return the sorted slots that occur in a significantly larger fraction of toxic than unlabelled texts (z-test)."""

    def get_distinct_slots_per_text(texts: pa.Array) -> np.ndarray:
        words = WordBatch(texts, NORMALIZED)
        positions, word_slots = _extract_features(words)
        pairs = np.sort(words.owner[positions] << SLOT_BITS | word_slots)
        return pairs[np.diff(pairs, prepend=-1) > 0] & (2**SLOT_BITS - 1)

    toxic_freq = count_slots(toxic, get_distinct_slots_per_text, 2**SLOT_BITS)
    candidates = np.flatnonzero(toxic_freq > 1)
    if len(candidates) == 0:
        return candidates
    toxic_freq = toxic_freq[candidates]
    unlabelled_freq = count_slots(
        unlabelled, get_distinct_slots_per_text, 2**SLOT_BITS
    )[candidates]
    n_toxic = toxic.count()
    n_unlabelled = unlabelled.count()
    pooled_rate = (toxic_freq + unlabelled_freq) / (n_toxic + n_unlabelled + 1)
    standard_error = np.sqrt(
        pooled_rate * (1 - pooled_rate) * (1 / n_toxic + 1 / n_unlabelled)
    )
    z_scores = (toxic_freq / n_toxic - unlabelled_freq / n_unlabelled) / standard_error
    return candidates[z_scores > config.min_z_score]


def _collect_passages(docs: DataFrame, slots: np.ndarray) -> SparseMatrix:
    """Collect training features from each text's passage with the most feature matches, as no weights exist yet."""

    def featurize(texts: pa.Array) -> pa.ListArray:
        matrix = _featurize_top_passages(texts, slots, np.ones(len(slots)))
        entries = ragged.to_struct(
            feature=matrix.columns.astype(np.int32),
            value=matrix.values.astype(np.float32),
        )
        return ragged.to_list_array(
            entries, np.searchsorted(matrix.rows, np.arange(len(texts) + 1))
        )

    counts = make_arrow_udf(
        docs.sparkSession, featurize, "array<struct<feature: int, value: float>>"
    )("text")
    table = docs.select("doc_id", counts.alias("counts")).toArrow().sort_by("doc_id")
    entries, offsets = ragged.from_list_array(table["counts"].combine_chunks())
    features, values = (entries.field(name).to_numpy() for name in ("feature", "value"))
    return SparseMatrix(
        ragged.parent_indices(np.diff(offsets)),
        features,
        values,
        (len(table), len(slots)),
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))
