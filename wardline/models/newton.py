"""Newton's method for linear models with a small number of terms.

Each iteration uses a single Spark aggregation to compute the loss, gradient and Hessian. MLlib is not suitable here:
it does not support custom losses, and it cannot distinguish a finite optimum from a diverging coefficient.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, exp, expr, greatest, lit, when

from wardline.errors import ConvergenceError
from wardline.functions.logic import sum_or_zero

# Standard normal quantile for a 95% confidence interval.
Z_95 = 1.96

_TOLERANCE = 1e-9
_SINGULARITY_THRESHOLD = 1e-11
_SEPARATION_THRESHOLD = 1e-7


class Loss(NamedTuple):
    """A per-row convex loss and its first and second derivatives with respect to the linear predictor.

    ``resists_rise`` and ``resists_fall`` indicate whether the loss is unbounded as the predictor increases or
    decreases, respectively.
    """

    value: Column
    slope: Column
    curvature: Column
    resists_rise: Column
    resists_fall: Column


@dataclass(frozen=True)
class FitResult:
    """The coefficients and Hessian at the minimum. For a likelihood, the Hessian is the information matrix."""

    coefficients: np.ndarray
    information: np.ndarray


def minimize(
    df: DataFrame,
    terms: Sequence[str],
    loss_fn: Callable[[Column], Loss],
    ridge: float = 0.0,
) -> FitResult | None:
    """Minimize the total loss plus ``ridge / 2`` times the sum of squared coefficients, with no iteration limit.

    Returns ``None`` only if there is no unique minimum, which a ridge penalty rules out. This happens when the terms
    are collinear or the data is separated, i.e. there is a direction along which no row's loss grows without bound.
    Raises ``ConvergenceError`` if the fit stalls for any other reason.

    ``terms`` must name non-null numeric columns. ``df`` is scanned once per step, so it should be staged and,
    ideally, pre-aggregated over rows with identical term values.
    """
    row_loss = loss_fn(col("_predictor"))
    delta = col("_move")
    penalized_delta = greatest(
        when(row_loss.resists_rise, delta),
        when(row_loss.resists_fall, -delta),
        lit(0.0),
    )
    agg_exprs = [
        sum_or_zero(row_loss.value),
        array(*(sum_or_zero(row_loss.slope * col(term)) for term in terms)),
        cross_products(terms, row_loss.curvature),
        F.max(penalized_delta) < _SEPARATION_THRESHOLD * F.max(F.abs(delta)),
    ]

    def evaluate(
        coefs: np.ndarray, step: np.ndarray
    ) -> tuple[float, np.ndarray, np.ndarray, bool]:
        scored_df = df.withColumns(
            {
                "_predictor": linear_predictor(terms, coefs),
                "_move": linear_predictor(terms, step),
            }
        )
        loss, gradient, hessian, is_separated = scored_df.agg(*agg_exprs).first()
        hessian = to_symmetric_matrix(hessian) + ridge * np.eye(len(coefs))
        return (
            loss + ridge / 2 * coefs @ coefs,
            gradient + ridge * coefs,
            hessian,
            is_separated,
        )

    best_coefs = np.zeros(len(terms))
    min_loss, gradient, hessian, _ = evaluate(best_coefs, best_coefs)
    if not ridge and _is_singular(hessian):
        return None
    min_grad_norm = np.abs(gradient).max()
    while True:
        try:
            step = -np.linalg.solve(hessian, gradient)
        except np.linalg.LinAlgError as error:
            raise ConvergenceError(
                f"The loss has lost its curvature at {best_coefs}."
            ) from error
        if np.abs(step).max() < _TOLERANCE * max(1, np.abs(best_coefs).max()):
            return FitResult(best_coefs + step, hessian)
        while True:
            loss, gradient, hessian, is_separated = evaluate(best_coefs + step, step)
            if is_separated and not ridge:
                return None
            # Near the minimum the change in loss is below rounding error, so measure progress by the gradient norm.
            if loss < min_loss or (
                loss <= min_loss + _TOLERANCE * abs(min_loss)
                and np.abs(gradient).max() < min_grad_norm / 2
            ):
                break
            step /= 4
            if not _TOLERANCE <= np.abs(step).max() < np.inf:
                raise ConvergenceError(f"No step lowers the loss at {best_coefs}.")
        best_coefs = best_coefs + step
        min_loss = min(min_loss, loss)
        min_grad_norm = min(min_grad_norm, np.abs(gradient).max())


def linear_predictor(terms: Sequence[str], coefficients: np.ndarray) -> Column:
    """Return the linear predictor as a column expression."""
    return expr(
        " + ".join(
            f"{float(weight)!r}D * `{term}`"
            for term, weight in zip(terms, coefficients)
        )
    )


def cross_products(terms: Sequence[str], weight: Column) -> Column:
    """Aggregate the upper triangle of the weighted sum of the terms' outer products. See ``to_symmetric_matrix``."""
    term_cols = [col(term) for term in terms]
    return array(
        *(
            sum_or_zero(weight * term_cols[i] * term_cols[j])
            for i, j in zip(*np.triu_indices(len(terms)))
        )
    )


def to_symmetric_matrix(upper_triangle: Sequence[float]) -> np.ndarray:
    """Build the full symmetric matrix from the upper triangle returned by ``cross_products``."""
    size = int(np.sqrt(2 * len(upper_triangle)))
    matrix = np.zeros((size, size))
    matrix[np.triu_indices(size)] = upper_triangle
    return matrix + np.triu(matrix, 1).T


def sigmoid(log_odds: Column) -> Column:
    """Convert log odds to a probability."""
    return 1 / (1 + exp(-log_odds))


def ratios_with_intervals(
    coefficients: np.ndarray, covariance: np.ndarray
) -> list[list[float]]:
    """Exponentiate each coefficient and the bounds of its 95% Wald confidence interval."""
    margin = Z_95 * np.sqrt(np.diag(covariance).clip(min=0))
    with np.errstate(over="ignore"):
        return np.exp(
            [coefficients, coefficients - margin, coefficients + margin]
        ).T.tolist()


def _is_singular(hessian: np.ndarray) -> bool:
    scale = np.sqrt(np.diag(hessian))
    return (
        not scale.all()
        or np.linalg.eigvalsh(hessian / np.outer(scale, scale)).min()
        < _SINGULARITY_THRESHOLD
    )
