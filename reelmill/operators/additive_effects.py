"""Ridge regression on sets of factors, solved to full precision."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode

from reelmill.operators.staging import checkpointed

_RELATIVE_RESIDUAL = 1e-13
_MAX_ITERATIONS = 10_000
# The most frequent factors co-occur the most. Preconditioning this many as one block saves most iterations.
_COUPLED_FACTORS = 256


@dataclass(frozen=True)
class AdditiveModel:
    """A model that predicts a row's target as the mean plus the effects of its factors."""

    mean: float | None
    """The mean target, or ``None`` for empty input."""
    effects: DataFrame
    """One row per ``factor``, with its ``weight`` (the number of rows containing it) and its ``effect``."""


def fit_additive_effects(
    df: DataFrame, factors: Column, target: Column, penalty: float
) -> AdditiveModel:
    """Fit effects that minimise the sum of squared errors plus ``penalty`` (> 0) times the sum of squared effects.

    ``factors`` is an array of distinct strings. Rows are aggregated by factor array, and each conjugate gradient
    iteration makes one pass over the distinct arrays, at a cost proportional to their total length. As with any
    linear model in Spark, the coefficients are held on the driver, which takes a few numbers per factor.
    """
    groups = checkpointed(
        df.groupBy(factors.alias("factors")).agg(
            count("*").alias("weight"), F.sum(target).alias("total")
        )
    )
    mean, max_abs_total = groups.agg(
        F.sum("total") / F.sum("weight"), F.max(F.abs("total"))
    ).first()
    # Rescale so that squaring extreme targets does not overflow.
    scale = max_abs_total or 1.0
    factor_stats = (
        groups.withColumn("factor", explode("factors"))
        .groupBy("factor")
        .agg(
            F.sum("weight").alias("weight"),
            F.sum((col("total") - col("weight") * mean) / scale).alias("excess"),
        )
        .toArrow()
        .sort_by([("weight", "descending"), ("factor", "ascending")])
    )
    equations = _NormalEquations(
        groups.select("factors", "weight"),
        factor_stats["factor"].combine_chunks(),
        penalty,
    )
    preconditioner = equations.rough_inverse(factor_stats["weight"].to_numpy())
    effects = _conjugate_gradients(
        equations.times, preconditioner, factor_stats["excess"].to_numpy()
    )
    effects_table = factor_stats.select(["factor", "weight"]).append_column(
        "effect", pa.array(effects * scale)
    )
    return AdditiveModel(mean, df.sparkSession.createDataFrame(effects_table))


@dataclass(frozen=True)
class _NormalEquations:
    """The Gram matrix of factor co-occurrence counts plus the ridge penalty. The full matrix is never materialized."""

    groups: DataFrame
    factors: pa.Array
    penalty: float

    def times(self, effects: np.ndarray) -> np.ndarray:
        return (
            self._summed(partial(_gram_vector_product, effects=effects), len(effects))
            + self.penalty * effects
        )

    def rough_inverse(self, weights: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
        """Build a preconditioner from a dense block for the most frequent factors and the diagonal for the rest."""
        size = min(_COUPLED_FACTORS, len(weights))
        block = self._summed(partial(_gram_matrix, size=size), size * size).reshape(
            size, size
        )
        # Avoid np.linalg.inv: its threaded LU can deadlock in a process that has forked, as one with a SparkSession has.
        eigvals, eigvecs = np.linalg.eigh(block)
        inverse = eigvecs / (np.maximum(eigvals, 0) + self.penalty) @ eigvecs.T
        diagonal = weights[size:] + self.penalty
        return lambda residual: np.concatenate(
            [inverse @ residual[:size], residual[size:] / diagonal]
        )

    def _summed(self, term: Callable[..., np.ndarray], size: int) -> np.ndarray:
        """Sum the vector returned by ``term`` over all groups. Each task emits only its nonzero entries."""
        sum_partition = partial(
            _compute_partial_sums, factors=self.factors, term=term, size=size
        )
        partial_sums = self.groups.mapInArrow(
            sum_partition, "place bigint, value double"
        )
        indices, sums = partial_sums.groupBy("place").sum("value").toArrow().columns
        return np.bincount(indices.to_numpy(), sums.to_numpy(), size)


def _compute_partial_sums(
    batches: Iterator[pa.RecordBatch],
    factors: pa.Array,
    term: Callable[..., np.ndarray],
    size: int,
) -> Iterator[pa.RecordBatch]:
    total = np.zeros(size)
    for batch in batches:
        factor_indices = pc.index_in(batch["factors"].flatten(), factors).to_numpy()
        total += term(
            pc.list_parent_indices(batch["factors"]).to_numpy(),
            factor_indices,
            batch["weight"].to_numpy(),
        )
    yield pa.record_batch({"place": np.flatnonzero(total), "value": total[total != 0]})


def _gram_vector_product(
    groups: np.ndarray, factors: np.ndarray, weights: np.ndarray, effects: np.ndarray
) -> np.ndarray:
    fitted = np.bincount(groups, effects[factors], len(weights))
    return np.bincount(factors, (weights * fitted)[groups], len(effects))


def _gram_matrix(
    groups: np.ndarray, factors: np.ndarray, weights: np.ndarray, size: int
) -> np.ndarray:
    has_factor = np.zeros((size, len(weights)))
    has_factor[factors[factors < size], groups[factors < size]] = 1
    return ((has_factor * weights) @ has_factor.T).ravel()


def _conjugate_gradients(
    matvec: Callable, preconditioner: Callable, residual: np.ndarray
) -> np.ndarray:
    solution = np.zeros(len(residual))
    direction = preconditioner(residual)
    error = initial_error = residual @ direction
    for _ in range(_MAX_ITERATIONS):
        if not np.isfinite(error):
            raise ArithmeticError("The targets are too large to be summed.")
        if error <= initial_error * _RELATIVE_RESIDUAL**2:
            return solution
        product = matvec(direction)
        step_size = error / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        previous_error = error
        error = residual @ preconditioner(residual)
        direction = preconditioner(residual) + error / previous_error * direction
    raise ArithmeticError(f"The effects did not converge in {_MAX_ITERATIONS} steps.")
