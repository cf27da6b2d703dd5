"""Quality scoring with kernel ridge regression, calibrated to a probability.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel, which reduces the
fit to one small linear system. Each partition computes partial sums of the normal equations, so
every labelled row is used and only the sums are shuffled. The sums are kept per cross-validation
fold, which gives each row an out-of-fold score for calibration by isotonic regression.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    col,
    count,
    lit,
    nanvl,
    pmod,
    stddev_pop,
    xxhash64,
)

from tidewheel.llm.frames import ScratchDir
from tidewheel.llm.texts import list_array

_NUM_FOLDS = 4
_ROWS_PER_TASK = 20_000
_ROW_BATCH_SIZE = 4096
_CALIBRATION_BINS = 1000


@dataclass(frozen=True)
class RandomFourierFeatures:
    """A feature map whose dot products approximate exp(-gamma * squared standardised distance)."""

    center: np.ndarray
    frequencies: np.ndarray

    @classmethod
    def draw(
        cls, center: np.ndarray, scale: np.ndarray, size: int, gamma: float
    ) -> Self:
        """Sample a map with `size` Fourier features. Zero-variance input features are ignored."""
        frequencies = np.random.default_rng(0).normal(
            0, math.sqrt(2 * gamma), (len(center), size // 2)
        )
        return cls(
            center, frequencies / np.where(scale > 1e-12, scale, np.inf)[:, None]
        )

    @property
    def width(self) -> int:
        """The output dimension: the Fourier features plus a constant column for the intercept."""
        return 2 * self.frequencies.shape[1] + 1

    def __call__(self, rows: np.ndarray) -> np.ndarray:
        phases = (rows - self.center) @ self.frequencies
        features = np.hstack([np.cos(phases), np.sin(phases)]) / math.sqrt(
            phases.shape[1]
        )
        return np.hstack([features, np.ones((len(rows), 1))])

    def in_parts(self, vectors: pa.Array) -> Iterator[tuple[slice, np.ndarray]]:
        """Transform a list column in bounded batches, imputing nulls with the feature mean."""
        rows = (
            vectors.flatten()
            .to_numpy(zero_copy_only=False)
            .reshape(-1, len(self.center))
        )
        rows = np.where(np.isfinite(rows), rows, self.center)
        for start in range(0, len(rows), _ROW_BATCH_SIZE):
            row_slice = slice(start, start + _ROW_BATCH_SIZE)
            yield row_slice, self(rows[row_slice])


@dataclass(frozen=True)
class KernelClassifier:
    """Ridge `weights` on Fourier features, with an isotonic curve from raw score to probability."""

    features: tuple[str, ...]
    fourier: RandomFourierFeatures
    weights: np.ndarray
    knots: np.ndarray
    levels: np.ndarray

    @classmethod
    def fit(
        cls,
        rows: DataFrame,
        features: Sequence[str],
        label: str,
        waves: int = 256,
        gamma: float | None = None,
        ridge: float = 0.05,
    ) -> Self:
        """Fit the probability that `label` is 1, using all rows labelled 0 or 1.

        `gamma` defaults to 0.5 / the number of features. Duplicate rows are all counted and fall
        in the same fold. With a single class every score equals that label, and with no rows
        every score is 0.5.
        """
        vector = _feature_vector(features)
        fold = pmod(xxhash64(vector), _NUM_FOLDS)
        labelled = rows.filter(col(label).isin(0, 1)).select(
            vector.alias("vector"),
            col(label).cast("double").alias("label"),
            fold.alias("fold"),
        )
        with ScratchDir(rows.sparkSession) as scratch:
            labelled = scratch.store(labelled)
            num_rows, center, scale = _feature_moments(labelled, len(features))
            fourier = RandomFourierFeatures.draw(
                center, scale, waves, gamma or 0.5 / len(features)
            )
            labelled = labelled.coalesce(max(math.ceil(num_rows / _ROWS_PER_TASK), 1))
            fold_sums = _normal_equations(labelled, fourier)
            total = fold_sums.sum(axis=0)
            cv_weights = np.stack(
                [_solve_ridge(total - held_out, ridge) for held_out in fold_sums]
            )
            knots, levels = _calibrate(labelled, fourier, cv_weights)
        return cls(tuple(features), fourier, _solve_ridge(total, ridge), knots, levels)

    def score(self) -> Column:
        """Return a deterministic score from 0 to 1. Null features are imputed with the mean."""

        def probability(vectors: pa.Array) -> pa.Array:
            raw_scores = [
                mapped @ self.weights for _, mapped in self.fourier.in_parts(vectors)
            ]
            return pa.array(
                np.interp(np.concatenate(raw_scores), self.knots, self.levels).round(6)
            )

        return arrow_udf(probability, "double")(_feature_vector(self.features))


def isotonic_regression(
    values: Sequence[float], weights: Sequence[float]
) -> np.ndarray:
    """Fit a non-decreasing sequence to weighted values with the pool adjacent violators algorithm."""
    pools: list[np.ndarray] = []
    for value, weight in zip(values, weights):
        pool = np.array([value * weight, weight, 1])
        while pools and pools[-1][0] * pool[1] >= pool[0] * pools[-1][1]:
            pool = pool + pools.pop()
        pools.append(pool)
    weighted_sums, pool_weights, lengths = np.reshape(pools, (-1, 3)).T
    return np.repeat(weighted_sums / pool_weights, lengths.astype(int))


def _feature_vector(features: Sequence[str]) -> Column:
    return array(*(nanvl(col(name).cast("double"), lit(None)) for name in features))


def _feature_moments(
    labelled: DataFrame, size: int
) -> tuple[int, np.ndarray, np.ndarray]:
    columns = [col("vector")[i] for i in range(size)]
    moments = [array(*map(agg_func, columns)) for agg_func in (avg, stddev_pop)]
    num_rows, *center_and_scale = labelled.agg(count("*"), *moments).first()
    return num_rows, *np.nan_to_num(np.array(center_and_scale, float))


def _normal_equations(
    labelled: DataFrame, fourier: RandomFourierFeatures
) -> np.ndarray:
    """Compute Z'[Z y] for each fold, summing within partitions and then by matrix row in Spark."""
    shape = (_NUM_FOLDS, fourier.width, fourier.width + 1)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for batch in batches:
            labels = batch["label"].to_numpy()
            folds = batch["fold"].to_numpy()
            for row_slice, mapped in fourier.in_parts(batch["vector"]):
                augmented = np.column_stack([mapped, labels[row_slice]])
                for fold in range(_NUM_FOLDS):
                    fold_rows = augmented[folds[row_slice] == fold]
                    sums[fold] += fold_rows[:, :-1].T @ fold_rows
        row_indices = np.arange(_NUM_FOLDS * fourier.width + 1)
        matrix_rows = list_array(row_indices * shape[2], sums.ravel())
        yield pa.record_batch({"line": row_indices[:-1], "sums": matrix_rows})

    def sum_matrix_row(group: pa.Table) -> pa.Table:
        sums = group["sums"].combine_chunks().flatten().to_numpy().reshape(-1, shape[2])
        return pa.table({"line": group["line"][:1], "sums": [sums.sum(axis=0)]})

    schema = "line long, sums array<double>"
    partial_sums = labelled.mapInArrow(sum_partition, schema)
    total = (
        partial_sums.groupBy("line")
        .applyInArrow(sum_matrix_row, schema)
        .toArrow()
        .sort_by("line")
    )
    if total.num_rows == 0:
        return np.zeros(shape)
    return total["sums"].combine_chunks().flatten().to_numpy().reshape(shape)


def _solve_ridge(equations: np.ndarray, ridge: float) -> np.ndarray:
    return np.linalg.solve(
        equations[:, :-1] + ridge * np.eye(len(equations)), equations[:, -1]
    )


def _calibrate(
    labelled: DataFrame, fourier: RandomFourierFeatures, cv_weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit calibration knots and levels on all rows, binning their out-of-fold scores in Spark."""

    def score_out_of_fold(vectors: pa.Array, folds: pa.Array) -> pa.Array:
        scores = np.vstack(
            [mapped @ cv_weights.T for _, mapped in fourier.in_parts(vectors)]
        )
        return pa.array(scores[np.arange(len(scores)), folds.to_numpy()].clip(-1, 2))

    raw_score = arrow_udf(score_out_of_fold, "double")("vector", "fold")
    scored = labelled.select(
        (F.round(raw_score * _CALIBRATION_BINS) / _CALIBRATION_BINS).alias("knot"),
        "label",
    )
    bins = sorted(scored.groupBy("knot").agg(avg("label"), count("*")).collect())
    knots, positive_rates, counts = zip(*bins or [(0.0, 0.5, 1)])
    return np.array(knots), isotonic_regression(positive_rates, counts)
