"""A quality classifier: kernel ridge regression on text statistics, calibrated to probabilities.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel with a linear model,
whose normal equations are accumulated per partition. Isotonic regression then maps the ridge score
to the fraction of high-quality documents. It is fitted on leave-one-out scores, which have a closed
form for ridge regression, so both steps use every labelled row without sampling or a holdout set.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftledger.llm.tasks import sum_over_partitions, with_computed_columns
from shiftledger.llm.text_statistics import STATISTICS
from shiftledger.sources.workspace import stage_as_parquet

NUM_FREQUENCIES = 192
RIDGE_PENALTY = 0.1
SCORE_GRID = np.linspace(-0.5, 1.5, 2001)


@dataclass(frozen=True)
class FourierFeatures:
    """A feature map whose inner products approximate a Gaussian kernel on standardised statistics."""

    centre: np.ndarray
    frequencies: np.ndarray

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        angles = (statistics - self.centre) @ self.frequencies
        return np.hstack([np.cos(angles), np.sin(angles)]) / np.sqrt(angles.shape[1])


@dataclass(frozen=True)
class QualityModel:
    """A ridge model with intercept `prior`, calibrated by linear interpolation between `knots`."""

    features: FourierFeatures
    prior: float
    weights: np.ndarray
    knots: np.ndarray

    def probabilities(self, statistics: np.ndarray) -> np.ndarray:
        return np.interp(
            self.prior + self.features(statistics) @ self.weights, *self.knots.T
        )


def fit_quality_model(
    doc_stats: DataFrame,
    labels: DataFrame,
    num_frequencies: int = NUM_FREQUENCIES,
    penalty: float = RIDGE_PENALTY,
    seed: int = 0,
) -> QualityModel:
    """Fit a model on binary `quality` labels, joined to the output of `with_statistics` by `doc_id`.

    Null labels and IDs are ignored, and multiple labels for one document are averaged.
    With no training examples, every score is 0.5.
    """
    targets = labels.groupBy("doc_id").agg(F.avg("quality").alias("target")).dropna()
    examples = stage_as_parquet(
        doc_stats.select("doc_id", "statistics").join(targets, "doc_id")
    )
    feature_map, prior = _fit_fourier_features(examples, num_frequencies, seed)
    num_features = 2 * num_frequencies

    def accumulate_normal_equations(sums: np.ndarray, batch: pa.RecordBatch) -> None:
        features = feature_map(_statistics_matrix(batch))
        sums += features.T @ np.column_stack(
            [features, batch["target"].to_numpy() - prior]
        )

    equations = sum_over_partitions(
        examples, accumulate_normal_equations, (num_features, num_features + 1)
    )
    inverse = np.linalg.inv(
        equations[:, :num_features] + penalty * np.eye(num_features)
    )
    weights = inverse @ equations[:, num_features]

    def accumulate_calibration_bins(sums: np.ndarray, batch: pa.RecordBatch) -> None:
        features = feature_map(_statistics_matrix(batch))
        target = batch["target"].to_numpy()
        leverage = (features @ inverse * features).sum(axis=1)
        loo_scores = prior + (features @ weights - leverage * (target - prior)) / (
            1 - leverage
        )
        bin_indices = np.searchsorted(SCORE_GRID, loo_scores)
        np.add.at(
            sums,
            bin_indices,
            np.column_stack([np.ones(len(target)), loo_scores, target]),
        )

    calibration_bins = sum_over_partitions(
        examples, accumulate_calibration_bins, (len(SCORE_GRID) + 1, 3)
    )
    return QualityModel(
        feature_map, prior, weights, fit_isotonic_knots(calibration_bins)
    )


def with_quality_score(doc_stats: DataFrame, model: QualityModel) -> DataFrame:
    """Add `score`, the probability that `quality` is 1, to the output of `with_statistics`."""
    return with_computed_columns(
        doc_stats,
        lambda batch: [model.probabilities(_statistics_matrix(batch))],
        "score double",
    )


def fit_isotonic_knots(calibration_bins: np.ndarray) -> np.ndarray:
    """Run the pool adjacent violators algorithm and return each pool's mean score and mean target.

    Each row of `calibration_bins` is (count, score sum, target sum), in ascending order of score.
    """
    pools = []
    for pool in calibration_bins[calibration_bins[:, 0] > 0]:
        while pools and pools[-1][2] / pools[-1][0] > pool[2] / pool[0]:
            pool = pool + pools.pop()
        pools.append(pool)
    return np.array([pool[1:] / pool[0] for pool in pools] or [(0.5, 0.5)])


def _fit_fourier_features(
    examples: DataFrame, num_frequencies: int, seed: int
) -> tuple[FourierFeatures, float]:
    """Return the feature map and mean target. Kernel bandwidth is the RMS distance from the centre."""

    def accumulate_moments(sums: np.ndarray, batch: pa.RecordBatch) -> None:
        values = np.column_stack(
            [_statistics_matrix(batch), batch["target"].to_numpy()]
        )
        sums += [(values**power).sum(axis=0) for power in range(3)]

    counts, *sums = sum_over_partitions(
        examples, accumulate_moments, (3, len(STATISTICS) + 1)
    )
    means, mean_squares = sums / counts.clip(1)
    # Floor the variance so that a near-constant statistic does not dominate the others.
    length_scales = np.sqrt((mean_squares - means**2)[:-1].clip(1e-4) * len(STATISTICS))
    normal_samples = np.random.default_rng(seed).standard_normal(
        (len(STATISTICS), num_frequencies)
    )
    return FourierFeatures(means[:-1], normal_samples / length_scales[:, None]), float(
        means[-1]
    )


def _statistics_matrix(batch: pa.RecordBatch) -> np.ndarray:
    return (
        batch["statistics"]
        .flatten()
        .to_numpy()
        .reshape(-1, len(STATISTICS))
        .astype(float)
    )
