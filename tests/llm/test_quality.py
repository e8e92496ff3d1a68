import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shiftledger.llm import queries
from shiftledger.llm.quality import (
    FourierFeatures,
    fit_quality_model,
    fit_isotonic_knots,
    with_quality_score,
)
from shiftledger.llm.tables import DOCUMENTS, LABELS
from shiftledger.llm.text_statistics import (
    STATISTICS,
    compute_text_statistics,
    with_statistics,
)
from tests.llm.corpus import make_docs_df, edge_case_rows, with_conflicting_columns
from tests.support import create_df, collect_tuples

QUALITY_SCHEMA = "doc_id long, quality long"


def test_computes_statistics_for_short_text():
    values, *empty_text_stats = compute_text_statistics(
        pa.array(["Go, go!\nGo, go!\n\nStop 42", None, ""])
    )
    stats = dict(zip(STATISTICS, values, strict=True))
    assert stats["log_words"] == pytest.approx(math.log(7))
    assert stats["capital_share"] == pytest.approx(3 / 24)
    assert stats["digit_share"] == stats["comma_share"] == pytest.approx(2 / 24)
    assert stats["short_word_share"] == pytest.approx(5 / 6)
    assert (
        stats["repeated_line_share"]
        == stats["repeated_1gram_share"]
        == pytest.approx(1 / 3)
    )
    assert stats["top_2gram_share"] == pytest.approx(1 / 5)
    assert not np.any(empty_text_stats)


def test_fourier_features_approximate_gaussian_kernel():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(20, 3))
    features = FourierFeatures(np.zeros(3), rng.normal(size=(3, 20_000)))(points)
    kernel = np.exp(-((points[:, None] - points) ** 2).sum(axis=2) / 2)
    assert features @ features.T == pytest.approx(kernel, abs=0.03)


def test_isotonic_fit_pools_adjacent_violators_by_weight():
    outcomes = np.array([[2, 0.2, 0], [1, 0.3, 1], [0, 0, 0], [3, 1.3, 1], [1, 0.9, 1]])
    assert fit_isotonic_knots(outcomes) == pytest.approx(
        np.array([[0.1, 0], [0.4, 0.5], [0.9, 1]])
    )


def test_model_matches_local_ridge_fit_and_is_calibrated_on_noisy_labels(spark):
    rng = np.random.default_rng(1)
    points = np.repeat(rng.uniform(-2, 2, (4000, 1)), len(STATISTICS), axis=1).astype(
        np.float32
    )
    probabilities = np.where(np.abs(points[:, 0]) < 1, 0.85, 0.1)
    labels = (rng.random(4000) < probabilities).astype(int)
    stats_df = create_df(
        spark, enumerate(points.tolist()), "doc_id long, statistics array<float>"
    )
    model = fit_quality_model(
        stats_df, create_df(spark, enumerate(labels[:3000].tolist()), QUALITY_SCHEMA)
    )

    features = model.features(points[:3000].astype(float))
    regularized_gram = features.T @ features + 0.1 * np.eye(features.shape[1])
    expected_weights = np.linalg.solve(
        regularized_gram, features.T @ (labels[:3000] - labels[:3000].mean())
    )
    assert model.weights == pytest.approx(expected_weights, abs=1e-6)
    scores = dict(
        with_quality_score(stats_df, model).select("doc_id", "score").collect()
    )
    assert (
        np.mean(
            [
                abs(scores[doc_id] - probabilities[doc_id])
                for doc_id in range(3000, 4000)
            ]
        )
        < 0.06
    )


@pytest.mark.parametrize(
    ("marks", "low", "high"),
    [
        ([], 0.5, 0.5),
        ([(3, 1), (4, None), (None, 0)], 1, 1),
        ([(0, 0), (3, 0), (3, 1), (5, 1), (5, 1), (6, 1), (99, 0)], 0, 1),
    ],
)
def test_handles_edge_case_rows_and_labels(spark, marks, low, high):
    stats_df = with_statistics(
        with_conflicting_columns(make_docs_df(spark, edge_case_rows(0)))
    )
    model = fit_quality_model(stats_df, create_df(spark, marks, QUALITY_SCHEMA))
    scores = [row.score for row in with_quality_score(stats_df, model).collect()]
    assert len(scores) == len(edge_case_rows(0))
    assert all(low <= score <= high for score in scores)
    assert (
        collect_tuples(
            with_quality_score(with_statistics(make_docs_df(spark, [])), model)
        )
        == []
    )


def test_held_out_labels_do_not_leak_into_training(spark, medium_dir, tmp_path):
    labels_df = LABELS.read(spark, medium_dir)
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    flipped_quality = F.when(is_held_out, 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    labels_df.withColumn("quality", flipped_quality).write.parquet(
        LABELS.path(tmp_path)
    )
    DOCUMENTS.read(spark, medium_dir).write.parquet(DOCUMENTS.path(tmp_path))
    held_out_df = (
        queries.quality_scores(spark, str(tmp_path))
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    assert (
        np.mean([abs(row.score - row.quality) for row in held_out_df.collect()]) < 0.05
    )
