"""Test the models against exact solutions, held-out data and injected anomalies."""

import datetime
import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from shiftledger.functions.dates import local_time
from shiftledger.models import schedules
from shiftledger.models.additive import AdditiveModel
from shiftledger.models.forecast import backtest_forecast, forecast_output
from shiftledger.models.imputation import impute_quantities
from shiftledger.models.reject_risk import predict_reject_risk
from shiftledger.plans import estimates, inputs
from shiftledger.plans.sql import build_sql
from shiftledger.schema import DELIVERY_KEY
from tests.awkward_tables import BASE_TIMESTAMP, write_tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    create_df,
    create_master_df,
    collect_tuples,
)

START_DATE = datetime.date(2025, 12, 8)


@pytest.mark.parametrize("tables", ["awkward_dir", "medium_dir"])
def test_effects_match_exact_ridge_solution(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    history_pdf = (
        inputs.history(spark, data_dir)
        .toPandas()
        .dropna(subset=["maquina", "operador"])
        .query("cantidad > 0")
    )
    design_matrix = pd.get_dummies(history_pdf[["operador", "maquina"]], dtype=float)
    x = design_matrix.to_numpy()
    y = np.log(history_pdf.cantidad) - np.log(history_pdf.cantidad).mean()
    expected_coefs = np.linalg.solve(x.T @ x + 10 * np.eye(x.shape[1]), x.T @ y)

    effects_pdf = estimates.worker_machine_effects(spark, data_dir).toPandas()
    effects_pdf = effects_pdf.set_index(
        effects_pdf.dimension + "_" + effects_pdf.member
    )
    assert effects_pdf.registros.to_dict() == design_matrix.sum().to_dict()
    np.testing.assert_allclose(
        np.log(effects_pdf.factor[design_matrix.columns]), expected_coefs, atol=0.005
    )


def test_saved_model_handles_unseen_and_null_categories(spark, tmp_path):
    train_df = create_df(
        spark, [("a", 1.0), ("a", 1.0), ("b", 4.0)], "maquina string, y double"
    )
    AdditiveModel.fit(train_df, "y", ["maquina"], str(tmp_path), shrinkage=1.0)
    predictions = AdditiveModel(spark, str(tmp_path)).predict(
        create_df(spark, zip(["b", "new", None]), "maquina string")
    )
    assert_same_rows(predictions, [("b", 3.0), ("new", 2.0), (None, 2.0)])


def test_imputation_beats_mean_baseline_on_held_out_lines(spark, medium_dir, tmp_path):
    lines = inputs.current_raw(spark, medium_dir, "A")
    predictions, metrics = impute_quantities(
        lines, local_time("2026-03-15"), str(tmp_path)
    )
    predictions_pdf = predictions.toPandas()
    assert (
        np.isfinite(predictions_pdf.estimate).all()
        and (predictions_pdf.estimate >= 0).all()
    )
    assert not predictions_pdf.duplicated(["report_id", "line_no"]).any()
    assert metrics["held_out_lines"] == predictions_pdf.actual.count() > 1_000
    errors = (predictions_pdf.actual - predictions_pdf.estimate).abs()
    assert metrics["mean_absolute_error"] == pytest.approx(errors.mean())
    assert metrics["mean_absolute_error"] < 0.5 * metrics["baseline_error"]


def test_reject_risk_ranks_held_out_lines_and_is_calibrated(
    spark, medium_dir, tmp_path
):
    lines = inputs.current_raw(spark, medium_dir, "C")
    predictions, metrics = predict_reject_risk(
        lines, local_time("2026-03-01"), str(tmp_path)
    )
    predictions_pdf = predictions.toPandas()
    positive_scores = predictions_pdf.risk[predictions_pdf.high_rejects].to_numpy()
    negative_scores = predictions_pdf.risk[~predictions_pdf.high_rejects].to_numpy()
    auc = (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2
    assert predictions_pdf.risk.between(0, 1).all()
    assert metrics["area_under_roc"] == pytest.approx(auc) and auc > 0.8
    assert predictions_pdf.risk.mean() == pytest.approx(
        predictions_pdf.high_rejects.mean(), abs=0.05
    )


@pytest.mark.parametrize(
    ("model", "layout", "prediction"),
    [(impute_quantities, "A", "estimate"), (predict_reject_risk, "C", "risk")],
)
def test_held_out_quantities_do_not_leak_into_predictions(
    spark, awkward_dir, tmp_path, model, layout, prediction
):
    cutoff = local_time("2026-03-10")
    lines = inputs.current_raw(spark, awkward_dir, layout)
    is_perturbed = (F.col("received_at") >= cutoff) & F.col("cantidad").isin("10", "20")
    perturbed_df = lines.withColumn(
        "cantidad", F.when(is_perturbed, "9000").otherwise(F.col("cantidad"))
    )
    assert lines.where(is_perturbed).count() > 0

    before, after = (
        model(df, cutoff, str(tmp_path / name)).predictions.select(
            "report_id", "line_no", prediction
        )
        for name, df in {"before": lines, "after": perturbed_df}.items()
    )
    assert all(math.isfinite(row[2]) and row[2] >= 0 for row in collect_tuples(before))
    assert_same_rows(after, collect_tuples(before))


def test_forecast_beats_baseline(spark, medium_dir, tmp_path):
    forecasts, metrics = backtest_forecast(
        inputs.history(spark, medium_dir), START_DATE, str(tmp_path)
    )
    forecasts_pdf = forecasts.toPandas()
    assert (forecasts_pdf.forecast >= 0).all() and set(
        forecasts_pdf.groupby("maquina").size()
    ) == {14}
    squared_errors = (forecasts_pdf.forecast - forecasts_pdf.actual) ** 2
    assert metrics["forecast_error"] ** 2 == pytest.approx(squared_errors.mean())
    assert metrics["forecast_error"] < 0.9 * metrics["baseline_error"]


def test_forecast_covers_expected_machines_and_days(spark, awkward_dir):
    forecasts = estimates.forecast_machine_output(spark, awkward_dir)
    assert_matches_sql(
        forecasts.drop("forecast"), awkward_dir, build_sql("forecast_baselines")
    )


def test_forecast_applies_exponential_decay_to_full_history(spark):
    def make_record(machine, weeks_back, quantity):
        day = START_DATE - datetime.timedelta(weeks=weeks_back)
        return (str(day), None, quantity, machine, None, "Mayo")

    rows = [make_record("july", 1, 100), make_record("july", 22, 400)]
    rows += [make_record("1970", 1, 100), make_record("1970", 2900, 400)]
    forecasts = forecast_output(
        create_master_df(spark, rows), START_DATE, days=1
    ).select("maquina", "forecast")
    assert_same_rows(
        forecasts, [("july", (100 + 400 * 0.95**21) / (1 + 0.95**21)), ("1970", 100.0)]
    )


def test_forecast_captures_weekly_seasonality_and_ignores_future_data(spark):
    def make_record(machine, offset_days, quantity):
        return (
            str(START_DATE + datetime.timedelta(offset_days)),
            None,
            quantity,
            machine,
            None,
            "Mayo",
        )

    rows = [make_record("weekly", -7 * week, 70) for week in range(1, 7)]
    rows += [
        make_record("weekly", 1, 9_000),
        make_record("weekly", -20_000, 9_000),
        make_record("retired", -29, 5),
    ]
    rows += [
        make_record("scrap", -28, -56),
        make_record(None, -1, 5),
        ("ayer", None, 5, "undated", None, "Mayo"),
    ]
    next_day = START_DATE + datetime.timedelta(1)
    assert_same_rows(
        forecast_output(create_master_df(spark, rows), START_DATE, days=2),
        [
            ("weekly", START_DATE, 0, 10.0, 70.0),
            ("weekly", next_day, 9_000, 10.0, 0.0),
            ("scrap", START_DATE, 0, -2.0, 0.0),
            ("scrap", next_day, 0, -2.0, 0.0),
        ],
    )


def test_schedule_clusters_are_compact_and_use_nearest_centroid(
    spark, medium_dir, tmp_path
):
    profiles = schedules.build_weekday_profiles(inputs.history(spark, medium_dir))
    assignments_pdf = schedules.cluster_schedules(profiles, str(tmp_path)).toPandas()
    centroids_pdf = (
        spark.read.parquet(str(tmp_path / "centres")).orderBy("cluster_no").toPandas()
    )
    points, centroids = (
        pdf[list(schedules.WEEKDAYS)].to_numpy()
        for pdf in (assignments_pdf, centroids_pdf)
    )

    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(points)), assignments_pdf.cluster_no]
    assert (
        list(centroids_pdf.cluster_no) == [0, 1, 2, 3]
        and assignments_pdf.registros.min() >= 50
    )
    assert (assigned_distances <= distances.min(axis=1) + 0.01).all()
    assert (assigned_distances**2).sum() <= 0.2 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()


@pytest.mark.parametrize("weekdays", [[0], [0] * 20 + [1, 2, 3]])
def test_creates_one_cluster_per_distinct_schedule_up_to_k(spark, tmp_path, weekdays):
    rows = [
        (str(START_DATE + datetime.timedelta(day)), None, 1, f"M-{i}", None, "Mayo")
        for i, day in enumerate(weekdays)
    ]
    profiles = schedules.build_weekday_profiles(
        create_master_df(spark, rows), min_records=1
    )
    clustered = schedules.cluster_schedules(profiles, str(tmp_path))
    assert {row.cluster_no for row in clustered.collect()} == set(weekdays)


def test_injected_anomalies_rank_first_with_expected_reasons(spark, tmp_path):
    # Synthetic reports; the first four are deliberately corrupted.
    rng = random.Random(8)

    def make_report(
        report_id, num_lines=30, date="2026-02-09", scale=1, worker="Ana Sol"
    ):
        return [
            (
                report_id,
                line_no,
                "febrero",
                BASE_TIMESTAMP,
                date,
                "Eje",
                str(scale * rng.randint(90, 110)),
                "M-1",
                worker,
            )
            for line_no in range(num_lines)
        ]

    rows = (
        make_report(0, scale=100)
        + make_report(1, date="ayer")
        + make_report(2, worker=None)
        + make_report(3, num_lines=900)
    )
    for report_id in range(4, 80):
        rows += make_report(report_id, num_lines=rng.randint(25, 35))
    ranked = estimates.flag_unusual_reports(
        spark, write_tables(tmp_path, {"report_a": rows})
    )
    assert_same_rows(
        ranked.where("is_unusual OR place <= 4").select(
            "report_id", "reason", "is_unusual"
        ),
        [
            (0, "quantity_level", True),
            (1, "bad_dates", True),
            (2, "missing_names", True),
            (3, "size", True),
        ],
    )


def test_every_delivery_gets_finite_score_on_edge_case_data(spark, awkward_dir):
    ranked_pdf = estimates.flag_unusual_reports(spark, awkward_dir).toPandas()
    deliveries = inputs.cells(spark, awkward_dir).select(*DELIVERY_KEY).distinct()
    assert sorted(ranked_pdf.place) == list(range(1, deliveries.count() + 1))
    assert np.isfinite(ranked_pdf.score).all()


@pytest.mark.parametrize(
    "query",
    [
        estimates.worker_machine_effects,
        estimates.impute_missing_quantity,
        estimates.predict_high_rejects,
        estimates.forecast_machine_output,
        estimates.cluster_machine_schedules,
    ],
)
def test_empty_input_returns_no_predictions(spark, empty_dir, query):
    assert query(spark, empty_dir).isEmpty()
