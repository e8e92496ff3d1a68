"""Predict which report lines are likely to have a high reject rate, to prioritize inspection."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftledger.functions.quantities import null_to_zero, parse_count
from shiftledger.models.additive import AdditiveModel, with_line_factors
from shiftledger.models.evaluation import (
    EvaluationResult,
    area_under_roc,
    report_metrics,
)
from shiftledger.sources.store import overwrite_table
from shiftledger.sources.workspace import stage_as_parquet

RISK_FACTORS = ("maquina", "producto", "operador")

# Variance floor that keeps the risk from jumping between 0 and 1 when training scores barely vary.
_MIN_VARIANCE = 0.01


def predict_reject_risk(
    raw: DataFrame, scored_from: Column, output_dir: str, one_in: int = 20
) -> EvaluationResult:
    """Predict the probability that a line's reject rate exceeds `1 / one_in`.

    Lines received from `scored_from` onward are scored. The model is trained on earlier lines to
    predict the log-odds of a piece being rejected. A logistic calibration curve, saved with the
    model, converts that score to a probability.
    Writes `model`, `risks` and `metrics` under `output_dir`.
    """
    approved = F.col("approved")
    rejected = F.col("rejected")
    lines_df = stage_as_parquet(
        with_line_factors(raw).select(
            "report_id",
            "line_no",
            *RISK_FACTORS,
            parse_count(F.col("cantidad")).alias("approved"),
            parse_count(F.col("rechazada")).alias("rejected"),
            (F.col("received_at") < scored_from).alias("is_early"),
        )
    ).filter((approved >= 0) & (rejected >= 0) & (F.greatest(approved, rejected) > 0))
    exceeds_threshold = rejected.cast("decimal(20, 0)") * (one_in - 1) > approved
    log_odds = F.log((rejected + 0.5) / (approved + 0.5))
    lines_df = lines_df.withColumns(
        {"high_rejects": exceeds_threshold, "log_odds": log_odds}
    )

    train_df = lines_df.filter("is_early")
    model = AdditiveModel.fit(train_df, "log_odds", RISK_FACTORS, f"{output_dir}/model")
    curve = overwrite_table(
        _fit_risk_curve(model.predict(train_df)), model.folder, "risk_curve"
    ).first()

    risk = 1 / (1 + F.exp(-curve.intercept - curve.slope * F.col("prediction")))
    scored_df = model.predict(lines_df.filter(~F.col("is_early"))).withColumn(
        "risk", risk
    )
    risks_df = overwrite_table(
        scored_df.select("report_id", "line_no", "high_rejects", "risk"),
        output_dir,
        "risks",
    )
    return report_metrics(
        risks_df, area_under_roc(risks_df, "high_rejects", "risk"), output_dir
    )


def _fit_risk_curve(scored_df: DataFrame) -> DataFrame:
    """Fit a logistic calibration curve, assuming Gaussian scores per class with equal variance."""
    score = F.col("prediction")
    is_positive = F.col("high_rejects")
    positive_mean = F.avg(F.when(is_positive, score))
    negative_mean = F.avg(F.when(~is_positive, score))
    prior = (F.count_if(is_positive) + 0.5) / (F.count("*") + 1)
    within_class_variance = (
        F.var_pop(score) - prior * (1 - prior) * (positive_mean - negative_mean) ** 2
    )
    slope = null_to_zero(
        (positive_mean - negative_mean)
        / F.greatest(within_class_variance, F.lit(_MIN_VARIANCE))
    )
    intercept = F.log(prior / (1 - prior)) - null_to_zero(
        slope * (positive_mean + negative_mean) / 2
    )
    return scored_df.agg(slope.alias("slope"), intercept.alias("intercept"))
