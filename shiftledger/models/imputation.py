"""Impute missing quantities that the cleaning step can only fill with zero."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftledger.functions.quantities import read_quantity
from shiftledger.models.additive import LINE_FACTORS, AdditiveModel, with_line_factors
from shiftledger.models.evaluation import EvaluationResult, report_metrics
from shiftledger.sources.store import overwrite_table
from shiftledger.sources.workspace import stage_as_parquet


def impute_quantities(
    raw: DataFrame, held_out_from: Column, output_dir: str
) -> EvaluationResult:
    """Impute missing or unparseable quantities, and evaluate on lines from `held_out_from` onward.

    Machine, product and worker effects are multiplicative, so the model is fitted in log space.
    This also limits the influence of outliers, such as a quantity typed with an extra zero.
    Writes `model`, `estimates` and `metrics` under `output_dir`.
    """
    actual = F.col("actual")
    lines_df = stage_as_parquet(
        with_line_factors(raw).select(
            "report_id",
            "line_no",
            *LINE_FACTORS,
            read_quantity(F.col("cantidad")).alias("actual"),
            (F.col("received_at") < held_out_from).alias("is_early"),
        )
    )
    is_training = F.col("is_early") & actual.isNotNull()
    train_df = lines_df.filter(is_training)
    log_train_df = train_df.filter(actual >= 0).withColumn(
        "log_pieces", F.log1p(actual)
    )
    model = AdditiveModel.fit(
        log_train_df, "log_pieces", LINE_FACTORS, f"{output_dir}/model"
    )

    estimate = F.greatest(F.expm1("prediction"), F.lit(0.0)).alias("estimate")
    predictions_df = model.predict(lines_df.filter(~is_training))
    estimates_df = overwrite_table(
        predictions_df.select("report_id", "line_no", actual, estimate),
        output_dir,
        "estimates",
    )
    metrics_df = estimates_df.withColumn(
        "baseline", train_df.agg(F.avg(actual)).scalar()
    ).agg(
        F.count(actual).alias("held_out_lines"),
        F.avg(F.abs(actual - F.col("estimate"))).alias("mean_absolute_error"),
        F.avg(F.abs(actual - F.col("baseline"))).alias("baseline_error"),
    )
    return report_metrics(estimates_df, metrics_df, output_dir)
