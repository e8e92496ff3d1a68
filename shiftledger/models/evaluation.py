"""Model evaluation results and metrics."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftledger.operators.ranking import with_running_total
from shiftledger.sources.store import overwrite_table

log = logging.getLogger(__name__)


class EvaluationResult(NamedTuple):
    predictions: DataFrame
    metrics: dict[str, float | None]


def report_metrics(
    predictions_df: DataFrame, metrics_df: DataFrame, output_dir: str
) -> EvaluationResult:
    """Write and log the single-row `metrics_df`, and return its values with the predictions."""
    metrics = overwrite_table(metrics_df, output_dir, "metrics").first().asDict()
    log.info("Evaluation written to %s: %s", output_dir, metrics)
    return EvaluationResult(predictions_df, metrics)


def area_under_roc(df: DataFrame, label_col: str, score_col: str) -> DataFrame:
    """Compute exact ROC AUC: the probability that a positive outranks a negative (ties count 0.5)."""
    positives = F.col("positives")
    negatives = F.col("negatives")
    score_counts_df = df.groupBy(score_col).agg(
        F.count_if(label_col).alias("positives"),
        F.count_if(~F.col(label_col)).alias("negatives"),
    )
    cumulative_df = with_running_total(
        score_counts_df, [score_col], "negatives", "negatives_so_far"
    )
    negative_fraction_below = F.try_divide(
        F.col("negatives_so_far") - negatives / 2, "group_total"
    )
    return cumulative_df.agg(
        F.sum(positives + negatives).alias("lines"),
        F.try_divide(
            F.sum(positives * negative_fraction_below), F.sum(positives)
        ).alias("area_under_roc"),
    )
