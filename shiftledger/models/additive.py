"""Additive regression on categorical factors: a global mean plus an effect per factor level."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from shiftledger.functions.dates import parse_date
from shiftledger.functions.names import fold_name
from shiftledger.functions.quantities import null_to_zero
from shiftledger.operators.joins import KEY_ROWS, join_key_metrics, key_rows
from shiftledger.sources.store import overwrite_table

LINE_FACTORS = ("maquina", "producto", "operador", "weekday")


def with_line_factors(raw_df: DataFrame) -> DataFrame:
    """Derive `LINE_FACTORS` from raw columns, normalizing names so variants share one effect."""
    normalized_cols = {
        name: fold_name(F.col(name)) for name in ("maquina", "producto", "operador")
    }
    return raw_df.withColumns(
        {**normalized_cols, "weekday": F.dayname(parse_date(F.col("fecha")))}
    )


class AdditiveModel:
    """A model persisted in a directory as a `summary` row and one effects table per factor."""

    def __init__(self, spark: SparkSession, model_dir: str) -> None:
        self.spark = spark
        self.folder = model_dir
        reader = spark.read.schema("factors array<string>, mean double")
        self.summary: Row = reader.parquet(f"{model_dir}/summary").first()

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        target_col: str,
        factors: Sequence[str],
        model_dir: str,
        shrinkage: float = 3.0,
    ) -> "AdditiveModel":
        """Fit the string-valued factors sequentially, each on the residuals of the previous ones.

        Each effect is a mean residual, regularized by `shrinkage` pseudo-observations of zero.
        """
        mean = df.agg(null_to_zero(F.avg(target_col))).first()[0]
        fitted_df = df.withColumn("prediction", F.lit(mean))
        residual = F.col(target_col) - F.col("prediction")
        effect = (F.sum(residual) / (F.count("*") + shrinkage)).alias("effect")
        for factor in factors:
            aggregated_df = fitted_df.groupBy(factor).agg(effect, key_rows())
            effects_df = overwrite_table(aggregated_df, model_dir, f"{factor}_effects")
            fitted_df = _add_effects(fitted_df, effects_df, factor)
        summary_df = df.sparkSession.range(1, numPartitions=1).select(
            F.lit(list(factors)).alias("factors"), F.lit(mean).alias("mean")
        )
        overwrite_table(summary_df, model_dir, "summary")
        return cls(df.sparkSession, model_dir)

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a `prediction` column. Factor levels not seen in training have zero effect."""
        predictions_df = df.withColumn("prediction", F.lit(self.summary.mean))
        for factor in self.summary.factors:
            reader = self.spark.read.schema(
                f"{factor} string, effect double, {KEY_ROWS} bigint"
            )
            effects_df = reader.parquet(f"{self.folder}/{factor}_effects")
            predictions_df = _add_effects(predictions_df, effects_df, factor)
        return predictions_df


def _add_effects(df: DataFrame, effects_df: DataFrame, factor: str) -> DataFrame:
    joined_df = join_key_metrics(df, effects_df, factor, "left")
    prediction = F.col("prediction") + null_to_zero(F.col("effect"))
    return joined_df.withColumn("prediction", prediction).drop("effect")
