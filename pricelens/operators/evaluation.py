"""Regression metrics as single aggregations over (label, prediction) rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Double machine epsilon, 2^-52: the floor of |label| in the percentage error.
EPSILON = 2.0 ** -52


def metric_columns(label: str = "label", pred: str = "prediction") -> list[Column]:
    """rows, sse, sst, mae, rmse, mape_pct and r2_pct over the rows of a group."""
    y, p = F.col(label), F.col(pred)
    return [
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.pow(y - p, 2)).alias("sse"),
        (F.var_pop(y) * F.count(F.lit(1))).alias("sst"),
        F.avg(F.abs(y - p)).alias("mae"),
        F.sqrt(F.avg(F.pow(y - p, 2))).alias("rmse"),
        (F.lit(100.0) * F.avg(F.abs(y - p) / F.greatest(F.abs(y), F.lit(EPSILON)))).alias("mape_pct"),
    ]


def r2_pct(sse: Column, sst: Column) -> Column:
    """100 * (1 - SSE / SST); for constant labels 100 if the fit is perfect, else 0."""
    return (F.when(sst > 0, F.lit(100.0) * (F.lit(1.0) - sse / sst))
            .when(sse == 0, F.lit(100.0)).otherwise(F.lit(0.0)))


def regression_metrics(df: DataFrame, group_cols: list[str], label: str = "label",
                       pred: str = "prediction") -> DataFrame:
    """One row per group with rows, mae, rmse, mape_pct and r2_pct."""
    out = df.groupBy(*group_cols).agg(*metric_columns(label, pred))
    return out.withColumn("r2_pct", r2_pct(F.col("sse"), F.col("sst"))).drop("sse", "sst")


def compare_models(predictions: DataFrame) -> DataFrame:
    """One row per model: train and test R-squared and the test MAE, RMSE and MAPE."""
    per_split = regression_metrics(predictions, ["model", "split"])
    return per_split.groupBy("model").agg(
        F.max(F.when(F.col("split") == "train", F.col("r2_pct"))).alias("r2_train_pct"),
        F.max(F.when(F.col("split") == "test", F.col("r2_pct"))).alias("r2_test_pct"),
        F.max(F.when(F.col("split") == "test", F.col("mae"))).alias("mae"),
        F.max(F.when(F.col("split") == "test", F.col("rmse"))).alias("rmse"),
        F.max(F.when(F.col("split") == "test", F.col("mape_pct"))).alias("mape_pct"))
