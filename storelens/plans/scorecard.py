"""Results scorecard: forecast accuracy, churn AUC, validation and drift against targets.

Each input is a small result table (or ``None`` when that stage did not run); a
missing input gives result and status 'N/A'.  Validation and drift statuses are
derived from the results, never assumed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MAPE_TARGET = 12.0
AUC_TARGET = 0.88


def _na(spark: SparkSession, metric: str, target: str) -> DataFrame:
    return spark.createDataFrame([(metric, target, "N/A", "N/A")], "metric string, target string, result string, status string")


def _pass(cond) -> object:
    return F.when(cond, F.lit("PASS")).otherwise(F.lit("FAIL"))


def scorecard(
    forecast_metrics: DataFrame | None,
    auc: DataFrame | None,
    validation: DataFrame | None,
    drift: DataFrame | None,
    spark: SparkSession | None = None,
) -> DataFrame:
    """Four rows: Forecast MAPE, Churn AUC, Validation checks, Drift (metric, target, result, status)."""
    spark = spark or next(x for x in (forecast_metrics, auc, validation, drift) if x is not None).sparkSession
    rows = []
    if forecast_metrics is None:
        rows.append(_na(spark, "Forecast MAPE", "<= 12%"))
    else:
        rows.append(
            forecast_metrics.select(
                F.lit("Forecast MAPE").alias("metric"),
                F.lit("<= 12%").alias("target"),
                F.coalesce(F.format_string("%.2f", F.col("mape")), F.lit("N/A")).alias("result"),
                F.when(F.col("mape").isNull(), F.lit("N/A")).otherwise(_pass(F.col("mape") <= MAPE_TARGET)).alias("status"),
            )
        )
    if auc is None:
        rows.append(_na(spark, "Churn AUC", ">= 0.88"))
    else:
        rows.append(
            auc.select(
                F.lit("Churn AUC").alias("metric"),
                F.lit(">= 0.88").alias("target"),
                F.coalesce(F.format_string("%.4f", F.col("auc")), F.lit("N/A")).alias("result"),
                F.when(F.col("auc").isNull(), F.lit("N/A")).otherwise(_pass(F.col("auc") >= AUC_TARGET)).alias("status"),
            )
        )
    if validation is None:
        rows.append(_na(spark, "Validation checks", "all passed"))
    else:
        rows.append(
            validation.agg(
                F.count_if(F.col("status") == "PASS").alias("_p"),
                F.count(F.lit(1)).alias("_t"),
                F.count_if(F.col("status") == "FAIL").alias("_f"),
            ).select(
                F.lit("Validation checks").alias("metric"),
                F.lit("all passed").alias("target"),
                F.concat(F.col("_p").cast("string"), F.lit("/"), F.col("_t").cast("string")).alias("result"),
                _pass(F.col("_f") == 0).alias("status"),
            )
        )
    if drift is None:
        rows.append(_na(spark, "Drift", "all stable"))
    else:
        rows.append(
            drift.agg(
                F.count_if(F.col("status") == "Stable").alias("_s"),
                F.count(F.lit(1)).alias("_t"),
            ).select(
                F.lit("Drift").alias("metric"),
                F.lit("all stable").alias("target"),
                F.concat(F.col("_s").cast("string"), F.lit("/"), F.col("_t").cast("string")).alias("result"),
                _pass(F.col("_s") == F.col("_t")).alias("status"),
            )
        )
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out
