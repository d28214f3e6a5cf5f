"""Monthly premium forecast per category: a linear trend plus a calendar-month seasonal offset.

The model is fitted with a few grouped sums (closed-form least squares), so the work is a
distributed aggregation over the monthly series however long it grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _month_index(date_id):
    return (F.floor(date_id / 100) * 12 + F.pmod(date_id, F.lit(100)) - 1).cast("long")


def fit_trend_season(series: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Fits y = a + b*t + s[month] per category_code on (category_code, date_id, y).

    Returns the per-category trend (a, b, last_t) and the seasonal offsets (category_code,
    month, season), the mean de-trended residual of each calendar month.
    """
    data = (series.filter(F.col("y").isNotNull())
            .withColumn("t", _month_index(F.col("date_id")).cast("double")))
    sums = data.groupBy("category_code").agg(
        F.count(F.lit(1)).alias("n"), F.sum("t").alias("st"), F.sum("y").alias("sy"),
        F.sum(F.col("t") * F.col("t")).alias("stt"), F.sum(F.col("t") * F.col("y")).alias("sty"),
        F.max("t").alias("last_t"))
    denom = F.col("n") * F.col("stt") - F.col("st") * F.col("st")
    slope = F.when(denom != 0, (F.col("n") * F.col("sty") - F.col("st") * F.col("sy")) / denom) \
        .otherwise(F.lit(0.0))
    trend = (sums.withColumn("b", slope)
             .withColumn("a", (F.col("sy") - F.col("b") * F.col("st")) / F.col("n"))
             .select("category_code", "a", "b", "last_t"))
    season = (data.join(F.broadcast(trend), "category_code")
              .withColumn("month", F.pmod(F.col("date_id"), F.lit(100)).cast("int"))
              .groupBy("category_code", "month")
              .agg(F.avg(F.col("y") - F.col("a") - F.col("b") * F.col("t")).alias("season")))
    return trend, season


def forecast_premiums(series: DataFrame, horizon: int = 12) -> DataFrame:
    """(category_code, date_id, horizon, forecast_premium) for the ``horizon`` months after each
    category's last observed month."""
    trend, season = fit_trend_season(series)
    steps = (trend.select("category_code", "a", "b", "last_t",
                          F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h"))
             .withColumn("t", F.col("last_t") + F.col("h")))
    year = F.floor(F.col("t") / 12)
    month = (F.pmod(F.col("t"), F.lit(12)) + 1).cast("int")
    steps = steps.withColumn("date_id", (year * 100 + month).cast("int")).withColumn("month", month)
    return (steps.join(season, ["category_code", "month"], "left")
            .select("category_code", "date_id", F.col("h").cast("int").alias("horizon"),
                    (F.col("a") + F.col("b") * F.col("t") + F.coalesce(F.col("season"), F.lit(0.0)))
                    .alias("forecast_premium")))
