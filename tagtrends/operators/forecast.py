"""Forecasts of each tag's share of a site's activity from its past share series.

Per tag, a least-squares line is fitted to the share over the most recent ``history`` windows
and extended ``horizon`` windows ahead; the forecast is clipped to [0, 1]. The fit needs only
five sums per tag (n, sum x, sum y, sum xy, sum x^2), computed by one aggregation, so no tag's
series is ever gathered in one place. A tag with a single point (or a flat x) forecasts its mean.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagtrends.functions import SHARE_COLUMNS


def tag_share_forecast(report: DataFrame, interval_days: int, horizon: int = 3, history: int = 8) -> DataFrame:
    """(tag, start, end, horizon, forecast_share, fitted_windows, slope_per_window).

    ``report`` is the zero-filled popularity report; the share is the all-kinds level share.
    """
    share = F.col(SHARE_COLUMNS[-1])
    windows = report.select("start").distinct()
    order = Window.orderBy(F.col("start").desc())
    # The distinct window starts form a small table bounded by the report's date range.
    recent = (
        windows.withColumn("_back", F.row_number().over(order) - 1)
        .withColumn("_last", F.max("start").over(Window.partitionBy()))
        .where(F.col("_back") < history)
    )
    points = report.join(F.broadcast(recent), "start", "inner").select(
        "tag", "_last", (-F.col("_back")).cast("double").alias("x"), share.alias("y")
    )
    sums = points.groupBy("tag").agg(
        F.max("_last").alias("_last"),
        F.count(F.lit(1)).alias("n"), F.sum("x").alias("sx"), F.sum("y").alias("sy"),
        F.sum(F.col("x") * F.col("y")).alias("sxy"), F.sum(F.col("x") * F.col("x")).alias("sxx"),
    )
    denom = F.col("n") * F.col("sxx") - F.col("sx") * F.col("sx")
    slope = F.when(denom != 0, (F.col("n") * F.col("sxy") - F.col("sx") * F.col("sy")) / denom).otherwise(F.lit(0.0))
    fit = sums.withColumn("slope", slope).withColumn("intercept", (F.col("sy") - F.col("slope") * F.col("sx")) / F.col("n"))
    steps = fit.select("tag", "n", "slope", "intercept", "_last", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h"))
    value = F.col("intercept") + F.col("slope") * F.col("h").cast("double")
    return steps.select(
        "tag",
        F.date_add("_last", F.col("h") * interval_days).alias("start"),
        F.date_add("_last", (F.col("h") + 1) * interval_days).alias("end"),
        F.col("h").alias("horizon"),
        F.least(F.greatest(value, F.lit(0.0)), F.lit(1.0)).alias("forecast_share"),
        F.col("n").alias("fitted_windows"),
        F.col("slope").alias("slope_per_window"),
    )
