"""How well forecasts of tag shares would have done: each method judged on weeks it did not see.

Every week with enough past and future serves once as the last known one. All methods forecast the same weeks from
there, so their errors can be compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from tagtrends.operators.weekly import WEEKLY_SHARES_CTE, weekly_shares

#: Weeks after which the seasons repeat.
YEAR = 52


def tag_share_backtest(activity: DataFrame, start: str, end: str, horizon: int = 4, history: int = 26) -> DataFrame:
    """(community, tag, method, horizon, forecasts, bias, mean_error, rms_error, skill): the errors of four ways to forecast a tag's weekly share.

    ``last`` repeats the last known share, ``mean`` takes the mean of the last ``history`` weeks, ``trend`` extends
    their least-squares line (within 0 and 1), and ``season`` repeats the share of the same week a year before. Forecasts reach 1 to ``horizon``
    weeks ahead. ``bias`` is the mean of forecast minus share, ``mean_error`` that of the distances. ``skill`` is the part of the squared
    error of ``last`` that a method avoids: 0 is no better, below 0 is worse, null where ``last`` makes no error.
    ``activity`` has one row per activity, exact copies count once. A range of less than a year and ``horizon`` weeks gives no rows.
    """
    shares, _, _ = weekly_shares(activity, start, end)
    by_week = Window.partitionBy("community", "tag").orderBy("week")
    past, x, y = by_week.rowsBetween(1 - history, 0), F.col("week").cast("double"), F.col("share")
    known = shares.select(
        "community", "tag", "week", y.alias("last"), F.count(y).over(past).alias("weeks"), F.avg(y).over(past).alias("mean"),
        F.regr_slope(y, x).over(past).alias("slope"), F.regr_intercept(y, x).over(past).alias("intercept"),
        F.collect_list(y).over(by_week.rowsBetween(1, horizon)).alias("next"), F.collect_list(y).over(by_week.rowsBetween(1 - YEAR, horizon - YEAR)).alias("year_before"),
    )
    ahead = known.where((F.col("weeks") == history) & (F.size("next") == horizon) & (F.size("year_before") == horizon)).select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("horizon"))
    trend = F.least(F.lit(1.0), F.greatest(F.lit(0.0), F.col("intercept") + F.col("slope") * (F.col("week") + F.col("horizon"))))
    methods = {"last": F.col("last"), "mean": F.col("mean"), "trend": trend, "season": F.get("year_before", F.col("horizon") - 1)}
    actual = F.get("next", F.col("horizon") - 1)
    errors = ahead.select("community", "tag", "horizon", (F.col("last") - actual).alias("naive"), F.explode(F.create_map(*[part for name, value in methods.items() for part in (F.lit(name), value - actual)])).alias("method", "error"))
    square = F.sum(F.col("error") ** 2)
    return errors.groupBy("community", "tag", "method", "horizon").agg(
        F.count(F.lit(1)).alias("forecasts"), F.avg("error").alias("bias"), F.avg(F.abs("error")).alias("mean_error"), F.sqrt(F.avg(F.col("error") ** 2)).alias("rms_error"),
        (1 - square / F.nullif(F.sum(F.col("naive") ** 2), F.lit(0.0))).alias("skill"),
    )


TAG_SHARE_BACKTEST_SQL = f"""{WEEKLY_SHARES_CTE},
origins AS (
  SELECT a.community, a.tag, a.w, avg(b.x) AS mean, regr_slope(b.x, b.w - a.w) AS slope, regr_intercept(b.x, b.w - a.w) AS level
  FROM dense a JOIN dense b ON a.community = b.community AND a.tag = b.tag AND b.w BETWEEN a.w - 25 AND a.w, bounds
  WHERE a.w BETWEEN lo + 51 AND hi - 4 GROUP BY ALL
),
pairs AS (
  SELECT o.*, t.w - o.w AS horizon, t.x AS actual, l.x AS last, s.x AS season
  FROM origins o JOIN dense t ON t.community = o.community AND t.tag = o.tag AND t.w BETWEEN o.w + 1 AND o.w + 4
  JOIN dense l ON l.community = o.community AND l.tag = o.tag AND l.w = o.w
  JOIN dense s ON s.community = o.community AND s.tag = o.tag AND s.w = t.w - 52
),
forecasts AS (
  SELECT community, tag, horizon, actual, last, 'last' AS method, last AS forecast FROM pairs
  UNION ALL SELECT community, tag, horizon, actual, last, 'mean', mean FROM pairs
  UNION ALL SELECT community, tag, horizon, actual, last, 'trend', least(1, greatest(0, level + slope * horizon)) FROM pairs
  UNION ALL SELECT community, tag, horizon, actual, last, 'season', season FROM pairs
)
SELECT community, tag, method, CAST(horizon AS INTEGER) AS horizon, count(*) AS forecasts, avg(forecast - actual) AS bias, avg(abs(forecast - actual)) AS mean_error,
  sqrt(avg((forecast - actual) ** 2)) AS rms_error, 1 - sum((forecast - actual) ** 2) / nullif(sum((last - actual) ** 2), 0) AS skill
FROM forecasts GROUP BY ALL"""
