"""Share forecasts: exact on a linear series, and judged on held-out windows of real data."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tagtrends.functions import SHARE_COLUMNS
from tagtrends.operators.backtest import tag_share_backtest
from tagtrends.operators.forecast import tag_share_forecast
from tagtrends.operators.reports import zero_fill
from tagtrends.plans import catalog
from tests.conftest import data_dir


def test_linear_series_is_extended_exactly(spark):
    start = dt.date(2020, 1, 2)
    rows = [("t", start + dt.timedelta(days=7 * i), 0.1 + 0.05 * i) for i in range(6)]
    rows += [("flat", start + dt.timedelta(days=7 * i), 0.2) for i in range(6)]
    report = spark.createDataFrame(rows, f"tag string, start date, {SHARE_COLUMNS[-1]} double")
    got = {(r.tag, r.horizon): r for r in tag_share_forecast(report, 7, horizon=2, history=4).collect()}
    assert abs(got[("t", 1)].forecast_share - 0.40) < 1e-9
    assert abs(got[("t", 2)].forecast_share - 0.45) < 1e-9
    assert got[("t", 1)].start == start + dt.timedelta(days=42)
    assert abs(got[("flat", 2)].forecast_share - 0.2) < 1e-9


def test_held_out_windows_are_forecast_better_than_by_the_last_share(spark):
    report = zero_fill(catalog.relative_popularity_any_kind(spark, data_dir("sf0.1"))).cache()
    starts = sorted(r.start for r in report.select("start").distinct().collect())[:-1]  # the last window is cut short
    share, errors = F.col(SHARE_COLUMNS[-1]), []
    for held_out, last in list(zip(starts[1:], starts))[-5:]:
        forecast = tag_share_forecast(report.where(F.col("start") < F.lit(held_out)), 56, horizon=1, history=8)
        actual = report.where(F.col("start") == F.lit(held_out)).select("tag", share.alias("actual"))
        before = report.where(F.col("start") == F.lit(last)).select("tag", share.alias("before"))
        joined = forecast.join(actual, "tag").join(before, "tag")
        square = lambda name: F.sum((F.col(name) - F.col("actual")) ** 2)
        errors.append(joined.agg(square("forecast_share"), square("before"), F.sum("actual")).first())
    assert all(abs(total - 1) < 1e-6 for *_, total in errors)
    assert sum(error for error, *_ in errors) < sum(repeated for _, repeated, _ in errors)


def test_backtest_knows_which_method_fits_a_series(spark):
    # made up: one tag grows by an activity a week, the other has the rest of the site's hundred
    days = [dt.date(2020, 1, 2) + dt.timedelta(days=7 * i) for i in range(60)]
    rows = [("s", "q", 100 * i + n, "<grows>" if n < i + 10 else "<rest>", f"{day}T00:00:00.000") for i, day in enumerate(days) for n in range(100)]
    schema = "community string, kind string, source_id long, tags string, creation_date string"
    found = tag_share_backtest(spark.createDataFrame(rows + rows[:9], schema), str(days[0]), str(days[-1] + dt.timedelta(days=6)), horizon=2)
    got = {(r.tag, r.method, r.horizon): r for r in found.collect()}
    assert len(got) == 2 * 4 * 2 and {r.forecasts for r in got.values()} == {60 - 51 - 2}
    assert got["grows", "trend", 2].rms_error < 1e-9 and abs(got["grows", "trend", 2].skill - 1) < 1e-9
    assert abs(got["grows", "last", 2].bias + 0.02) < 1e-9 and got["grows", "last", 2].skill == 0
    assert abs(got["rest", "season", 1].bias - 0.52) < 1e-9 and got["rest", "season", 1].skill < 0
    assert tag_share_backtest(spark.createDataFrame([], schema), "2020-01-01", "2021-12-31").count() == 0
