"""Silent employers, skill suggestions and the openings forecast, on rows made up for the tests and on the tables."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from laborlens.operators import forecast
from laborlens.sources.tables import read_postings
from tests.test_demand import postings


def at(day_of_year, hour=12):
    return dt.datetime(2018, 1, 1, hour, tzinfo=dt.timezone.utc) + dt.timedelta(days=day_of_year - 1)


def capture(name, day_of_year, hour=12):
    return {"id": f"{name}{day_of_year}", "hiringOrganization": {"name": name, "sameAs": None}, "capturedAt": at(day_of_year, hour)}


def months(spark, start, values):
    return spark.createDataFrame([(start + i, v) for i, v in enumerate(values)], "m int, openings long")


def test_forecast_of_series_worked_out_by_hand(spark):
    january = 2015 * 12
    level = forecast.forecast_openings(months(spark, january, [100] * 30), "2017-06").orderBy("month").collect()
    assert [r.month for r in level] == [f"2017-{m:02d}" for m in range(1, 13)]
    assert [tuple(r)[1:] for r in level] == [("test", 100, 100.0, 100.0, 100.0)] * 6 + [("future", None, 100.0, 100.0, 100.0)] * 6
    # Ten times the openings every December: only the same month a year before can tell.
    yearly = forecast.forecast_openings(months(spark, january, ([100] * 11 + [1000]) * 4), "2018-06").orderBy("month").collect()
    assert yearly[-1].month == "2018-12" and yearly[-1].predicted > 2 * yearly[-2].predicted


def test_forecast_without_enough_history(spark):
    for rows in (months(spark, 1, [1]).limit(0), months(spark, 2018 * 12 + 5, [7])):
        got = forecast.forecast_openings(rows, "2018-06").collect()
        assert len(got) == 12 and all(0 <= r.low <= r.predicted <= r.high for r in got)


def test_forecast_uses_nothing_of_the_test_months(spark, tables_root):
    known = forecast.openings_by_month(read_postings(spark, os.path.join(tables_root, "sf0.1"))).cache()
    changed = known.withColumn("openings", F.when(F.col("m") > 2017 * 12 + 11, 1).otherwise(F.col("openings")))
    columns = ["month", "predicted", "low", "high"]
    got = forecast.forecast_openings(known, "2018-06")
    test = [tuple(r) for r in got.filter("part = 'test'").select(columns).orderBy("month").collect()]
    assert test == [tuple(r) for r in forecast.forecast_openings(changed, "2018-06").filter("part = 'test'").select(columns).orderBy("month").collect()]
    error = forecast.forecast_error(got).first()
    assert error.median_error <= 0.2 and error.in_range >= 2
    assert got.filter("high - low >= predicted").count() == 0
    known.unpersist()
