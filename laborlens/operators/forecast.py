"""Forecasts of the openings that new computing vacancies will offer."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laborlens.functions import postings as P

# Months forecast, and months at the end of the history that are forecast as a test.
HORIZON = 6

# What may be weighed: how far a new month moves the level, and how much the same month a year before counts.
LEVEL_WEIGHTS = (0.0, 0.1, 0.2, 0.4, 0.6, 0.8)
YEAR_WEIGHTS = (0.0, 0.25, 0.5, 0.75)

# Standard deviations on either side of the forecast that hold four values in five.
FOUR_IN_FIVE = 1.2816


def openings_by_month(postings: DataFrame) -> DataFrame:
    """Openings of the computing vacancies first captured in each month (``m``: months since year 0).

    A vacancy offers the greatest number of openings that any of its rows states, 0 if none does.
    """
    first = P.utc_date(F.min("capturedAt"))
    vacancies = postings.groupBy("id").agg(
        F.max(P.matches_occupation()).alias("computing"), (F.year(first) * 12 + F.month(first) - 1).alias("m"),
        F.coalesce(F.max("numberOfOpenings"), F.lit(0)).alias("openings"))
    return vacancies.filter("computing").groupBy("m").agg(F.sum("openings").alias("openings"))


def forecast_openings(months: DataFrame, last_month: str) -> DataFrame:
    """Forecast the six months after ``last_month`` (part ``future``), and the six up to it from those before (``test``).

    ``months`` is the result of :func:`openings_by_month`.  A month is forecast as a blend of the level so far, smoothed
    exponentially, and the same month a year before.  The weights are those with the least squared error when each month
    of the history is forecast from those before it; that error also gives the range, ``low`` to ``high``, which should
    hold four values in five.  Months without vacancies count as 0, and without any history the forecast is 0.
    """
    year, month = map(int, last_month.split("-"))
    end = year * 12 + month - 1
    # One row from here on: the list has one entry for each calendar month.
    history = months.filter(F.col("m") <= end).agg(
        F.map_from_entries(F.collect_list(F.struct("m", F.col("openings").cast("double")))).alias("known"), F.min("m").alias("start"))
    parts = F.array(*[F.struct(F.lit(name).alias("part"), F.lit(until).alias("until"))
                      for name, until in (("test", end - HORIZON), ("future", end))])
    weights = F.array(*[F.struct(F.lit(a).alias("a"), F.lit(s).alias("s")) for a, s in product(LEVEL_WEIGHTS, YEAR_WEIGHTS)])

    def openings(m):
        return F.coalesce(F.try_element_at("known", m), F.lit(0.0))

    def expected(level, m):
        """The blend for month m; the level alone where no month a year before is known."""
        return F.when(m - 12 >= F.col("start"), level + F.col("s") * (openings(m - 12) - level)).otherwise(level)

    def follow(state, m):
        n = state["n"] + 1
        error = F.when(n > 1, openings(m) - expected(state["level"], m)).otherwise(0.0)
        # The first months are averaged, so that none of them sets the level alone.
        level = state["level"] + F.greatest(F.col("a"), 1 / n) * (openings(m) - state["level"])
        return F.struct(n.alias("n"), level.alias("level"), (state["squares"] + error * error).alias("squares"))

    nothing = F.struct(F.lit(0).alias("n"), F.lit(0.0).alias("level"), F.lit(0.0).alias("squares"))
    past = F.when(F.col("start") <= F.col("until"), F.sequence("start", "until")).otherwise(F.array().cast("array<int>"))
    fits = (
        history.select("known", "start", F.inline(parts))
        .select("*", F.inline(weights))
        .withColumn("fit", F.aggregate(past, nothing, follow))
    )
    best = fits.groupBy("part").agg(F.min_by(F.struct(*fits.columns), F.struct("fit.squares", "a", "s")).alias("best")).select("best.*")
    ahead = best.select("*", F.explode(F.sequence(F.lit(1), F.lit(HORIZON))).alias("ahead")).withColumn("m", F.col("until") + F.col("ahead"))
    predicted = F.greatest(expected(F.col("fit.level"), F.col("m")), F.lit(0.0))
    # The level and both weights are fitted to the same months, which makes their errors look smaller than they are.
    variance = F.col("fit.squares") / F.greatest(F.col("fit.n") - 3, F.lit(1))
    margin = FOUR_IN_FIVE * F.sqrt(variance * (1 + (F.col("ahead") - 1) * F.col("a") * F.col("a")))
    return ahead.select(
        F.format_string("%04d-%02d", F.floor(F.col("m") / 12), F.col("m") % 12 + 1).alias("month"), "part",
        F.when(F.col("part") == "test", openings(F.col("m")).cast("long")).alias("actual"),
        predicted.alias("predicted"), F.greatest(predicted - margin, F.lit(0.0)).alias("low"), (predicted + margin).alias("high"))


def forecast_error(forecast: DataFrame) -> DataFrame:
    """How far the test months were off: the median share of the actual openings, and the months within their range."""
    off = F.try_divide(F.abs(F.col("predicted") - F.col("actual")), F.col("actual"))
    return forecast.filter("part = 'test'").agg(
        F.median(off).alias("median_error"), F.count_if(F.col("actual").between(F.col("low"), F.col("high"))).alias("in_range"))
