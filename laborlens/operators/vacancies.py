"""Postings over time: reposts, versions of an offer, and the stock of open vacancies."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from laborlens.functions import postings as P
from laborlens.functions.text import skills_sentence
from laborlens.operators.postings import occupation_code, parse_expiry_date
from laborlens.operators.stats import with_scalar


def employer_repost_rate(postings: DataFrame) -> DataFrame:
    """Per employer: rows, re-captures, reposts and the share of rows that are either.

    A re-capture has an earlier row with the same id, a repost an earlier row with another id and the same url.
    For the latter each url's earliest id and the earliest time of any other id are enough.
    """
    keys = [P.employer().alias("employer"), "id", "url", "capturedAt"]
    captures = postings.select(*keys).groupBy("employer", "id", "url", "capturedAt").agg(F.count("*").alias("n"))
    first_of_id = postings.groupBy("id").agg(F.min("capturedAt").alias("id_first"))
    ids = postings.filter(F.col("url").isNotNull()).groupBy("url", "id").agg(F.min("capturedAt").alias("at"))
    first = ids.groupBy("url").agg(F.min(F.struct("at", "id")).alias("first"))
    others = ids.join(first, "url")
    second = others.filter("id != first.id").groupBy("url").agg(F.min("at").alias("second"))
    others = others.join(second, "url").select(
        "url", "id", F.when(F.col("id") == F.col("first.id"), F.col("second")).otherwise(F.col("first.at")).alias("other_first")
    )
    # Rows without a url are spread by their id.
    recapture = F.col("id_first") < F.col("capturedAt")
    repost = F.coalesce(F.col("other_first") < F.col("capturedAt"), F.lit(False))

    def rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("n")).otherwise(0))

    return captures.join(first_of_id, "id").join(others, ["url", "id"], "left").groupBy("employer").agg(
        F.sum("n").alias("rows"),
        rows_where(recapture).alias("recaptures"),
        rows_where(repost).alias("reposts"),
        (rows_where(recapture | repost) / F.sum("n")).alias("repost_rate"),
    )


def posting_version_history(postings: DataFrame) -> DataFrame:
    """Each id's offers as dated versions; a version lasts until a tracked value changes.

    Rows with the same id and capture time are one capture, which takes the greatest value of each column.
    """
    tracked = {
        "skills": F.when(F.col("skills").isNotNull(), skills_sentence("skills")),
        "min_pay": F.col("baseSalary.minValue"),
        "max_pay": F.col("baseSalary.maxValue"),
        "pay_unit": F.col("baseSalary.unitText"),
        "openings": F.col("numberOfOpenings"),
        "expires": F.col("dateExpires"),
        "url": F.col("url"),
    }
    captures = postings.groupBy("id", "capturedAt").agg(*[F.max(value).alias(name) for name, value in tracked.items()])
    by_time = Window.partitionBy("id").orderBy("capturedAt")
    differing = F.array_compact(F.array(*[
        F.when(~F.col(name).eqNullSafe(F.lag(name).over(by_time)), F.lit(name)) for name in sorted(tracked)
    ]))
    is_first = F.lag("capturedAt").over(by_time).isNull()
    versions = (
        captures.withColumn("changed", F.when(is_first, F.array().cast("array<string>")).otherwise(differing))
        .withColumn("_starts", (is_first | (F.size("changed") > 0)).cast("int"))
        .withColumn("version", F.sum("_starts").over(by_time).cast("int"))
        .groupBy("id", "version")
        .agg(
            F.min("capturedAt").alias("valid_from"),
            F.count("*").alias("captures"),
            F.min_by("changed", "capturedAt").alias("changed"),
            *[F.max(name).alias(name) for name in tracked],
        )
    )
    valid_to = F.lead("valid_from").over(Window.partitionBy("id").orderBy("version"))
    return versions.select("id", "version", "valid_from", valid_to.alias("valid_to"), "captures", "changed", *tracked)


def _month_number(date: Column) -> Column:
    return F.year(date) * 12 + F.month(date) - 1


def offer_periods(postings: DataFrame, *more: Column) -> DataFrame:
    """For each id, the dates of its first and last capture (``opens``, ``last``) and its latest expiry date (``expires``)."""
    captured = P.utc_date("capturedAt")
    return postings.groupBy("id").agg(
        F.min(captured).alias("opens"), F.max(captured).alias("last"),
        F.max(parse_expiry_date(F.col("dateExpires"))).alias("expires"), *more)


def vacancy_survival(postings: DataFrame) -> DataFrame:
    """How long vacancies stay open, per occupation group: the Kaplan-Meier estimate.

    A vacancy ends on its expiry date, if that lies between its last capture and the last capture of all.  Others are
    known to have been open up to their last capture, or to the last of all if they expire later; they count as at
    risk until then.  One row for each number of days after which vacancies ended.
    """
    codes = F.filter(F.transform(F.coalesce("occupationalCategory", F.array().cast("array<string>")), occupation_code), lambda c: c.isNotNull())
    groups = F.array_distinct(F.flatten(F.collect_set(F.transform(codes, lambda c: F.substring(c, 1, 2)))))
    periods = offer_periods(postings, groups.alias("groups"))
    periods = with_scalar(periods, periods.agg(F.max("last").alias("until")), "until")
    ended = F.coalesce((F.col("expires") >= F.col("last")) & (F.col("expires") <= F.col("until")), F.lit(False))
    end = F.when(ended, F.col("expires")).when(F.col("expires") > F.col("until"), F.col("until")).otherwise(F.col("last"))
    counts = (
        periods.select(F.explode("groups").alias("major_group"), F.datediff(end, F.col("opens")).alias("days"), ended.alias("did_end"))
        .groupBy("major_group", "days").agg(F.count("*").alias("left"), F.count_if("did_end").alias("ended"))
    )
    # From here on a group has at most one row for each day of the time observed.
    by_days = Window.partitionBy("major_group").orderBy("days")
    at_risk = F.sum("left").over(by_days.rowsBetween(0, Window.unboundedFollowing))
    rates = counts.withColumn("at_risk", at_risk).filter("ended > 0")
    survival = F.product(1 - F.col("ended") / F.col("at_risk")).over(by_days.rowsBetween(Window.unboundedPreceding, 0))
    return rates.select("major_group", "days", "at_risk", "ended", survival.alias("survival"))


def month_ends(postings: DataFrame) -> list[dt.date]:
    """The last day of every calendar month in which postings were captured, and of those between."""
    first, last = postings.agg(*[F.last_day(P.utc_date(f("capturedAt"))) for f in (F.min, F.max)]).first()
    days = []
    while first and first <= last:
        days.append(first)
        after = first + dt.timedelta(days=1)
        first = dt.date(after.year + after.month // 12, after.month % 12 + 1, 1) - dt.timedelta(days=1)
    return days


def offers_on_day(postings: DataFrame, days: Sequence[dt.date] | None = None) -> DataFrame:
    """What every posting that was open on each of these days offered then; by default on the last day of every month.

    A posting is open from its first capture until its last one or its expiry date, whichever is later.  Each version
    of an offer looks up the days that it covers, so no day's postings come together in one task.
    """
    days = sorted(set(month_ends(postings) if days is None else days))
    listed = F.array(*[F.lit(day) for day in days]).cast("array<date>")
    periods = offer_periods(postings).select("id", "opens", F.greatest("last", "expires").alias("closes"))
    versions = posting_version_history(postings).withColumns({
        "first": P.utc_date("valid_from"), "next": P.utc_date("valid_to")}).join(periods, "id")
    covered = F.filter(listed, lambda day: (F.col("first") <= day) & F.coalesce(F.col("next") > day, F.lit(True))
                       & (F.col("opens") <= day) & (F.col("closes") > day))
    return versions.select(F.explode(covered).alias("day"), "id", "version", "skills", "min_pay", "max_pay", "pay_unit", "openings")


def open_vacancies_by_month(postings: DataFrame) -> DataFrame:
    """Computing vacancies opened, closed and still open at the end of each calendar month.

    A vacancy opens with its first capture and closes on its last capture or expiry date, whichever is later.
    """
    vacancies = offer_periods(postings, F.max(P.matches_occupation()).alias("computing")).filter("computing")

    def event(date: Column, opened: int, closed: int, seen: int) -> Column:
        return F.struct(_month_number(date).alias("m"), F.lit(opened).alias("opened"), F.lit(closed).alias("closed"),
                        F.lit(seen).alias("seen"))

    events = vacancies.select(F.inline(F.array(
        event(F.col("opens"), 1, 0, 1), event(F.greatest("last", "expires"), 0, 1, 0), event(F.col("last"), 0, 0, 1)
    ))).groupBy("m").agg(F.sum("opened").alias("opened"), F.sum("closed").alias("closed"), F.max("seen").alias("seen"))
    # From here on there is at most one row per calendar month.
    every, by_month = Window.partitionBy(), Window.partitionBy().orderBy("m")
    months = (
        events.withColumn("end", F.max(F.when(F.col("seen") == 1, F.col("m"))).over(every))
        .withColumn("next", F.coalesce(F.lead("m").over(by_month), F.col("end") + 1))
        .filter(F.col("m") <= F.col("end"))
        .select("opened", "closed", F.posexplode(F.sequence("m", F.least(F.col("next") - 1, F.col("end")))).alias("gap", "m"))
    )
    opened, closed = (F.when(F.col("gap") == 0, F.col(c)).otherwise(0) for c in ("opened", "closed"))
    return months.select(
        F.format_string("%04d-%02d", F.floor(F.col("m") / 12), F.col("m") % 12 + 1).alias("month"),
        opened.alias("opened"),
        closed.alias("closed"),
        F.sum(opened - closed).over(by_month).alias("open_at_end"),
    )
