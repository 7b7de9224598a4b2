"""Expressions over posting fields: occupation, employer, place, pay, dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Occupation code prefix of computer occupations (SOC 2010 group 15-11).
COMPUTING_CODE = "15-11"

# Multipliers that turn an offered pay amount into annual pay, by pay period.
ANNUAL_PAY_FACTORS = {"YEAR": 1, "MONTH": 12, "WEEK": 52, "HOUR": 2080, "HOURLY": 2080}


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strip_ws(col) -> Column:
    """Remove surrounding white space (any of space, tab, LF, VT, FF, CR)."""
    return F.regexp_replace(_c(col), r"^\s+|\s+\z", "")


def category_text(categories="occupationalCategory") -> Column:
    """Occupation codes, nulls skipped, joined by single spaces ("" for null)."""
    return F.concat_ws(" ", _c(categories))


def matches_occupation(categories="occupationalCategory", code: str = COMPUTING_CODE) -> Column:
    """True when the joined code text contains ``code`` anywhere (a substring test).

    ``["11-3021.00", "15-1121.00"]`` and ``["115-110"]`` match; ``["15-", "11"]``
    does not, because of the joining space; a null list never matches.
    """
    return F.coalesce(category_text(categories).contains(code), F.lit(False))


def has_skills(skills="skills") -> Column:
    """A non-null, non-empty skills list (``[""]`` counts as non-empty)."""
    return F.coalesce(F.size(_c(skills)) > 0, F.lit(False))


def is_document(categories="occupationalCategory", skills="skills", code: str = COMPUTING_CODE) -> Column:
    """A computing posting that lists at least one skill: one TF-IDF document."""
    return matches_occupation(categories, code) & has_skills(skills)


def employer(organization="hiringOrganization") -> Column:
    """Employer name trimmed and lower-cased; null when missing or empty."""
    name = F.lower(strip_ws(_c(organization).getField("name")))
    return F.when(name != "", name)


def region(location="jobLocation") -> Column:
    """State of the posting: addressRegion trimmed and upper-cased; null if empty."""
    r = F.upper(strip_ws(_c(location).getField("address").getField("addressRegion")))
    return F.when(r != "", r)


def title_role(title="title") -> Column:
    """Job title trimmed, inner white space collapsed, lower-cased."""
    return F.lower(F.trim(F.regexp_replace(_c(title), r"\s+", " ")))


def annual_pay(salary="baseSalary", currency="salaryCurrency") -> Column:
    """Offered minimum pay per year in USD, or null when it cannot be stated.

    Needs currency USD and a positive minimum; the pay period (YEAR, MONTH,
    WEEK, HOUR or HOURLY, any case and padding) gives the yearly multiplier.
    """
    unit = F.upper(strip_ws(_c(salary).getField("unitText")))
    factor = F.lit(None).cast("double")
    for name, mult in reversed(list(ANNUAL_PAY_FACTORS.items())):
        factor = F.when(unit == name, F.lit(float(mult))).otherwise(factor)
    minimum = _c(salary).getField("minValue")
    ok = (F.upper(strip_ws(_c(currency))) == "USD") & (minimum > 0)
    return F.when(ok, minimum * factor)


def first_category(categories="occupationalCategory") -> Column:
    return F.get(F.filter(_c(categories), lambda x: x.isNotNull()), 0)


def major_group(categories="occupationalCategory") -> Column:
    """First two characters of the first non-null occupation code, trimmed."""
    first = strip_ws(first_category(categories))
    return F.when(first.isNotNull(), F.substring(first, 1, 2))


def utc_date(ts="capturedAt") -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_c(ts)) / F.lit(86_400_000_000)).cast("int"))


def utc_month(ts="capturedAt") -> Column:
    """``YYYY-MM`` of an instant in UTC."""
    d = utc_date(ts)
    return F.format_string("%04d-%02d", F.year(d), F.month(d))


def month_index(month_text: Column) -> Column:
    """Months since year 0 of a ``YYYY-MM`` string (null if malformed)."""
    ok = month_text.rlike(r"^\d{4}-\d{2}\z")
    y = F.substring(month_text, 1, 4).try_cast("int")
    m = F.substring(month_text, 6, 2).try_cast("int")
    return F.when(ok, y * 12 + m - 1)


def week_start(ts="capturedAt") -> Column:
    """Monday 00:00 UTC on or before the instant."""
    days = F.floor(F.unix_micros(_c(ts)) / F.lit(86_400_000_000))
    # 1970-01-01 was a Thursday, three days after a Monday.
    monday = days - F.pmod(days + 3, F.lit(7))
    return F.timestamp_seconds(monday * 86_400)
