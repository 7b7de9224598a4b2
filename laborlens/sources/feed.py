"""Parsing of raw monthly feed lines into typed posting rows.

Each line is parsed once into a VARIANT (``try_parse_json``: a malformed line
gives null, never an error) and the declared fields are read from it by type.
The line is parsed as the first of two elements of an array, because the parser
ignores whatever follows a complete value.
A field whose JSON value has another type becomes null on its own, with three
repairs seen in real feeds: a single string where a list is declared becomes
a one-element list, and a quoted integer count becomes that integer.  Lines
that are not one complete JSON object are quarantined with their file and
text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laborlens.schema import POSTING_FIELDS

_INT_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")
_NUMBER_RE = r"^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL.*)\z"


def _vtype(path: str) -> Column:
    return F.expr(f"schema_of_variant(variant_get(_v, '{path.replace('$', '$[0]', 1)}', 'variant'))")


def _vget(path: str, sql_type: str) -> Column:
    return F.expr(f"try_variant_get(_v, '{path.replace('$', '$[0]', 1)}', '{sql_type}')")


def _string(path: str) -> Column:
    return F.when(_vtype(path) == "STRING", _vget(path, "string"))


def _double(path: str) -> Column:
    return F.when(_vtype(path).rlike(_NUMBER_RE), _vget(path, "double"))


def _quoted_integer(path: str) -> Column:
    return (_vtype(path) == "STRING") & _vget(path, "string").rlike(r"^[+-]?[0-9]+\z")


def _long(path: str) -> Column:
    t = _vtype(path)
    return F.when(t.isin(*_INT_TYPES), _vget(path, "bigint")).when(
        _quoted_integer(path), _vget(path, "string").try_cast("bigint")
    )


def _string_list(path: str) -> Column:
    t = _vtype(path)
    return F.when(t.isin("ARRAY<STRING>", "ARRAY<VOID>"), _vget(path, "array<string>")).when(
        t == "STRING", F.array(_vget(path, "string"))
    )


def _object(path: str, fields) -> Column:
    return F.when(_vtype(path).startswith("OBJECT"), F.struct(*fields))


def _posting_columns() -> list[Column]:
    org = _object("$.hiringOrganization", [
        _string("$.hiringOrganization.name").alias("name"),
        _string("$.hiringOrganization.sameAs").alias("sameAs"),
    ])
    addr = "$.jobLocation.address"
    location = _object("$.jobLocation", [
        _object(addr, [
            _string(f"{addr}.{k}").alias(k)
            for k in ("addressLocality", "addressRegion", "postalCode", "addressCountry")
        ]).alias("address"),
    ])
    salary = _object("$.baseSalary", [
        _double("$.baseSalary.minValue").alias("minValue"),
        _double("$.baseSalary.maxValue").alias("maxValue"),
        _string("$.baseSalary.unitText").alias("unitText"),
    ])
    special = {
        "occupationalCategory": _string_list("$.occupationalCategory"),
        "skills": _string_list("$.skills"),
        "hiringOrganization": org,
        "jobLocation": location,
        "baseSalary": salary,
        "numberOfOpenings": _long("$.numberOfOpenings"),
    }
    return [special.get(f.name, _string(f"$.{f.name}")).alias(f.name) for f in POSTING_FIELDS.fields]


def feed_month(file: Column) -> Column:
    """The ``YYYY-MM`` in a feed file name such as ``jobpostings-2017-04.jsonl``."""
    m = F.regexp_extract(file, r"([0-9]{4}-[0-9]{2})", 1)
    return F.when(m != "", m)


def _parse_json(lines: DataFrame) -> DataFrame:
    """Add ``_v``, the parsed line; of a repeated key, the last value counts.

    Spark takes the setting for repeated keys when the expression is built, so it is put back at once.
    """
    conf, key = lines.sparkSession.conf, "spark.sql.variant.allowDuplicateKeys"
    before = conf.get(key)
    conf.set(key, "true")
    try:
        return lines.withColumn("_v", F.expr("try_parse_json('[' || value || ',0]')"))
    finally:
        conf.set(key, before)


def parse_feed_lines(lines: DataFrame) -> DataFrame:
    """Every feed line with its parsed fields and flags.

    Adds the 19 posting fields, ``file``, ``feedMonth``, and the flags
    ``parsed`` (a complete JSON object), ``blank`` (empty after trimming
    white space) and ``repaired`` (a list given as one string, or a quoted
    integer count).
    """
    v = _parse_json(lines)
    alone = F.expr("try_variant_get(_v, '$[1]', 'int') = 0 and variant_get(_v, '$[2]', 'variant') is null")
    is_object = F.coalesce(_vtype("$").startswith("OBJECT") & alone, F.lit(False))
    repaired = (
        (_vtype("$.occupationalCategory") == "STRING")
        | (_vtype("$.skills") == "STRING")
        | _quoted_integer("$.numberOfOpenings")
    )
    return v.select(
        *_posting_columns(),
        "file",
        feed_month(F.col("file")).alias("feedMonth"),
        "value",
        is_object.alias("parsed"),
        F.col("value").rlike(r"^\s*\z").alias("blank"),
        F.coalesce(is_object & repaired, F.lit(False)).alias("repaired"),
    )


def posting_rows(parsed: DataFrame) -> DataFrame:
    """Rows of lines that parsed, with the posting columns, file and feedMonth."""
    cols = [f.name for f in POSTING_FIELDS.fields] + ["file", "feedMonth"]
    return parsed.filter("parsed").select(*cols)


def quarantined_lines(parsed: DataFrame) -> DataFrame:
    return parsed.filter(~F.col("parsed")).select("file", "value")


def feed_ingest_summary(parsed: DataFrame) -> DataFrame:
    """Per feed file: lines, parsed, quarantined, blank and repaired lines."""
    return parsed.groupBy("file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if("parsed").alias("parsed"),
        F.count_if(~F.col("parsed")).alias("quarantined"),
        F.count_if("blank").alias("blank"),
        F.count_if("repaired").alias("repaired"),
    )
