"""Declared schemas of the posting data, so no job pays for schema inference."""

from pyspark.sql import types as T

_STR = T.StringType()

HIRING_ORGANIZATION = T.StructType([
    T.StructField("name", _STR),
    T.StructField("sameAs", _STR),
])

ADDRESS = T.StructType([
    T.StructField("addressLocality", _STR),
    T.StructField("addressRegion", _STR),
    T.StructField("postalCode", _STR),
    T.StructField("addressCountry", _STR),
])

JOB_LOCATION = T.StructType([T.StructField("address", ADDRESS)])

BASE_SALARY = T.StructType([
    T.StructField("minValue", T.DoubleType()),
    T.StructField("maxValue", T.DoubleType()),
    T.StructField("unitText", _STR),
])

# The 19 fields of a schema.org JobPosting record as the feeds deliver them.
POSTING_FIELDS = T.StructType([
    T.StructField("id", _STR),
    T.StructField("title", _STR),
    T.StructField("normalizedTitle", _STR),
    T.StructField("occupationalCategory", T.ArrayType(_STR)),
    T.StructField("skills", T.ArrayType(_STR)),
    T.StructField("hiringOrganization", HIRING_ORGANIZATION),
    T.StructField("jobLocation", JOB_LOCATION),
    T.StructField("baseSalary", BASE_SALARY),
    T.StructField("salaryCurrency", _STR),
    T.StructField("employmentType", _STR),
    T.StructField("numberOfOpenings", T.LongType()),
    T.StructField("dateExpires", _STR),
    T.StructField("positionPeriod", _STR),
    T.StructField("incentiveCompensation", _STR),
    T.StructField("jobBenefits", _STR),
    T.StructField("specialCommitments", _STR),
    T.StructField("veteranCommitment", _STR),
    T.StructField("workHours", _STR),
    T.StructField("url", _STR),
])

# A captured posting: the record plus when it was captured and which monthly
# feed delivered it.
POSTINGS_SCHEMA = T.StructType(
    list(POSTING_FIELDS.fields)
    + [
        T.StructField("capturedAt", T.TimestampType()),
        T.StructField("feedMonth", _STR),
    ]
)

# The 17 fields that the skill jobs never read.
UNUSED_POSTING_FIELDS = (
    "positionPeriod", "hiringOrganization", "normalizedTitle", "baseSalary",
    "jobLocation", "dateExpires", "employmentType", "id",
    "incentiveCompensation", "jobBenefits", "numberOfOpenings",
    "salaryCurrency", "specialCommitments", "title", "url",
    "veteranCommitment", "workHours",
)

FEED_LINE_SCHEMA = T.StructType([
    T.StructField("file", _STR),
    T.StructField("value", _STR),
])

LINE_SCHEMA = T.StructType([T.StructField("value", _STR)])

# Lines of past years' files.
HISTORY_SCHEMA = "year bigint, value string"

OCCUPATION_PROGRAMS_SCHEMA = "occupation_code string, program_families array<string>"

SKILL_TERMS_SCHEMA = T.StructType([
    T.StructField("term", _STR),
    T.StructField("family", _STR),
])
