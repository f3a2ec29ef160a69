"""Column expressions shared by the operators.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
Date helpers are independent of the session time zone: epoch seconds are
turned into UTC calendar days arithmetically, and date texts are parsed with
an explicit UTC offset.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400

# Age band labels of the viewer dimension, checked in this order; any other
# integer is 'Old' and a missing age is 'Unknown'.
AGE_BANDS = [
    (5, 12, "Gradeschooler"),
    (13, 19, "Teenager"),
    (20, 35, "Young"),
    (36, 55, "Midlife"),
]


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def valid_rating(c: str | Column = "rating", low: int = 1, high: int = 5) -> Column:
    """True for a star rating in [low, high]; null and 0 ("no rating") are invalid."""
    r = col(c)
    return r.isNotNull() & (r >= low) & (r <= high)


def strip_ws(c: str | Column) -> Column:
    """Remove surrounding white space (spaces, tabs, carriage returns, new lines)."""
    return F.regexp_replace(col(c), r"^\s+|\s+$", "")


def norm_text(c: str | Column) -> Column:
    """Trimmed, lower-cased text; an empty result becomes null."""
    s = F.lower(strip_ws(c))
    return F.when(s == "", F.lit(None)).otherwise(s)


def age_group(c: str | Column = "age") -> Column:
    """Age band label of an integer age code (null age gives 'Unknown')."""
    a = col(c)
    expr = F.when(a.isNull(), F.lit("Unknown"))
    for lo, hi, label in AGE_BANDS:
        expr = expr.when((a >= lo) & (a <= hi), F.lit(label))
    return expr.otherwise(F.lit("Old"))


def release_year(c: str | Column = "title") -> Column:
    """Year of the first '(dddd)' group of a title as a double, null when absent."""
    y = F.regexp_extract(col(c), r"\(([0-9]{4})\)", 1)
    return F.when(y == "", F.lit(None).cast("double")).otherwise(y.cast("double"))


def epoch_day(c: str | Column) -> Column:
    """UTC calendar date of epoch seconds."""
    return F.date_from_unix_date(F.floor(col(c) / F.lit(SECONDS_PER_DAY)).cast("int"))


def month_label(day: str | Column) -> Column:
    """'yyyy-MM' label of a date."""
    d = col(day)
    return F.format_string("%04d-%02d", F.year(d), F.month(d))


def epoch_month(c: str | Column) -> Column:
    """'yyyy-MM' label of the UTC month of epoch seconds."""
    return month_label(epoch_day(c))


DATE_TIME_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def parse_utc_datetime(c: str | Column) -> Column:
    """Parse 'yyyy-MM-dd HH:mm:ss' text as a UTC timestamp; null when it does not parse."""
    s = col(c)
    ts = F.try_to_timestamp(F.concat(s, F.lit(" +0000")), F.lit("yyyy-MM-dd HH:mm:ss Z"))
    return F.when(s.rlike(DATE_TIME_RE), ts)


def utc_datetime_epoch(c: str | Column) -> Column:
    """Whole epoch seconds of 'yyyy-MM-dd HH:mm:ss' text read as UTC."""
    return F.unix_seconds(parse_utc_datetime(c))


def split_tokens(c: str | Column, sep_regex: str, lower: bool = False) -> Column:
    """Split delimited text into trimmed, non-empty tokens (null text gives an empty list)."""
    s = col(c)
    if lower:
        s = F.lower(s)
    parts = F.transform(F.split(F.coalesce(s, F.lit("")), sep_regex), lambda t: strip_ws(t))
    return F.filter(parts, lambda t: t != "")


def dot(a: str | Column, b: str | Column) -> Column:
    """Dot product of two equal-length numeric arrays."""
    return F.aggregate(F.zip_with(col(a), col(b), lambda x, y: x * y), F.lit(0.0), lambda acc, v: acc + v)
