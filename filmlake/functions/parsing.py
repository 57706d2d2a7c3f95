"""Parsing of the text found in export logs and metadata documents.

Every function maps a Column to a Column and never raises on bad input, so a
single malformed value cannot fail a job; bad values become null and can be
flagged for quarantine instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted layout of a calendar date: 4-digit year, 1-2 digit month and day.
DATE_TEXT_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"
# A plain decimal number: optional sign, digits, optional fraction.
DECIMAL_TEXT_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date(c: Column | str) -> Column:
    """Date from `YYYY-M-D` text (blanks around ignored); anything else is null.

    Impossible dates such as 2021-02-30 give null, as do other layouts.
    """
    t = F.trim(_col(c))
    return F.when(t.rlike(DATE_TEXT_PATTERN), F.try_to_date(t, "yyyy-M-d"))


def is_bad_date(c: Column | str) -> Column:
    """True for non-null text that `parse_date` cannot turn into a date."""
    return _col(c).isNotNull() & parse_date(c).isNull()


def parse_number(c: Column | str) -> Column:
    """Double from decimal text such as `4`, `4.0` or ` 3.5 `; other text is null."""
    t = F.trim(_col(c))
    return F.when(t.rlike(DECIMAL_TEXT_PATTERN), t.try_cast("double"))


def parse_year(c: Column | str) -> Column:
    """Integer year from `1999` or `1999.0` (integer part, toward zero), else null."""
    t = F.trim(_col(c))
    whole = F.regexp_extract(t, r"^[+-]?[0-9]+", 0)
    return F.when(t.rlike(DECIMAL_TEXT_PATTERN), whole.try_cast("int"))


def round_to_int(c: Column | str) -> Column:
    """Round a double half away from zero to an int; null when out of range."""
    return F.round(_col(c)).try_cast("int")


def decade(year: Column | str) -> Column:
    """Release year rounded down to a multiple of ten."""
    return (F.floor(_col(year) / 10) * 10).cast("int")


def decade_label(year: Column | str) -> Column:
    """Decade written like `1990s`."""
    return F.concat(decade(year).cast("string"), F.lit("s"))


def decade_from_label(label: Column | str) -> Column:
    """Decade read back from a `1990s` label."""
    return F.regexp_replace(_col(label), "s$", "").try_cast("int")


def week_start(d: Column | str) -> Column:
    """The Monday on or before a date."""
    return F.trunc(_col(d), "week")


def weekday_monday0(d: Column | str) -> Column:
    """Day of the week, 0 = Monday ... 6 = Sunday."""
    return F.weekday(_col(d))


def is_json_object(c: Column | str) -> Column:
    """True when the text parses as one JSON object with nothing but white space around it.

    The parser stops after the first value.  Read as the only element of an array
    and as the value of a field, the text must still be one value.
    """
    t = _col(c)
    alone = F.json_array_length(F.concat(F.lit("["), t, F.lit("]"))) == 1
    enclosed = F.json_object_keys(F.concat(F.lit('{"k":'), t, F.lit("}"))).isNotNull()
    return F.coalesce(F.json_object_keys(t).isNotNull() & alone & enclosed, F.lit(False))
