"""Conversion of landed text fields to typed values.

Landed files carry every field as text. A field is first cleaned (spaces
trimmed; the tokens ``NULL``, ``null`` and empty text read as NULL) and then
converted. Each converter returns NULL when the text does not have an accepted
form, so ``cleaned is not null and converted is null`` marks a field that fails.
All of it is built from Spark SQL expressions, so conversion runs inside
whole-stage code generation with no Python in the row path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text read as NULL after trimming.
NULL_TOKENS = ["NULL", "null", ""]
# Accepted boolean spellings, compared in lower case.
TRUE_WORDS = ["true", "t", "yes", "y", "on", "1"]
FALSE_WORDS = ["false", "f", "no", "n", "off", "0"]

# Patterns end in \z: a $ would also match before a final newline.
_ISO_TS = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?\z"
_US_TS = r"^(\d{2})/(\d{2})/(\d{4}) (\d{2}:\d{2}:\d{2})\z"
_ISO_DATE = r"^\d{4}-\d{2}-\d{2}\z"
_US_DATE = r"^(\d{2})/(\d{2})/(\d{4})\z"
_INTEGER = r"^-?\d+\z"


def clean(c: Column) -> Column:
    """Trim spaces; NULL tokens become NULL."""
    t = F.trim(c)
    return F.when(t.isin(*NULL_TOKENS), F.lit(None).cast("string")).otherwise(t)


def to_timestamp(t: Column) -> Column:
    """'YYYY-MM-DD HH:MM:SS[.ffffff]' (space or 'T') or 'MM/DD/YYYY HH:MM:SS'."""
    us = F.regexp_replace(t, _US_TS, "$3-$1-$2 $4")
    return (F.when(t.rlike(_ISO_TS), t.try_cast("timestamp_ntz"))
            .when(t.rlike(_US_TS), us.try_cast("timestamp_ntz")))


def to_date(t: Column) -> Column:
    """'YYYY-MM-DD' or 'MM/DD/YYYY'; impossible dates give NULL."""
    us = F.regexp_replace(t, _US_DATE, "$3-$1-$2")
    return (F.when(t.rlike(_ISO_DATE), t.try_cast("date"))
            .when(t.rlike(_US_DATE), us.try_cast("date")))


def to_decimal(t: Column, precision: int = 18, scale: int = 2) -> Column:
    """Optional minus, digits, optional point with 1..scale digits; overflow gives NULL."""
    pattern = rf"^-?\d+(\.\d{{1,{scale}}})?\z" if scale > 0 else _INTEGER
    return F.when(t.rlike(pattern), t.try_cast(f"decimal({precision},{scale})"))


def to_integer(t: Column) -> Column:
    """Optional minus and digits only; thousands separators fail."""
    return F.when(t.rlike(_INTEGER), t.try_cast("bigint"))


def to_boolean(t: Column) -> Column:
    low = F.lower(t)
    return F.when(low.isin(*TRUE_WORDS), F.lit(True)).when(low.isin(*FALSE_WORDS), F.lit(False))
