"""Column expressions that type delivered text without ever failing.

Every function maps a text column to a typed column and yields NULL for text
that is not a clean value.  They are built only from Spark SQL functions, so
they stay inside whole-stage code generation and behave the same under ANSI
mode and without it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Any character that cannot appear in a plain decimal number (digits, a sign,
# a decimal point, blanks around it).  Text without such a character that
# Spark's numeric cast accepts is exactly a decimal number: the check rules
# out exponents, 'NaN', 'Infinity' and type suffixes, and the cast itself
# rejects misplaced signs and points and trims surrounding blanks.
NON_DECIMAL_CHAR = r"[^0-9.+ -]"
# A wall-clock time 'YYYY-MM-DD HH:MM:SS', 'T' allowed instead of the blank,
# optional fractional seconds.
TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?$"
# The delivery month inside a file name: four digits, a hyphen, two digits.
MONTH_IN_NAME = r"([0-9]{4}-[0-9]{2})"
INFINITY = float("inf")


def clean_text(col: Column) -> Column:
    """Text with surrounding blanks removed."""
    return F.trim(col)


def decimal_chars_only(text: Column) -> Column:
    return ~text.rlike(NON_DECIMAL_CHAR)


def parse_double(col: Column) -> Column:
    """Finite decimal number as double; anything else (abc, NaN, Infinity, 1e5) is NULL.

    Surrounding blanks are allowed: the cast trims them.
    """
    text = col
    value = text.try_cast("double")
    return F.when(decimal_chars_only(text) & (F.abs(value) < F.lit(INFINITY)), value)


def parse_truncated_int(col: Column) -> Column:
    """Decimal number truncated toward zero to int ('2.0' -> 2, '-3.7' -> -3).

    The integer digits are cut from the text itself, so no precision is lost
    through a floating-point detour; values outside the int range are NULL.
    """
    text = clean_text(col)
    is_number = decimal_chars_only(text) & text.try_cast("double").isNotNull()
    whole = F.substring_index(text, ".", 1)
    truncated = F.when(whole.isin("", "+", "-"), F.lit(0)).otherwise(whole.try_cast("int"))
    return F.when(is_number, truncated)


def parse_utc_timestamp(col: Column) -> Column:
    """Wall-clock text as a timestamp, read in the session time zone (UTC).

    Only 'YYYY-MM-DD HH:MM:SS' (or with 'T') with optional fractional seconds
    is accepted; impossible dates and other layouts are NULL.
    """
    text = clean_text(col)
    normalized = F.regexp_replace(text, "T", " ")
    return F.when(text.rlike(TIMESTAMP_TEXT), normalized.try_cast("timestamp"))


def month_from_name(name: Column) -> Column:
    """First 'dddd-dd' in a file name, else 'unknown'; the month is not validated."""
    found = F.regexp_extract(name, MONTH_IN_NAME, 1)
    return F.when(found != "", found).otherwise(F.lit("unknown"))


def base_name(path: Column) -> Column:
    """File name without its directories."""
    return F.regexp_replace(path, r"^.*/", "")


def read_file_name() -> Column:
    """Base name of the file that a row was read from, which Spark gives URL-encoded."""
    return F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B")))


def month_text(ts: Column) -> Column:
    """'YYYY-MM' of a timestamp with a four-digit year."""
    return F.when(ts.isNotNull(), F.format_string("%04d-%02d", F.year(ts), F.month(ts)))
