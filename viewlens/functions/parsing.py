"""Parsing of raw dump lines and dump file names into typed columns.

A dump line is ``project title views bytes`` separated by single spaces. Splitting keeps
empty tokens, so a doubled space shifts the fields and the line usually loses its count.
The count is accepted when it is an optional ``-``, digits and optionally ``.`` plus digits;
the integer part is the value, and a value outside signed 64 bits is rejected.

Date and hour come only from the file name ``pageviews-YYYYMMDD-HH0000.gz``; they are the
file's labels and are never shifted to a time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted form of the count token (``\z``: end of input, so a trailing newline is rejected).
COUNT_FORM = r"^-?[0-9]+(\.[0-9]+)?\z"
# The same form, capturing the integer part.
COUNT_VALUE = r"^(-?[0-9]+)(?:\.[0-9]+)?\z"
# Date part of a dump file name, with the hour when it is followed by ``0000``:
# ``pageviews-YYYYMMDD-`` (19 characters) or ``pageviews-YYYYMMDD-HH0000`` (25).
FILE_TIME = r"pageviews-[0-9]{8}-(?:[0-9]{2}0000)?"


def tokens(value: Column) -> Column:
    """Split at every single space, keeping empty and trailing empty tokens."""
    return F.split(value, " ", -1)


def token(parts: Column, index: int) -> Column:
    """Zero-based token, null past the end (never raises, whatever the ANSI setting)."""
    return F.get(parts, F.lit(index))


def count_has_form(tok: Column) -> Column:
    """True when the token has the accepted count form (fit in 64 bits not checked)."""
    return F.coalesce(tok.rlike(COUNT_FORM), F.lit(False))


def parse_count(tok: Column) -> Column:
    """Integer part of an accepted count token as a long; null on junk or overflow.

    One regex both checks the form and captures the integer part (empty when the form is
    wrong, which ``try_cast`` turns into null).
    """
    return F.regexp_extract(tok, COUNT_VALUE, 1).try_cast("long")


def file_time_match(file_name: Column) -> Column:
    """The first ``pageviews-YYYYMMDD-[HH0000]`` part of a file name, or ``""``."""
    return F.regexp_extract(file_name, FILE_TIME, 0)


def file_date(file_name: Column) -> Column:
    """``yyyyMMdd`` after ``pageviews-`` and before the next ``-``; null if absent or invalid."""
    return F.try_to_date(F.substring(file_time_match(file_name), 11, 8), "yyyyMMdd")


def file_hour(file_name: Column) -> Column:
    """The two digits after the date when followed by ``0000``; null without a valid date."""
    digits = F.substring(file_time_match(file_name), 20, 2)
    return F.when(file_date(file_name).isNotNull(), digits.try_cast("int"))
