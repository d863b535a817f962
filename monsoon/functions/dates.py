"""Reading the observation day out of its text.

Landed files carry the day as text, normally ``M/D/YYYY``. Three readings are in use, and they
deliberately disagree on malformed text:

- :func:`mdy_date` is strict: one or two digit month and day, four-digit year, nothing else,
  and a real calendar day. Anything else is null.
- :func:`slash_month_year` splits on ``/`` and reads the first and third parts as integers,
  white space ignored, with no calendar check (``2/30/2019`` still has a month and a year).
- :func:`text_month` / :func:`text_after_second_slash` slice the text as a SQL ``substr`` /
  ``locate`` expression would, keeping the year as text.

All are null-safe and never raise with ANSI mode on.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MDY_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_mdy_text(col: str | Column) -> Column:
    """True when the text has the exact form digits/digits/four digits."""
    return _c(col).rlike(MDY_PATTERN)


def mdy_date(col: str | Column) -> Column:
    """The calendar date of strict ``M/D/YYYY`` text, else null."""
    c = _c(col)
    return F.when(is_mdy_text(c), F.try_to_date(c, "M/d/yyyy"))


def try_int(col: Column) -> Column:
    """Text to integer, white space around it ignored; null when it is not an integer."""
    return F.trim(col).try_cast("int")


def slash_month_year(col: str | Column) -> tuple[Column, Column]:
    """(month, year): the first and third ``/``-separated parts read as integers, else null."""
    parts = F.split(_c(col), "/")
    return try_int(F.get(parts, 0)), try_int(F.get(parts, 2))


def text_month(col: str | Column) -> Column:
    """The text before the first ``/`` read as an integer; null when there is no ``/``."""
    c = _c(col)
    pos = F.locate("/", c)
    return F.when(pos > 0, try_int(F.substring_index(c, "/", 1)))


def text_after_second_slash(col: str | Column) -> Column:
    """Everything after the second ``/``, unchanged; the whole text when it has fewer than two."""
    c = _c(col)
    return F.when(
        c.rlike("^[^/]*/[^/]*/"), F.regexp_extract(c, r"(?s)^[^/]*/[^/]*/(.*)$", 1)
    ).otherwise(c)


def iso_text(date_col: Column) -> Column:
    """A date as ``YYYY-MM-DD`` text."""
    return F.date_format(date_col, "yyyy-MM-dd")
