"""Strict typing of text fields, as the feeds are landed.

A bad field never fails or drops a row: it becomes NULL. The rules are strict so
that a value means the same on every engine:

* a date is ISO ``yyyy-MM-dd`` text naming a real calendar day;
* a number is an optional minus sign, digits, and an optional ``.digits``.

Everything stays a JVM expression (regex test plus ``try_cast``), so typing is
part of whole-stage code generation and costs no Python round trip.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
NUMBER_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_iso_date(c: str | Column) -> Column:
    """ISO ``yyyy-MM-dd`` text to a date; any other text, '' or NULL to NULL."""
    c = _col(c)
    return F.when(c.rlike(ISO_DATE_PATTERN), c.try_cast("date"))


def parse_number(c: str | Column) -> Column:
    """Plain decimal text to a double; commas, signs, letters or '' to NULL."""
    c = _col(c)
    return F.when(c.rlike(NUMBER_PATTERN), c.try_cast("double"))


def unparseable(raw: str | Column, typed: Column) -> Column:
    """True where a value was sent (not NULL, not blank) but failed to type."""
    raw = _col(raw)
    return raw.isNotNull() & (F.trim(raw) != "") & typed.isNull()
