"""Typed parsing of raw text: amounts and ISO dates. Failures give NULL, never an error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A plain decimal number: digits, then optionally a point and more digits.
PLAIN_DECIMAL = r"^[0-9]+(\.[0-9]+)?\z"
# An ISO calendar date written as yyyy-MM-dd.
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

AMOUNT_TYPE = T.DecimalType(18, 2)


def to_amount(col: Column | str) -> Column:
    """Decimal(18,2) from plain decimal text; anything else (``12,500``, ``n/a``) is NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(PLAIN_DECIMAL), c.try_cast(AMOUNT_TYPE))


def to_iso_date(col: Column | str) -> Column:
    """Date from ``yyyy-MM-dd`` text; other layouts and impossible dates are NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(ISO_DATE), F.try_to_date(c, "yyyy-MM-dd"))


def is_amount_violation(col: Column | str) -> Column:
    """True for a stripped, non-missing value that does not parse as an amount."""
    c = F.trim(F.col(col) if isinstance(col, str) else col)
    return c.isNotNull() & ~c.isin("", "NaN") & to_amount(c).isNull()


def is_date_violation(col: Column | str) -> Column:
    """True for a stripped, non-missing value that does not parse as an ISO date."""
    c = F.trim(F.col(col) if isinstance(col, str) else col)
    return c.isNotNull() & ~c.isin("", "NaN") & to_iso_date(c).isNull()
