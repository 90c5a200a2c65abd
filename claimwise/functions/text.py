"""Text cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Values that mean "no value" in the raw files: the empty field and the text NaN.
MISSING_TOKENS = ("", "NaN")

# Text that stands for a missing value once a table is cleaned.
MISSING_TEXT = "NA"


def strip_spaces(col: Column | str) -> Column:
    """Remove leading and trailing U+0020 spaces; tabs and other blanks stay."""
    return F.trim(F.col(col) if isinstance(col, str) else col)


def nullify_tokens(col: Column | str, tokens=MISSING_TOKENS) -> Column:
    """NULL where the value is exactly one of ``tokens`` (case-sensitive)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(~c.isin(*tokens), c)


def clean_text(col: Column | str, tokens=MISSING_TOKENS) -> Column:
    """Strip padding, then turn missing tokens into NULL."""
    return nullify_tokens(strip_spaces(col), tokens)


def is_present(col: Column | str) -> Column:
    """True when a cleaned text value is neither NULL nor the missing text."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNotNull() & (c != F.lit(MISSING_TEXT))
