"""How records of people are compared across tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from claimwise.functions.text import is_present


def name_key(name: str) -> Column:
    """The Soundex code of a cleaned first name, so that spelling variants agree."""
    return F.when(is_present(name), F.soundex(F.lower(F.col(name))))


def phone_key(phone: str, least_digits: int = 7) -> Column:
    """The last ten digits of a phone, which leaves out country prefixes and punctuation."""
    digits = F.regexp_replace(F.col(phone), "[^0-9]", "")
    return F.when(is_present(phone) & (F.length(digits) >= least_digits), F.right(digits, F.lit(10)))
