"""Column expressions built from Spark's own functions (no UDFs)."""
from claimwise.functions.parse import to_amount, to_iso_date
from claimwise.functions.text import is_present, nullify_tokens, strip_spaces

__all__ = [ "to_amount", "to_iso_date", "is_present",
           "nullify_tokens", "strip_spaces"]
