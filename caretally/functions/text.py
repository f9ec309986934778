"""Text keys used to compare hospital names loosely."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def name_key(name: Column | str) -> Column:
    """Hospital name trimmed, inner white space collapsed to one space, lower-cased.

    Accents are kept; only case and spacing stop mattering.
    """
    c = F.col(name) if isinstance(name, str) else name
    trimmed = F.regexp_replace(c, r"^\s+|\s+$", "")
    return F.lower(F.regexp_replace(trimmed, r"\s+", " "))
