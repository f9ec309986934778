"""Calendar keys derived from the reporting week.

Two families exist on purpose.  Summaries over the raw table take the year as
the unvalidated text before the first ``/`` (so a malformed week still has a
year); summaries over the cleaned table take year and month from the parsed
date (so a malformed week has NULL year and month).
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def year_text(week: Column | str) -> Column:
    """Raw text before the first ``/``; the whole text when there is none."""
    return F.substring_index(_col(week), "/", 1)


def year_number(date: Column | str) -> Column:
    """Calendar year of a date as int; NULL date gives NULL."""
    return F.year(_col(date))


def month_number(date: Column | str) -> Column:
    """Calendar month of a date as int; NULL date gives NULL."""
    return F.month(_col(date))


def month_key(date: Column | str) -> Column:
    """Zero-padded ``yyyy-MM`` month of a date, e.g. ``2021-03``."""
    return F.date_format(_col(date), "yyyy-MM")


def month_label(year: Column | str, month: Column | str) -> Column:
    """Unpadded ``year-month`` label, e.g. ``2021-3``; NULL when a part is NULL."""
    return F.concat(_col(year).cast("string"), F.lit("-"), _col(month).cast("string"))


def split_part(text: Column | str, delimiter: str, index: int) -> Column:
    """Part ``index`` (from 0) of ``text`` split on a literal delimiter; NULL past the end."""
    return F.get(F.split(_col(text), re.escape(delimiter)), index)
