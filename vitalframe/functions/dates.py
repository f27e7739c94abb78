"""Dates that arrive as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def calendar_day(col: Column | str) -> Column:
    """Midnight of a day written MM/DD/YYYY or YYYY-MM-DD with leading zeros; null for anything else.

    Days that no calendar has, such as 02/30/2023, are null too.
    """
    text = F.trim(F.col(col) if isinstance(col, str) else col)
    iso = F.regexp_replace(text, r"^([0-9]{2})/([0-9]{2})/([0-9]{4})\z", "$3-$1-$2")
    return F.when(iso.rlike(r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), iso.try_cast("date").cast("timestamp_ntz"))
