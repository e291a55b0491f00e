"""Date helpers for dates stored as text.

Stored dates are ``yyyy-MM-dd`` strings, some with unpadded month or day
(``2017-4-5``). They parse with one pattern; anything else becomes NULL rather
than failing the job. Parsed dates sort correctly, whereas the strings do not.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LOOSE_DAY_PATTERN = "yyyy-M-d"


def parse_loose_date(text: Column) -> Column:
    """``yyyy-M-d`` text (one- or two-digit month and day) to a date, else NULL."""
    well_formed = text.rlike(r"^\d{4}-\d{1,2}-\d{1,2}$")
    return F.when(well_formed, F.try_to_date(text, LOOSE_DAY_PATTERN))


def iso_day_prefix(text: Column) -> Column:
    """The first 10 characters when they are a valid ``yyyy-MM-dd`` date, else NULL."""
    head = F.substring(text, 1, 10)
    ok = head.rlike(r"^\d{4}-\d{2}-\d{2}$") & F.try_to_date(head, "yyyy-MM-dd").isNotNull()
    return F.when(ok, head)


def parse_wall_time(text: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text, or with ``/`` in the date, to a time without time zone, else NULL."""
    written = text.rlike(r"\A\d{4}([-/])\d{2}\1\d{2} \d{2}:\d{2}:\d{2}\z")
    return F.when(written, F.translate(text, "/", "-").try_cast("timestamp_ntz"))


def unpadded_parts(day: Column) -> list[Column]:
    """Year, month and day of a date as unpadded strings."""
    return [F.date_format(day, "y"), F.date_format(day, "M"), F.date_format(day, "d")]
