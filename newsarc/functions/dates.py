"""The archive's readings of ``published_date``.

Sites give dates in many shapes, so the analyses read them in four different ways,
and each analysis keeps the reading it was defined with:

* :func:`prefix_year` - the first four characters, unvalidated.
* :func:`lenient_month` - the month of a lenient date-time reading (``yyyy``,
  ``yyyy-M``, ``yyyy-M-d``, optionally a time and a zone offset), in UTC.
* :func:`strict_date` - exactly ``yyyy-MM-dd`` and a real calendar date.
* :func:`repaired_date` - exactly ``yyyy-M-d`` (one- or two-digit month and day)
  and a real calendar date.

All of them give NULL instead of failing on bad input, whatever the session's ANSI
setting, and none depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

STRICT_DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
REPAIRED_DATE_SHAPE = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"
# A time after the date, then a zone designator (Z, +hh:mm, or a zone name).
_ZONE_AFTER_TIME = r"[T ][0-9]{1,2}(:[0-9]{1,2}){0,2}([.][0-9]*)?\s*[A-Za-z+-]"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def prefix_year(col: Column | str) -> Column:
    """First four characters of the string (the whole string if shorter)."""
    return F.substring(_c(col), 1, 4)


def lenient_utc_timestamp(col: Column | str) -> Column:
    """Lenient date-time reading as a UTC wall-clock ``timestamp_ntz``.

    Strings with a zone are converted to UTC; strings without one are read as they
    stand.  Surrounding spaces are ignored; impossible dates and anything else give
    NULL.
    """
    c = _c(col)
    zoned = F.to_utc_timestamp(c.try_cast("timestamp"), F.current_timezone()).cast("timestamp_ntz")
    return F.when(F.trim(c).rlike(_ZONE_AFTER_TIME), zoned).otherwise(c.try_cast("timestamp_ntz"))


def lenient_month(col: Column | str) -> Column:
    """Month (1-12) of the lenient date-time reading in UTC; NULL if that fails or the year has not four digits."""
    return F.when(F.trim(_c(col)).rlike(r"^[0-9]{4}(-|\z)"), F.month(lenient_utc_timestamp(col)))


def strict_date(col: Column | str) -> Column:
    """``yyyy-MM-dd`` with two-digit month and day and a real date, else NULL."""
    c = _c(col)
    return F.when(c.rlike(STRICT_DATE_SHAPE), F.try_to_date(c, "yyyy-MM-dd"))


def repaired_date(col: Column | str) -> Column:
    """``yyyy-M-d`` with one- or two-digit month and day and a real date, else NULL."""
    c = _c(col)
    return F.when(c.rlike(REPAIRED_DATE_SHAPE), F.try_to_date(c, "yyyy-M-d"))


def pad_date_day(col: Column | str) -> Column:
    """Zero-pad a one-digit month or day of a ``yyyy-M-d`` string."""
    c = _c(col)
    padded = F.regexp_replace(c, r"^([0-9]{4})-([0-9])-", "$1-0$2-")
    return F.regexp_replace(padded, r"^([0-9]{4}-[0-9]{2})-([0-9])$", "$1-0$2")
