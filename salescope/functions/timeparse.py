"""Timestamp and date parsing for purchase messages and the catalog."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 date-time: T or a space between date and time; Z, an offset or no zone.
ISO_DATETIME = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)?$"


def iso_text_to_timestamp(s: Column) -> Column:
    """Parse ISO-8601 text to an instant; text without a zone is UTC.

    Returns null for text that does not match the pattern or names an
    impossible date or time.
    """
    zoned = F.when(s.rlike(r"(Z|[+-]\d{2}(:?\d{2})?)$"), s).otherwise(F.concat(s, F.lit("Z")))
    zoned = F.regexp_replace(zoned, r"([+-]\d{2})(\d{2})$", "$1:$2")
    zoned = F.regexp_replace(zoned, r"([+-]\d{2})$", "$1:00")
    # ISO-8601 allows hh:mm without seconds; the parser needs them.
    zoned = F.regexp_replace(zoned, r"^(\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2})(Z|[+-])", "$1:00$2")
    return F.when(s.rlike(ISO_DATETIME), F.try_to_timestamp(F.regexp_replace(zoned, " ", "T")))


def epoch_millis_to_timestamp(ms: Column) -> Column:
    """Epoch milliseconds (possibly fractional) to an instant; null outside the years 1 to 9999."""
    inside = (ms >= F.lit(-62135596800000)) & (ms < F.lit(253402300800000))
    return F.timestamp_micros(F.when(inside, F.round(ms * F.lit(1000))).try_cast("bigint"))


_MONTHS = "Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec"


def release_day(c: Column | str) -> Column:
    """Read a catalog release date: ``YYYY-MM-DD`` or ``Mon D, YYYY``.

    Anything else (``Coming soon``, ``Q3 2025``, empty text) and impossible
    dates give null.
    """
    col = F.col(c) if isinstance(c, str) else c
    s = F.trim(col)
    iso = F.when(s.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(s, "yyyy-MM-dd"))
    long_form = F.when(
        s.rlike(rf"^({_MONTHS}) \d{{1,2}}, \d{{4}}$"),
        F.try_to_date(s, "MMM d, yyyy"),
    )
    return F.coalesce(iso, long_form)


def monday_of_week(ts: Column) -> Column:
    """Monday starting the ISO week of a timestamp (as a date)."""
    return F.to_date(F.date_trunc("week", ts))
