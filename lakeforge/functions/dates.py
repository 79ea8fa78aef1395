"""Date expressions over delivered text and stored instants."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A calendar day written YYYY-MM-DD, optionally followed by a space and a
# clock time HH:MM, HH:MM:SS or HH:MM:SS.fraction.
ORDER_DAY_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?$"
# A calendar day written exactly YYYY-MM-DD.
ISO_DAY_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_order_day(text: Column | str) -> Column:
    """DATE from ``YYYY-MM-DD`` text, with an optional time after a space.

    Anything else (``MM/DD/YYYY``, empty text, impossible days, NULL) gives
    NULL without failing the query.
    """
    t = _col(text)
    return F.when(t.rlike(ORDER_DAY_PATTERN),
                  F.try_to_date(F.substring(t, 1, 10), "yyyy-MM-dd"))


def iso_day(text: Column | str) -> Column:
    """DATE from text that is exactly ``YYYY-MM-DD``; NULL otherwise."""
    t = _col(text)
    return F.when(t.rlike(ISO_DAY_PATTERN), F.try_to_date(t, "yyyy-MM-dd"))


def utc_date(ts: Column | str, session_tz: str) -> Column:
    """The UTC calendar day of an instant, whatever the session time zone."""
    return F.to_date(F.to_utc_timestamp(_col(ts), session_tz))


def day_text(d: Column | str) -> Column:
    """A DATE written back as ``YYYY-MM-DD`` text."""
    return F.date_format(_col(d), "yyyy-MM-dd")
