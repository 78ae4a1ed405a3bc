"""Date and month expressions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO 8601 as accepted at intake: a date, optionally followed by T and a time
# with optional fraction, optionally followed by Z or a +-HH:mm offset.
ISO_INSTANT = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2})"
    r"(T([0-9]{2}:[0-9]{2}:[0-9]{2})(\.[0-9]+)?(Z|([+-])([0-9]{2}):([0-9]{2}))?)?\z"
)


def parse_iso_instant(text: Column) -> Column:
    """UTC wall-clock time of an ISO text as ``timestamp_ntz``; null if unusable.

    The offset is applied by arithmetic on the local time, so the result does
    not depend on the session time zone. Fractions are kept to microseconds.
    A date alone means midnight UTC. Impossible calendar values give null.
    """
    def part(i: int) -> Column:
        return F.regexp_extract(text, ISO_INSTANT, i)

    day, clock, fraction = part(1), part(3), part(4)
    sign, off_h, off_m = part(6), part(7), part(8)
    clock_text = F.when(clock == "", F.lit("00:00:00")).otherwise(clock)
    micros = F.substring(fraction, 1, 7)  # the point and six digits
    local = F.concat(day, F.lit(" "), clock_text, micros).try_cast("timestamp_ntz")
    offset_minutes = F.when(
        sign == "", F.lit(0)
    ).otherwise(
        F.when(sign == "-", F.lit(-1)).otherwise(F.lit(1))
        * (off_h.cast("int") * 60 + off_m.cast("int"))
    )
    offset_ok = (sign == "") | ((off_h.cast("int") <= 23) & (off_m.cast("int") <= 59))
    return F.when(
        text.rlike(ISO_INSTANT) & offset_ok,
        F.timestamp_add("MINUTE", -offset_minutes, local),
    )



def month_start(ts: Column) -> Column:
    """First day of the month of a timestamp or date, as a date."""
    return F.trunc(F.to_date(ts), "MM")


def period_label(day: Column) -> Column:
    """``yyyy-MM`` of a date."""
    return F.date_format(day, "yyyy-MM")


def wall_clock(value) -> Column:
    """A ``timestamp_ntz`` literal for a naive datetime or a date (midnight).

    Built from its text, so neither the Python process's zone nor the session
    zone can shift it.
    """
    if isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        value = dt.datetime.combine(value, dt.time())
    return F.lit(value.isoformat(" ")).cast("timestamp_ntz")
