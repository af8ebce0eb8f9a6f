"""Event-time parsing, UTC calendar fields and time texts.

Spark timestamps are instants.  Every helper here works on epoch
microseconds, so hours, days and clock texts are UTC ones whatever the
session's time zone.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, functions as F

from pingscope.functions.numeric import round_half_even

# ISO-8601 date-time with optional seconds and fraction and a mandatory offset.
ISO_WITH_OFFSET = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}:?[0-9]{2})$"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_iso_instant(text: Column | str) -> Column:
    """ISO-8601 text with a UTC offset to an instant; anything else is null.

    Never raises: impossible dates and hours, empty text, words and text
    without an offset give null.
    """
    t = _c(text)
    with_seconds = F.regexp_replace(t, "^(.{16})(Z|[+-])", "$1:00$2")
    return F.when(t.rlike(ISO_WITH_OFFSET), with_seconds.try_cast("timestamp"))


def micros(ts: Column | str) -> Column:
    """Microseconds since the epoch."""
    return F.unix_micros(_c(ts))


def floor_time(ts: Column | str, seconds: int) -> Column:
    """Start of the epoch-aligned bucket of ``seconds`` holding ``ts``."""
    width = int(seconds) * 1_000_000
    m = micros(ts)
    return F.timestamp_micros(m - F.pmod(m, F.lit(width)))


def hour_start(ts: Column | str) -> Column:
    """Start of the UTC hour holding ``ts``."""
    return floor_time(ts, 3600)


_DAY_US = 86_400_000_000


def utc_literal(text: str) -> Column:
    """A timestamp literal such as ``'2025-04-06 00:00:00'`` read as UTC
    (text that names its own offset keeps it)."""
    t = text.strip().replace(" ", "T", 1)
    if not re.search(r"(Z|[+-][0-9]{2}:?[0-9]{2})$", t):
        t += "Z"
    return F.lit(t).cast("timestamp")


def utc_day(ts: Column | str) -> Column:
    """UTC calendar date of ``ts``."""
    return F.date_from_unix_date(F.floor(micros(ts) / F.lit(_DAY_US)).cast("int"))


def utc_hour_of_day(ts: Column | str) -> Column:
    """UTC hour of day (0 to 23) of ``ts``."""
    return F.pmod(F.floor(micros(ts) / F.lit(3_600_000_000)), F.lit(24)).cast("int")


def _time_of_day(us_of_day: Column) -> Column:
    secs = (us_of_day / F.lit(1_000_000)).cast("long")
    return F.concat_ws(":", F.lpad((secs / 3600).cast("long").cast("string"), 2, "0"),
                       F.lpad(((secs / 60).cast("long") % 60).cast("string"), 2, "0"),
                       F.lpad((secs % 60).cast("string"), 2, "0"))


def clock_text(ts: Column | str) -> Column:
    """``HH:mm:ss`` of ``ts`` in UTC."""
    return _time_of_day(F.pmod(micros(ts), F.lit(_DAY_US)))


def elapsed_ms(started: Column | str, finished: Column | str, digits: int = 2) -> Column:
    """Elapsed milliseconds between two instants, rounded half to even.

    Computed from whole microseconds so that ties such as 123.455 ms are
    exact before rounding.
    """
    diff = micros(finished) - micros(started)
    if digits == 2:
        return F.rint(diff.cast("double") / F.lit(10.0)) / F.lit(100.0)
    return round_half_even(diff.cast("double") / F.lit(1000.0), digits)


def zoned_iso_text(ts: Column | str, zone: str | Column) -> Column:
    """ISO-8601 local time of ``ts`` in ``zone`` with the offset in force.

    ``yyyy-MM-ddTHH:mm:ss``, then ``.ffffff`` only when the microseconds are
    not zero, then ``+HH:MM`` / ``-HH:MM`` under the zone's rules, daylight
    saving included.
    """
    t = _c(ts)
    z = F.lit(zone) if isinstance(zone, str) else zone
    local = F.from_utc_timestamp(t, z)
    offset_min = ((F.unix_micros(local) - F.unix_micros(t)) / F.lit(60_000_000)).cast("long")
    sign = F.when(offset_min < 0, F.lit("-")).otherwise(F.lit("+"))
    off_abs = F.abs(offset_min)
    offset = F.concat(sign, F.lpad((off_abs / 60).cast("long").cast("string"), 2, "0"), F.lit(":"),
                      F.lpad((off_abs % 60).cast("string"), 2, "0"))
    frac_us = F.pmod(F.unix_micros(t), F.lit(1_000_000))
    frac = F.when(frac_us != 0, F.concat(F.lit("."), F.lpad(frac_us.cast("string"), 6, "0"))).otherwise(F.lit(""))
    local_us = F.unix_micros(local)
    day = F.date_from_unix_date(F.floor(local_us / F.lit(_DAY_US)).cast("int")).cast("string")
    return F.concat(day, F.lit("T"), _time_of_day(F.pmod(local_us, F.lit(_DAY_US))), frac, offset)
