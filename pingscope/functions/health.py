"""Uptime and status rules of the dashboards."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, functions as F

from pingscope.functions.numeric import round_half_even
from pingscope.schemas import OK_CODES, SLOW_MS, UPTIME_FLOOR


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_error(status: Column | str = "status_code", ok_codes: Iterable[int] = OK_CODES) -> Column:
    """A ping is an error when its status is known and not a success code.

    A null status is not an error (it still counts as a ping); 0, meaning no
    connection, and codes such as 204 are errors.
    """
    s = _c(status)
    return s.isNotNull() & ~s.isin(list(ok_codes))


def uptime_pct(total: Column | str = "total_pings", errors: Column | str = "error_count") -> Column:
    """Share of successful pings in percent; null when there are no pings."""
    t = _c(total)
    return F.try_divide((t - _c(errors)).cast("double"), t.cast("double")) * F.lit(100.0)


def service_status(uptime: Column | str = "uptime_pct", latency: Column | str = "avg_latency",
                   slow_ms: float = SLOW_MS, uptime_floor: float = UPTIME_FLOOR) -> Column:
    """OK / SLOW / DOWN, first match wins.

    DOWN when uptime is below the floor (any error at the default floor of
    100); SLOW when mean latency is above ``slow_ms`` (exactly ``slow_ms`` is
    not slow, and a null or NaN latency is never slow); otherwise OK.
    """
    u, lat = _c(uptime), _c(latency)
    slow = lat.isNotNull() & ~F.isnan(lat) & (lat > F.lit(float(slow_ms)))
    return (F.when(u < F.lit(float(uptime_floor)), F.lit("DOWN"))
            .when(slow, F.lit("SLOW"))
            .otherwise(F.lit("OK")))


def status_text(status: Column | str = "status", uptime: Column | str = "uptime_pct") -> Column:
    """Display text of a status: DOWN carries the uptime to one decimal."""
    return F.when(_c(status) == "DOWN",
                  F.format_string("DOWN (uptime %.1f%%)", round_half_even(_c(uptime), 1))
                  ).otherwise(_c(status))


def latency_text(latency: Column | str = "avg_latency", status: Column | str | None = "status") -> Column:
    """Latency as display text: ``'N/A (Timeout)'`` for a DOWN window whose
    mean latency is 0, otherwise the value to two decimals plus ``' ms'``;
    null when the latency is unknown."""
    lat = _c(latency)
    text = F.when(lat.isNull() | F.isnan(lat), F.lit(None).cast("string")).otherwise(
        F.format_string("%.2f ms", round_half_even(lat, 2)))
    if status is None:
        return text
    return F.when((_c(status) == "DOWN") & (lat == F.lit(0.0)), F.lit("N/A (Timeout)")).otherwise(text)


def uptime_delta(uptime: Column | str = "uptime_pct", floor: float = UPTIME_FLOOR) -> Column:
    """KPI delta text: ``uptime - 100`` to one decimal with ``%`` below the
    floor, ``'OK'`` otherwise."""
    u = _c(uptime)
    return F.when(u < F.lit(float(floor)),
                  F.concat(F.format_string("%.1f", round_half_even(u - F.lit(float(floor)), 1)), F.lit("%"))
                  ).otherwise(F.lit("OK"))
