"""Column helpers shared by batch and streaming operators."""

from pingscope.functions.numeric import round_half_even, is_valid_number
from pingscope.functions.health import (
    is_error, uptime_pct, service_status, status_text, latency_text, uptime_delta,
)
from pingscope.functions.timefmt import (
    parse_iso_instant, zoned_iso_text, elapsed_ms, hour_start, utc_day, utc_hour_of_day, utc_literal,
    clock_text, floor_time,
)
from pingscope.functions.jsonfields import is_json_object, health_field

__all__ = [
    "round_half_even", "is_valid_number", "is_error", "uptime_pct", "service_status",
    "status_text", "latency_text", "uptime_delta", "parse_iso_instant", "zoned_iso_text",
    "elapsed_ms", "hour_start", "utc_day", "utc_hour_of_day", "utc_literal", "clock_text", "floor_time", "is_json_object",
]
