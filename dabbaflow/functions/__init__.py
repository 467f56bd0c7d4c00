"""Column expressions shared by the reports (all JVM-side, no UDFs)."""

from .clock import clock_seconds, clock_text, clock_flag, clock_hour, elapsed_seconds, slot_label, slot_start
from .exact import percent, round_div, to_decimal
from .labels import is_delivered, normal_text, rating, season, segment

__all__ = [
    "clock_seconds", "clock_text", "clock_flag", "clock_hour", "elapsed_seconds", "slot_label", "slot_start",
    "percent", "round_div", "to_decimal",
    "is_delivered", "normal_text", "rating", "season", "segment",
]
