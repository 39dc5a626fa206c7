"""Column expressions shared by the reports (time codes, bands, tiers, caps)."""

from .scoring import band_points, cap, tier_bonus, zero_fill, zero_fill_and_cap
from .timecodes import (
    day_in,
    epoch_seconds,
    hex_prefix_seconds,
    id_time,
    ms_to_time,
    month_start,
    ntz,
    pay_period_end,
    seconds_to_time,
    time_in,
    week_start,
)

__all__ = [
    "band_points", "cap", "tier_bonus", "zero_fill", "zero_fill_and_cap", "day_in", "epoch_seconds",
    "hex_prefix_seconds", "id_time", "ms_to_time", "month_start", "ntz", "pay_period_end",
    "seconds_to_time", "time_in", "week_start",
]
