"""Column expressions shared by the batch and streaming jobs."""

from tripwise.functions.batches import (
    base_name,
    batch_key,
    file_month,
    file_stem,
    is_data_file,
    month_batch_key,
)
from tripwise.functions.calendar import date_parts, day_of_week, month_key, month_start, normalize_date
from tripwise.functions.clocks import (
    add_minutes,
    clock_hour,
    clock_minutes,
    departure_hour,
    format_clock,
    is_valid_clock,
    minute_of_day,
    normalize_clock,
    trip_duration,
)
from tripwise.functions.delays import CATEGORIES, delay_category

__all__ = [
    "CATEGORIES",
    "add_minutes",
    "base_name",
    "batch_key",
    "clock_hour",
    "clock_minutes",
    "date_parts",
    "day_of_week",
    "delay_category",
    "departure_hour",
    "file_month",
    "file_stem",
    "format_clock",
    "is_data_file",
    "is_valid_clock",
    "minute_of_day",
    "month_batch_key",
    "month_key",
    "month_start",
    "normalize_clock",
    "normalize_date",
    "trip_duration",
]
