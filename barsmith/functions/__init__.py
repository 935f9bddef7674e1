"""Column expressions shared by the operators."""

from barsmith.functions.rounding import round_half_even
from barsmith.functions.change import percent_change
from barsmith.functions.dates import (
    parse_iso_date,
    parse_processing_time,
    format_date,
    format_processing_time,
    folder_date,
)

__all__ = [
    "round_half_even",
    "percent_change",
    "parse_iso_date",
    "parse_processing_time",
    "format_date",
    "format_processing_time",
    "folder_date",
]
