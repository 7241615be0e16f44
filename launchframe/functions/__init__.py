"""Column expressions: everything here returns a ``Column`` and stays inside whole-stage codegen."""

from launchframe.functions.columns import (
    array_to_text,
    days_calendar,
    days_elapsed,
    launch_month,
    launch_year,
    parse_utc_instant,
    success_label,
    utc_day,
    year_month_label,
)

__all__ = [
    "array_to_text", "days_calendar", "days_elapsed", "launch_month", "launch_year",
    "parse_utc_instant", "success_label", "utc_day", "year_month_label",
]
