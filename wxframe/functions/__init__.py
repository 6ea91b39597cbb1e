"""Column expressions shared by the operators. All are built-in Spark SQL
expressions, so they run inside whole-stage code generation."""

from wxframe.functions.measures import (
    MARKERS,
    MEASURES,
    is_missing,
    is_valid,
    measure_value,
    valid_value,
)
from wxframe.functions.dates import days_in_month, local_date, utc_date
from wxframe.functions.text import split_words, strip_ws
from wxframe.functions.precip import plain_number, prcp_amount, prcp_flag

__all__ = [
    "MARKERS",
    "MEASURES",
    "is_missing",
    "is_valid",
    "measure_value",
    "valid_value",
    "days_in_month",
    "local_date",
    "utc_date",
    "split_words",
    "strip_ws",
    "plain_number",
    "prcp_amount",
    "prcp_flag",
]
