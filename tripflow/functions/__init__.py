"""Column expressions shared by every job."""

from tripflow.functions.money import (
    cents_to_decimal,
    half_up_div,
    rounded_mean,
    rounded_mean_decimal,
    to_cents,
    to_cents_decimal,
    weighted_cents,
)
from tripflow.functions.timekeys import (
    date_of,
    hour_bucket,
    hour_of_day,
    in_month,
    month_bounds,
    month_key,
    month_start,
    next_month,
    validate_month,
    year_months,
)

__all__ = [
    "cents_to_decimal",
    "date_of",
    "half_up_div",
    "rounded_mean_decimal",
    "weighted_cents",
    "hour_bucket",
    "hour_of_day",
    "in_month",
    "month_bounds",
    "month_key",
    "month_start",
    "next_month",
    "rounded_mean",
    "to_cents",
    "to_cents_decimal",
    "validate_month",
    "year_months",
]
