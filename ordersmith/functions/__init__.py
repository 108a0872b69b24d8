"""Column helpers: pure expressions that stay inside whole-stage code generation."""

from ordersmith.functions.numeric import cast_money, line_revenue, parse_whole_number, rounded_mean
from ordersmith.functions.temporal import parse_order_ts_utc, parse_signup_date, utc_day
from ordersmith.functions.text import (
    coerce_is_active,
    is_blank,
    is_valid_email,
    normalize_country_code,
    normalize_email,
    strip_white_space,
)

__all__ = [
    "cast_money",
    "coerce_is_active",
    "is_blank",
    "is_valid_email",
    "line_revenue",
    "normalize_country_code",
    "normalize_email",
    "parse_order_ts_utc",
    "parse_signup_date",
    "parse_whole_number",
    "rounded_mean",
    "strip_white_space",
    "utc_day",
]
