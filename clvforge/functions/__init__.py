"""Column expressions shared by the jobs: text cleaning, date parsing and money rounding."""

from clvforge.functions.dates import (
    iso_date_prefix,
    parse_iso_timestamp,
    signup_cohort,
    utc_date,
)
from clvforge.functions.numeric import is_positive_amount, round_money
from clvforge.functions.text import (
    PYTHON_WHITESPACE,
    ascii_blank,
    currency_key,
    filled_email,
    phone_digits,
    strip_whitespace,
)

__all__ = [
    "PYTHON_WHITESPACE",
    "ascii_blank",
    "currency_key",
    "filled_email",
    "is_positive_amount",
    "iso_date_prefix",
    "parse_iso_timestamp",
    "phone_digits",
    "round_money",
    "signup_cohort",
    "strip_whitespace",
    "utc_date",
]
