"""Column expressions. Every function takes and returns ``Column`` and stays JVM-side."""

from sieve.functions.dates import (
    REGISTER_DATE_FORMATS,
    age_in_years,
    days_between,
    format_date,
    from_epoch_ms,
    parse_date_lenient,
    parse_timestamp,
    week_ending_sunday,
)
from sieve.functions.numbers import (
    nan_to_null,
    parse_decimal_comma,
    round_half_even,
    whole_number,
    year_prefix_difference,
)
from sieve.functions.text import is_digits, is_sentinel, null_sentinels, strip

__all__ = [
    "REGISTER_DATE_FORMATS",
    "age_in_years",
    "days_between",
    "format_date",
    "from_epoch_ms",
    "is_digits",
    "is_sentinel",
    "nan_to_null",
    "null_sentinels",
    "parse_date_lenient",
    "parse_decimal_comma",
    "parse_timestamp",
    "round_half_even",
    "strip",
    "week_ending_sunday",
    "whole_number",
    "year_prefix_difference",
]
