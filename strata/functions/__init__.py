"""Column expressions that turn delivered text into typed values."""

from strata.functions.rules import (
    day_first_date,
    default_if_blank,
    extract_parenthetical,
    lenient_date,
    lenient_int,
    month_label,
    strip_parenthetical,
    trim_spaces,
)

__all__ = [
    "day_first_date",
    "default_if_blank",
    "extract_parenthetical",
    "lenient_date",
    "lenient_int",
    "month_label",
    "strip_parenthetical",
    "trim_spaces",
]
