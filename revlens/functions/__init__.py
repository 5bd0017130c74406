"""Column expressions: helpfulness percentage, UTC calendar, rounding and
record parsing."""

from revlens.functions.columns import (
    REQUIRED_STAGED_FIELDS,
    REVIEW_FIELDS,
    all_present,
    helpfulness_pct,
    round_half_up,
    truncating_div,
    utc_date,
    utc_month,
    utc_year,
    year_range_filter,
    year_start_epoch,
)
from revlens.functions.records import parsed_fields, reject_reason, typed_review_columns

__all__ = [
    "REQUIRED_STAGED_FIELDS",
    "REVIEW_FIELDS",
    "all_present",
    "helpfulness_pct",
    "parsed_fields",
    "reject_reason",
    "round_half_up",
    "truncating_div",
    "typed_review_columns",
    "utc_date",
    "utc_month",
    "utc_year",
    "year_range_filter",
    "year_start_epoch",
]
