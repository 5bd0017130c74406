"""Column expressions shared by every job.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and reach the Parquet scan where they are filters.
"""

from __future__ import annotations

import calendar

from pyspark.sql import Column
from pyspark.sql import functions as F

#: The five fields every analysis reads, in the order of the typed table.
REVIEW_FIELDS = ("user_id", "product_id", "score", "review_time", "helpfulness")

#: Columns of the staged ``reviews`` table that must all be present for a row
#: to count in any analysis.
REQUIRED_STAGED_FIELDS = (
    "user_id",
    "product_id",
    "score",
    "review_time",
    "helpful_votes",
    "total_votes",
)

SECONDS_PER_DAY = 86400


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def truncating_div(numerator: Column | str, denominator: Column | str) -> Column:
    """Integer division truncating toward zero, exact for 64-bit integers.

    ``n - n % d`` is an exact multiple of ``d`` (``%`` keeps the sign of the
    dividend), so the quotient needs no floating-point rounding. The caller
    guards ``d = 0``.
    """
    n = _col(numerator).cast("long")
    d = _col(denominator).cast("long")
    return ((n - n % d) / d).cast("long")


def helpfulness_pct(helpful_votes: Column | str, total_votes: Column | str) -> Column:
    """Percent of voters who found a review helpful.

    0 when nobody voted (the helpful count is not read then), otherwise
    ``100 * helpful div total`` truncated toward zero and capped at 100. There
    is no lower cap, so a negative count gives a negative percentage.
    """
    total = _col(total_votes)
    helpful = _col(helpful_votes).cast("long")
    # Counts too large to multiply by 100 are divided as decimals.
    wide = F.call_function("div", helpful.cast("decimal(19,0)") * 100, total.cast("decimal(19,0)"))
    pct = F.coalesce(
        truncating_div(F.try_multiply(helpful, F.lit(100)), total),
        F.when(F.abs(helpful) < F.abs(total), wide),
    )
    return (
        F.when(total == 0, F.lit(0))
        .when((total > 0) & (helpful >= total), F.lit(100))
        .otherwise(F.least(pct, F.lit(100)))
        .try_cast("int")
    )


def all_present(*columns: str) -> Column:
    """True when none of the given columns is null."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return cond


def round_half_up(c: Column | str, digits: int = 6) -> Column:
    """Decimal rounding with ties away from zero (Spark's ``round``).

    Reports order and cut on this value so that the last bits of a floating
    sum cannot decide a tie.
    """
    return F.round(_col(c), digits)


def utc_date(review_time: Column | str = "review_time") -> Column:
    """Calendar day of a Unix-seconds column in UTC.

    Day arithmetic on the epoch value keeps the result independent of the
    session time zone.
    """
    seconds = _col(review_time)
    return F.date_from_unix_date(F.floor(seconds / F.lit(SECONDS_PER_DAY)).cast("int"))


def utc_year(review_time: Column | str = "review_time") -> Column:
    """UTC year of a Unix-seconds column."""
    return F.year(utc_date(review_time))


def utc_month(review_time: Column | str = "review_time") -> Column:
    """UTC month (1 to 12) of a Unix-seconds column."""
    return F.month(utc_date(review_time))


def year_start_epoch(year: int) -> int:
    """Unix seconds of midnight UTC on 1 January of ``year``."""
    return calendar.timegm((int(year), 1, 1, 0, 0, 0))


def year_range_filter(
    begin: int | None, end: int | None, review_time: str = "review_time"
) -> Column:
    """Inclusive range of UTC years as a range on the epoch column.

    Comparing ``review_time`` itself, rather than ``year(...)``, lets the
    predicate reach the Parquet scan as a pushed filter. Either end may be
    open (None).
    """
    cond = F.lit(True)
    if begin is not None:
        cond = cond & (F.col(review_time) >= F.lit(year_start_epoch(begin)))
    if end is not None:
        cond = cond & (F.col(review_time) < F.lit(year_start_epoch(int(end) + 1)))
    return cond
