"""Default parameters of the market jobs.

Every job takes these as keyword arguments; the defaults describe the landed
data set the jobs are normally run on.
"""

from __future__ import annotations

import datetime as dt

# Evaluation day of the landed order books (books were taken at its end, UTC).
DEFAULT_AS_OF = dt.date(2025, 1, 31)
# Number of items per region on the watchlist.
DEFAULT_TOP_N = 50
# A quote is a bargain when it is at least this many percent below the baseline.
DEFAULT_DISCOUNT_PERCENT = 3.0
# The trailing window covers as_of - LOOKBACK_DAYS .. as_of, that is 8 dates.
LOOKBACK_DAYS = 7
# Quotes come from orders issued on as_of or up to this many days before it.
FALLBACK_DAYS = 1
# Display name used when an item has no usable name.
UNKNOWN_ITEM_NAME = "Unknown type"


def as_date(value: dt.date | str | None) -> dt.date:
    """Accept a date, an ISO date string or None (the default evaluation day)."""
    if value is None:
        return DEFAULT_AS_OF
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def check_top_n(top_n: int) -> int:
    """A watchlist needs at least one item per region."""
    if top_n is None or int(top_n) < 1:
        raise ValueError(f"top_n must be at least 1, got {top_n!r}")
    return int(top_n)
