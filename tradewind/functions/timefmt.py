"""Issue-time parsing and day arithmetic for market orders.

The market service sends ``issued`` as ``YYYY-MM-DDTHH:MM:SSZ`` text in UTC.
Anything else (empty, truncated, another layout, an impossible date) has no
issue instant, and the order cannot be quoted.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The only accepted layout of an issue time, as a regular expression and as a
# Spark datetime pattern.
ISSUED_REGEX = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z$"
ISSUED_PATTERN = "yyyy-MM-dd'T'HH:mm:ss'Z'"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def issued_instant(issued: Column | str = "issued") -> Column:
    """Timestamp of a well-formed issue time, NULL otherwise.

    ``try_to_timestamp`` rejects impossible dates and hours, and the regular
    expression rejects layouts the parser would otherwise accept leniently.
    """
    c = _col(issued)
    return F.when(c.rlike(ISSUED_REGEX), F.try_to_timestamp(c, F.lit(ISSUED_PATTERN)))


def issued_day_range(first_day: dt.date, last_day: dt.date,
                     issued: Column | str = "issued") -> Column:
    """Text range test that keeps every well-formed issue time in the days.

    Well-formed values start with their date, so this comparison on the raw
    text is a superset test that Parquet can evaluate against column
    statistics; :func:`issued_instant` still decides what is valid.
    """
    c = _col(issued)
    return (c >= F.lit(first_day.isoformat())) & (c < F.lit((last_day + dt.timedelta(days=1)).isoformat()))
