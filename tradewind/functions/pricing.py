"""Baseline, target price and verdict expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Verdicts, checked in this order.
NO_PRICE = "NO_PRICE"
NO_BASELINE = "NO_BASELINE"
GOOD = "GOOD"
NOT_GOOD = "NOT_GOOD"

# Daily averages are summed as decimals so that the rounded mean is exact and
# does not depend on the order rows are added in.
_EXACT_PRICE = "decimal(24,6)"


def exact_mean_3(col: Column | str) -> Column:
    """Mean of non-NULL values rounded half-up to 3 decimals, as a double."""
    c = F.col(col) if isinstance(col, str) else col
    return F.round(F.avg(c.cast(_EXACT_PRICE)), 3).cast("double")


def exact_sum(col: Column | str) -> Column:
    """Exact decimal sum; pair with a count to form a mergeable mean."""
    c = F.col(col) if isinstance(col, str) else col
    return F.sum(c.cast(_EXACT_PRICE))


def mean_from_parts_3(total: Column | str, count: Column | str) -> Column:
    """Round a mean kept as (exact sum, count) half-up to 3 decimals.

    The casts leave the quotient enough digits to be rounded only once.
    """
    t = F.col(total) if isinstance(total, str) else total
    n = F.col(count) if isinstance(count, str) else count
    return F.when(n > 0, F.round(t.cast("decimal(28,6)") / n.cast("decimal(10,0)"), 3).cast("double"))


def target_price(avg_price: Column | str, discount_percent: Column | float) -> Column:
    """avg - avg * p / 100, in double and in that order of operations.

    Rewriting it as ``avg * (1 - p / 100)`` changes the last bits and can move
    a price that lies exactly on the target to the wrong side.
    """
    a = F.col(avg_price) if isinstance(avg_price, str) else avg_price
    p = discount_percent if isinstance(discount_percent, Column) else F.lit(float(discount_percent))
    return a - a * p / F.lit(100.0)


def verdict(price: Column | str, avg_price: Column | str, target: Column | str) -> Column:
    """NO_PRICE, NO_BASELINE, GOOD or NOT_GOOD; a price on the target is GOOD."""
    p = F.col(price) if isinstance(price, str) else price
    a = F.col(avg_price) if isinstance(avg_price, str) else avg_price
    t = F.col(target) if isinstance(target, str) else target
    return (F.when(p.isNull(), F.lit(NO_PRICE))
            .when(a.isNull(), F.lit(NO_BASELINE))
            .when(p <= t, F.lit(GOOD))
            .otherwise(F.lit(NOT_GOOD)))
