"""Money and percentage expressions.

Prices are ``decimal(12,3)`` and line revenue ``decimal(18,2)``, so sums do
not depend on the order rows are added in.  Percentages are computed exactly
from integers and rounded half-up, then handed out as doubles.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shopfloor.functions._util import as_col


def line_revenue(quantity, price) -> Column:
    """quantity × price, rounded half-up to pence, as ``decimal(18,2)``."""
    exact = as_col(quantity).cast("decimal(20,0)") * as_col(price)
    return F.round(exact, 2).cast("decimal(18,2)")


def money_sum(col) -> Column:
    """Sum of money values as ``decimal(28,2)``, also when summing sums."""
    return F.sum(as_col(col)).cast("decimal(28,2)")


def percent(num, den, digits: int = 2, scale: int = 2) -> Column:
    """100 × num / den, rounded half-up (away from zero) to ``digits`` places.

    ``num`` and ``den`` are counts or decimals with at most ``scale`` places.
    Both become exact integers and are divided with an integer division, so
    no floating-point or intermediate decimal rounding can move a result
    across a rounding boundary.  Null when ``den`` is 0 or null.
    """
    unit = F.lit(10 ** scale).cast("decimal(38,0)")
    n = (as_col(num) * unit).cast("decimal(38,0)")
    d = F.nullif((as_col(den) * unit).cast("decimal(38,0)"), F.lit(0))
    factor = F.lit(2 * 100 * 10 ** digits).cast("decimal(38,0)")
    two = F.lit(2).cast("decimal(38,0)")
    rounded = F.call_function("div", factor * F.abs(n) + F.abs(d), two * F.abs(d))
    signed = F.when((n < 0) != (d < 0), -rounded).otherwise(rounded)
    return signed.cast("double") / F.lit(float(10 ** digits))
