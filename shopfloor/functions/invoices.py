"""Invoice-number tests."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shopfloor.functions._util import as_col

# First letters that mark a cancelled invoice (either case).
CANCEL_PREFIXES = ["C", "c"]


def is_cancelled(invoice) -> Column:
    """True when the invoice starts with C or c, false for any other value,
    null for a null invoice.  Nothing is trimmed first."""
    return F.substring(as_col(invoice), 1, 1).isin(*CANCEL_PREFIXES)
