"""Column expressions: dates, money and percentages, text rules, invoices."""

from shopfloor.functions.dates import (month_name, parse_date, shift_months,
                                       utc_date, week_number)
from shopfloor.functions.invoices import is_cancelled
from shopfloor.functions.money import line_revenue, money_sum, percent
from shopfloor.functions.text import (CATEGORY_RULES, DEFAULT_CATEGORY,
                                      ascii_upper, keyword_category)

__all__ = ["month_name", "parse_date", "shift_months", "utc_date", "week_number",
           "is_cancelled", "line_revenue", "money_sum", "percent", "CATEGORY_RULES",
           "DEFAULT_CATEGORY", "ascii_upper", "keyword_category"]
