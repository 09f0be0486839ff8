"""Product text rules: ASCII upper case and keyword categories."""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from shopfloor.functions._util import as_col

# Merchandising categories and the keywords that select them, in priority
# order: the first category with any keyword inside the upper-cased
# description wins.
CATEGORY_RULES: list[tuple[str, list[str]]] = [
    ("Seasonal", ["CHRISTMAS", "XMAS", "EASTER", "HALLOWEEN", "VALENTINE"]),
    ("Kitchen", ["KITCHEN", "COOK", "MUG", "CUP", "PLATE", "BOWL", "TEA",
                 "COFFEE", "SPOON", "FORK"]),
    ("Home & Garden", ["GARDEN", "CANDLE", "LIGHT", "LANTERN", "FRAME", "CLOCK",
                       "DOOR", "WALL", "CUSHION", "CURTAIN"]),
    ("Gifts", ["GIFT", "WRAP", "RIBBON", "BOX", "CARD"]),
    ("Bags & Accessories", ["BAG", "PURSE", "WALLET", "CASE"]),
    ("Stationery", ["PEN", "PENCIL", "NOTEBOOK", "PAPER", "STAMP"]),
    ("Novelty", ["TOY", "GAME", "MAGNET", "NOVELTY", "PARTY"]),
]
DEFAULT_CATEGORY = "Other"


def ascii_upper(text) -> Column:
    """Upper-case ASCII a-z only; every other character is left as it is."""
    return F.translate(as_col(text), string.ascii_lowercase, string.ascii_uppercase)


def keyword_category(text, rules: Sequence[tuple[str, Sequence[str]]] = CATEGORY_RULES,
                     default: str = DEFAULT_CATEGORY) -> Column:
    """Category of a description by ordered substring rules.

    Keywords match anywhere, inside words too (``STEAM`` contains ``TEA``).
    A null description falls through to ``default``.
    """
    upper = ascii_upper(text)
    result = None
    for category, keywords in rules:
        hit = None
        for keyword in keywords:
            test = upper.contains(keyword)
            hit = test if hit is None else (hit | test)
        if hit is None:
            continue
        hit = F.coalesce(hit, F.lit(False))
        result = F.when(hit, F.lit(category)) if result is None \
            else result.when(hit, F.lit(category))
    return F.lit(default) if result is None else result.otherwise(F.lit(default))
