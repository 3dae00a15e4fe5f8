"""Column-level helpers: every function takes and returns ``Column`` objects."""
from shelfwise.functions.prices import (
    discount_percent,
    list_and_current,
    parse_price,
    rint_places,
    to_usd,
)
from shelfwise.functions.text import MISSING_TOKENS, is_truthy, null_if_missing

__all__ = [
    "MISSING_TOKENS",
    "discount_percent",
    "is_truthy",
    "list_and_current",
    "null_if_missing",
    "parse_price",
    "rint_places",
    "to_usd",
]
