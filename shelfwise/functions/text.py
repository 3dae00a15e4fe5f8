"""Text helpers for raw feed fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-field values that scraped feeds use for "no value"; they are the
# defaults of the common CSV readers, so a field holding exactly one of them is
# treated as missing (the empty string included).
MISSING_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)


def missing_token_literals(tokens: tuple[str, ...] = MISSING_TOKENS) -> list[Column]:
    """The tokens as literal columns, built once and shared between many fields."""
    return [F.lit(t) for t in tokens]


def null_if_missing(col: Column, tokens: tuple[str, ...] | list[Column] = MISSING_TOKENS) -> Column:
    """Null when the whole field is one of the missing-value tokens.

    ``tokens`` may be the list from ``missing_token_literals`` when many fields
    are mapped at once.  ``isin`` with many literals becomes a hash-set lookup.
    """
    listed = tokens if isinstance(tokens, list) else missing_token_literals(tokens)
    return F.when(~col.isin(*listed), col)


def is_truthy(col: Column) -> Column:
    """A flag of any type reads as true when its text is 'true' in any case, or '1'.

    This is deliberately narrower than a boolean cast, which also accepts
    'yes', 't' and padded text.
    """
    return F.coalesce(F.lower(col.cast("string")).isin("true", "1"), F.lit(False))
