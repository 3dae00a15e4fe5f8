"""Price parsing and derivation of list, current, discount and dollar prices."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_price(text: Column) -> Column:
    """Keep only ASCII digits and dots, then read the rest as a double.

    Locale is ignored on purpose: ``129,99`` reads 12999, ``1.299,00`` reads
    1.299 and ``2.929.000`` (two dots) or a text with no digit is null.  Signs
    and currency marks are dropped.  ``try_cast`` keeps a failed parse null
    instead of failing the task under ANSI mode.
    """
    kept = F.regexp_replace(text.cast("string"), r"[^0-9.]", "")
    return F.when(kept != "", kept.try_cast("double"))


def parse_marked_price(text: Column) -> Column:
    """Read a price text by its own decimal and thousands marks.

    The last dot or comma is the decimal point if one or two digits follow it up
    to the end of the number; all other marks group digits.  Texts with anything
    else between their digits, or without a digit, are null.
    """
    number = F.regexp_extract(text, r"(?s)[0-9](?:.*[0-9])?", 0)
    cents = F.regexp_extract(number, r"[.,]([0-9]{1,2})\z", 1)
    whole = F.regexp_replace(F.regexp_replace(number, r"[.,][0-9]{1,2}\z", ""), "[^0-9]", "")
    return F.when(number.rlike(r"\A[0-9.,'\s\p{Z}]+\z"), F.concat(whole, F.lit("."), cents).try_cast("double"))


def rint_places(x: Column, places: int) -> Column:
    """Binary rounding of a double, half to even, as ``rint(x * 10^p) / 10^p``.

    This is what array libraries do for float rounding; it differs from Spark's
    ``round`` (half up) and ``bround`` (decimal half even) on many values.
    """
    scale = float(10 ** places)
    return F.rint(x * F.lit(scale)) / F.lit(scale)


def list_and_current(price: Column, sale: Column) -> tuple[Column, Column]:
    """List price is the larger and current price the smaller of the two prices.

    A missing sale price stands for the price itself.  Taking the larger and
    smaller repairs feeds whose two price columns are swapped.  Both are null
    when the price is null, even if a sale price exists.
    """
    other = F.coalesce(sale, price)
    list_price = F.when(price.isNotNull(), F.greatest(price, other))
    current = F.when(price.isNotNull(), F.least(price, other))
    return list_price, current


def discount_percent(list_price: Column, current: Column, on_sale: Column) -> Column:
    """Markdown in percent of the list price, one decimal, half to even; 0.0 off sale."""
    pct = (list_price - current) / list_price * F.lit(100.0)
    return F.when(on_sale, F.rint(pct * F.lit(10.0)) / F.lit(10.0)).otherwise(F.lit(0.0))


def to_usd(amount: Column, units_per_usd: Column) -> Column:
    """Local amount divided by the local units per dollar, two decimals, half to even."""
    return rint_places(amount / units_per_usd, 2)
