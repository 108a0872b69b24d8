"""Column helpers for exact money and quantity values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ordersmith.functions.text import _col, strip_white_space

# Readable amounts: an optional sign, digits, and optionally a point and more digits.
AMOUNT_TEXT = r"^([+-]?)(\d+)(?:\.(\d+))?$"

# Readable whole numbers: as above, with only zeros after the point.
WHOLE_NUMBER_TEXT = r"^([+-]?)(\d+)(?:\.0+)?$"

# Money columns hold DECIMAL(12,2): ten integer digits at most.
MONEY_TYPE = "decimal(12,2)"
MONEY_LIMIT = 10_000_000_000


def cast_money(c) -> Column:
    """Exact two-decimal amount, rounded half away from zero, or null if unreadable.

    Only the first three decimals can decide the rounding, so the text is cut to three
    decimals before an exact decimal cast: no binary floating point is involved.  A value
    that rounds to 10,000,000,000.00 or more in size does not fit and is null.
    """
    t = strip_white_space(c)
    parts = F.split(F.regexp_replace(t, AMOUNT_TEXT, "$1|$2|$3"), r"\|")
    whole = F.regexp_replace(F.get(parts, 1), r"^0+(?=\d)", "")
    thousandths = F.rpad(F.substring(F.get(parts, 2), 1, 3), 3, "0")
    exact = F.concat(F.get(parts, 0), whole, F.lit("."), thousandths).try_cast("decimal(15,3)")
    rounded = F.round(exact, 2)
    fits = t.rlike(AMOUNT_TEXT) & (F.length(whole) <= 11) & (F.abs(rounded) < F.lit(MONEY_LIMIT))
    return F.when(fits, rounded.cast(MONEY_TYPE))


def parse_whole_number(c) -> Column:
    """A whole 32-bit number from text such as 3, +3 or 2.0; null if unreadable."""
    t = strip_white_space(c)
    return F.when(t.rlike(WHOLE_NUMBER_TEXT), F.regexp_replace(t, WHOLE_NUMBER_TEXT, "$1$2").try_cast("int"))


def line_revenue(quantity="quantity", unit_price="unit_price") -> Column:
    """Exact quantity times unit price: an int times DECIMAL(12,2) is DECIMAL(23,2)."""
    return _col(quantity) * _col(unit_price)


def rounded_mean(total, count, scale: int = 2, result_type: str = "decimal(16,2)") -> Column:
    """Mean from an exact sum and a count, rounded half away from zero.

    Dividing the exact sum keeps 18 decimals before the final rounding; averaging with
    avg() would round to six places first and can land on the wrong cent.
    """
    return F.round(_col(total) / _col(count), scale).cast(result_type)
