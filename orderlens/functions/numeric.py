"""Number parsing, rounding and exact money sums.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A number is an optional sign, digits with an optional fraction and an
# optional exponent.  Anything else ('nan', 'N/A', '3d', '1,200', 'two', '')
# is not a number.  Spark's own cast accepts more ('12d', 'NaN', 'Infinity'),
# so the pattern guards it.
_NUMBER = r"[+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
NUMBER_PATTERN = f"^{_NUMBER}$"

# White space in any script (spaces, tabs, no-break and other Unicode spaces).
# Spark's trim() removes only ASCII spaces.
_SPACE = r"[\s\p{Z}\x{85}]"
_OUTER_SPACE = f"^{_SPACE}+|{_SPACE}+$"
_SPACED_NUMBER = f"^{_SPACE}*({_NUMBER}){_SPACE}*$"

CURRENCY_SYMBOL = "₹"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: Column | str) -> Column:
    """Remove outer white space, Unicode spaces and tabs included."""
    return F.regexp_replace(_col(c), _OUTER_SPACE, "")


def parse_number(c: Column | str, strip_symbol: str | None = None) -> Column:
    """Text to double; anything that is not a plain number becomes null.

    Every ``strip_symbol`` is removed first, if one is given, then outer white space.
    ``' 1200.50'`` gives 1200.5 while ``'1,200.50'`` and ``'nan'`` give null.
    """
    text = _col(c).cast("string")
    if strip_symbol:
        text = F.replace(text, F.lit(strip_symbol), F.lit(""))
    # One match a text; without one the extract is empty, which is no number.
    return F.regexp_extract(text, _SPACED_NUMBER, 1).try_cast("double")


def parse_price(c: Column | str) -> Column:
    """Price text to double: the rupee sign and outer white space are ignored."""
    return parse_number(c, CURRENCY_SYMBOL)


def round_half_even(c: Column | str, places: int) -> Column:
    """Scale, round half to even, unscale: the rounding pandas and NumPy use.

    ``rint(x * 10^n) / 10^n`` differs from Spark's ``round`` and ``bround``,
    which round the exact decimal expansion of the double instead.
    """
    scale = float(10 ** places)
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale)


def money_sum(c: Column | str, scale: int = 2) -> Column:
    """Exact sum of cent amounts, returned as double.

    Summing doubles drifts with row order and partitioning; a decimal sum is
    exact and the same on every run and every cluster size.  Amounts of 10^15 and
    more, where a double no longer holds cents, are summed apart as doubles.
    """
    amount = _col(c)
    large = F.abs(amount) >= F.lit(1e15)
    exact = F.sum(F.when(~large, amount).cast(f"decimal(18,{scale})")).cast("double")
    rest = F.sum(F.when(large, amount.cast("double")))
    return F.when(rest.isNull(), exact).otherwise(F.coalesce(exact, F.lit(0.0)) + rest)


def exact_mean(c: Column | str, places: int, scale: int = 6) -> Column:
    """Mean rounded to ``places`` decimals, halves to even, computed in decimals.

    Values are taken at ``scale`` decimals (the shortest decimal form of each
    double) and summed exactly, so a mean lying exactly on a half is rounded
    to even instead of wherever double rounding happens to put it.  With a value of
    10^20 or more the mean is that of doubles.
    """
    value = _col(c)
    large = F.abs(value) >= F.lit(1e20)
    mean = F.bround(F.avg(F.when(~large, value).cast(f"decimal(30,{scale})")), places).cast("double")
    return F.when(F.max(large), F.avg(value)).otherwise(mean)
