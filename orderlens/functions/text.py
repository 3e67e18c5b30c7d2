"""Text normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Alternating runs of letters (any script) and of non-letters.
_RUNS = r"\p{L}+|\P{L}+"
# Names for which initcap() gives the same and is much faster.
_PLAIN = "^[A-Za-z ]*$"


def title_case(c: Column | str) -> Column:
    """Each maximal run of letters gets an upper-case first letter, the rest lower.

    Digits, spaces, hyphens and other characters are kept and nothing is
    trimmed, so ``'USB-C HUB'`` becomes ``'Usb-C Hub'`` (``initcap`` gives
    ``'Usb-c Hub'``) and ``' phone '`` becomes ``' Phone '``.  Some characters
    that are not letters have a case too, such as Roman numerals; they stay.
    """
    col = F.col(c) if isinstance(c, str) else c
    runs = F.regexp_extract_all(col, F.lit(_RUNS), 0)
    cased = F.transform(
        runs,
        lambda r: F.when(
            r.rlike(r"^\p{L}"), F.concat(F.upper(F.substr(r, F.lit(1), F.lit(1))), F.lower(F.substr(r, F.lit(2))))
        ).otherwise(r),
    )
    return F.when(col.rlike(_PLAIN), F.initcap(col)).otherwise(F.array_join(cased, ""))
