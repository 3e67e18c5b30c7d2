"""Column expressions shared by the operators."""

from orderlens.functions.numeric import (
    NUMBER_PATTERN,
    exact_mean,
    money_sum,
    parse_number,
    parse_price,
    round_half_even,
    strip_space,
)
from orderlens.functions.text import title_case
from orderlens.functions.hashing import hash_bucket, hash_u32, hash_uniform
from orderlens.functions.calendar import (
    HOUR_EDGES,
    HOUR_LABELS,
    hour_bin,
    hour_bin_order,
    month_name,
)

__all__ = [
    "NUMBER_PATTERN",
    "exact_mean",
    "money_sum",
    "parse_number",
    "parse_price",
    "round_half_even",
    "strip_space",
    "title_case",
    "hash_bucket",
    "hash_u32",
    "hash_uniform",
    "HOUR_EDGES",
    "HOUR_LABELS",
    "hour_bin",
    "hour_bin_order",
    "month_name",
]
