"""Column expressions. Every function here returns a Column evaluated in the JVM."""

from feedkit.functions.numeric import exact_square, markup, ratio, scale, divide_by, square
from feedkit.functions.render import dict_line, json_line, positional_values
from feedkit.functions.text import (
    DECIMAL_PATTERN,
    feed_number,
    feed_number_status,
    split_fields,
    strip_trailing_cr,
    trim_white_space,
)
from feedkit.functions.tiers import stock_level

__all__ = [
    "exact_square",
    "markup",
    "ratio",
    "scale",
    "divide_by",
    "square",
    "stock_level",
    "DECIMAL_PATTERN",
    "feed_number",
    "feed_number_status",
    "split_fields",
    "strip_trailing_cr",
    "trim_white_space",
    "json_line",
    "dict_line",
    "positional_values",
]
