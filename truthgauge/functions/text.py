"""Text helpers shared by the price and rating parsers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as the sheets and replies use it: space, tab, line feed,
# carriage return, form feed and vertical tab.
WS_CLASS = "[ \\t\\n\\r\\f\\x0B]"

# A plain decimal number: ASCII digits with an optional '.' and digits.
PLAIN_DECIMAL = "\\A[0-9]+(\\.[0-9]+)?\\z"

# A plain decimal number whose value is integral (765000 or 765000.0).
INTEGRAL_DECIMAL = "\\A([0-9]+)(\\.0+)?\\z"


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing white space (tabs and newlines included)."""
    return F.regexp_replace(c, f"\\A{WS_CLASS}+|{WS_CLASS}+\\z", "")


def plain_decimal(c: Column) -> Column:
    """The trimmed text as a double when it is a plain decimal number, else NULL."""
    t = strip_ws(c)
    return F.when(t.rlike(PLAIN_DECIMAL), t.try_cast("double"))


def integral_price(c: Column) -> Column:
    """The trimmed text as a bigint when it is a plain decimal with integral value."""
    t = strip_ws(c)
    return F.when(t.rlike(INTEGRAL_DECIMAL),
                  F.regexp_extract(t, INTEGRAL_DECIMAL, 1).try_cast("bigint"))


# A decimal number, exponent allowed.
DECIMAL = "\\A-?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]{1,2})?\\z"


def integral_number(c: Column) -> Column:
    """The trimmed text as a bigint when it is a decimal number, exponent allowed, with
    integral value (765000, 765000.0, 7.65e5)."""
    t = strip_ws(c)
    value = F.when(t.rlike(DECIMAL), t.try_cast("decimal(38,18)"))
    return F.when(value == F.floor(value), value.try_cast("bigint"))


def clip(c: Column, n: int) -> Column:
    """Cut text to ``n`` characters."""
    return F.substring(c, 1, n)
