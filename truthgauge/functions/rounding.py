"""Rounding that gives the same digits as a decimal engine.

Doubles are first fixed to ten decimal places, then rounded, so a value such as
1.005 rounds the way it reads rather than the way it is stored in binary.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def half_up(c: Column, scale: int) -> Column:
    """Round half away from zero to ``scale`` places; NULL stays NULL."""
    return F.round(c.try_cast("decimal(38,10)"), scale).cast("double")


def half_even(c: Column, scale: int) -> Column:
    """Round half to even (banker's rounding) to ``scale`` places."""
    return F.bround(c.try_cast("decimal(38,10)"), scale).cast("double")
