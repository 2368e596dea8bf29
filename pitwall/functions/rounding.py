"""Rounding of means on the exact ratio, halves away from zero.

A mean is carried as two partial aggregates, ``twice_sum`` (the sum of twice
each value) and ``n`` (the number of values), so it can be combined across
partitions, days and window frames. Places and places gained are whole
numbers, so ``twice_sum`` is an exact integer in a double and the rounded
ratio below is exact: ``floor((10^d * |2S| + n) / (2n))`` is the half-up
rounding of ``|S| / n`` at ``d`` decimals. Dividing the doubles first and
rounding the quotient would misround ratios such as 23/40.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def rounded_mean(twice_sum: Column, n: Column, decimals: int) -> Column:
    """Mean ``twice_sum / (2 n)`` rounded to ``decimals``, halves away from zero; NULL when n = 0."""
    scale = 10 ** decimals
    magnitude = F.floor((F.abs(twice_sum) * scale + n) / (n * 2)) / scale
    signed = F.when(twice_sum < 0, -magnitude).otherwise(magnitude)
    # adding +0.0 turns a negative zero into zero
    return F.when(n > 0, signed + F.lit(0.0)).cast("double")
