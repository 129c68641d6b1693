"""Exact money arithmetic: amounts are summed as integer cents.

Summing doubles depends on the order of addition, which differs between
runs and partitionings; integer cents do not.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def cents(amount: Column) -> Column:
    """``amount`` times 100 rounded half away from zero, as BIGINT."""
    return F.round(amount * F.lit(100)).cast("bigint")


def round_div_half_away(numerator: Column, denominator: int) -> Column:
    """Integer ``numerator / denominator`` rounded half away from zero.

    Done in integer arithmetic so that large cent amounts stay exact.
    """
    half = denominator // 2
    num = numerator.cast("bigint")
    size = F.call_function("div", F.abs(num) + half, F.lit(denominator))
    return F.when(num >= 0, size).otherwise(-size)


def discounted_cents(extended_price: Column, discount: Column) -> Column:
    """Line revenue in cents: price cents times (100 - discount percent) / 100."""
    price = cents(extended_price)
    pct = F.round(discount * F.lit(100)).cast("bigint")
    return round_div_half_away(price * (F.lit(100) - pct), 100)
