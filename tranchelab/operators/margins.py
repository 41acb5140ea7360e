"""Discount margins: the yield over the index rate at which a floater is worth its price."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Halvings of the bracket around the rate; a double is exact before that.
STEPS = 80


def _finite(value: Column) -> Column:
    return value.isNotNull() & ~F.isnan(value) & (F.abs(value) != float("inf"))


def _terms(wal: Column, floater_margin: Column, index_rate: float) -> tuple[Column, Column]:
    """Number of quarters and the coupon of each."""
    return F.greatest(F.lit(1.0), F.floor(4 * wal + 0.5).cast("double")), (index_rate + floater_margin) / 4


def _worth(coupon: Column, quarters: Column, log_divisor: Column) -> Column:
    """All payments, each divided once per quarter until paid."""
    annuity = F.when(log_divisor == 0, quarters).otherwise(-F.expm1(-quarters * log_divisor) / F.expm1(log_divisor))
    return coupon * annuity + 100 * F.exp(-quarters * log_divisor)


def price_of_margin(margin, wal, floater_margin, index_rate: float) -> Column:
    """The price at which a bond has the discount margin ``margin``; see ``discount_margin``.

    Null when an input is null or not finite, when wal is not above zero, or
    when no price above zero has that margin.
    """
    margin, wal, floater_margin = (F.col(c).cast("double") for c in (margin, wal, floater_margin))
    quarters, coupon = _terms(wal, floater_margin, index_rate)
    rate = (index_rate + margin / 100) / 400
    usable = _finite(margin) & _finite(wal) & _finite(floater_margin) & (wal > 0) & (rate > -1)
    price = F.when(usable, _worth(coupon, quarters, F.log1p(rate)))
    return F.when(_finite(price) & (price > 0), price)


def discount_margin(price, wal, floater_margin, index_rate: float) -> Column:
    """Discount margin in basis points of a bond with quarterly coupons.

    The bond pays (index_rate + floater_margin) / 4 at the end of each of
    round(4 * wal) quarters (at least one), and 100 with the last.  The margin
    is null when an input is null or not finite, when price or wal is not
    above zero, or when no margin gives the price.

    The bond's value crosses the price exactly once if the last payment is
    above zero, and never otherwise, so halving a bracket finds the margin.
    The search runs over the logarithm of a quarter's divisor.
    """
    price, wal, floater_margin = (F.col(c).cast("double") for c in (price, wal, floater_margin))
    quarters, coupon = _terms(wal, floater_margin, index_rate)
    last = coupon + 100

    # With a negative coupon, half of the last payment outweighs all others from this divisor on.
    owed = F.greatest(-coupon, F.lit(0.0))
    low = -F.greatest(F.log((100 + owed) / (100 - owed)), F.log(2 * price / last) / quarters, F.lit(0.0)) - 1
    high = F.greatest(F.log((100 + quarters * F.greatest(coupon, F.lit(0.0))) / price), F.lit(0.0)) + 1

    def halve(bracket, _):
        middle = (bracket["low"] + bracket["high"]) / 2
        above = _worth(coupon, quarters, middle) > price
        return F.struct(F.when(above, middle).otherwise(bracket["low"]).alias("low"),
                        F.when(above, bracket["high"]).otherwise(middle).alias("high"))

    found = F.aggregate(F.sequence(F.lit(1), F.lit(STEPS)), F.struct(low.alias("low"), high.alias("high")),
                        halve, lambda bracket: (bracket["low"] + bracket["high"]) / 2)
    solvable = (_finite(price) & _finite(wal) & _finite(floater_margin)
                & (price > 0) & (wal > 0) & (last > 0))
    return F.when(solvable, 100 * (400 * F.expm1(found) - index_rate))
