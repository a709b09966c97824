"""Monetary arithmetic with decimal accuracy and the performance of doubles."""

from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fractional cents are rounded to whole microcents, which also removes floating-point error.
_MICROCENTS_PER_CENT = 1e6


def to_cents(amount: Column) -> Column:
    """Convert an amount to cents, giving a whole number if it has at most two decimal places.

    Doubles add integers exactly up to 2**53, so sums of cents are independent of row order, and
    a mean exactly halfway between two cents is detected as a rounding tie.
    """
    rounded_cents = F.rint(amount * 100)
    return F.when(rounded_cents / 100 == amount, rounded_cents).otherwise(amount * 100)


def from_cents(cents: Column) -> Column:
    """Convert cents to euros with two decimal places, rounding half to even."""
    return F.rint(cents) / 100


def _fractional_microcents(cents: Column) -> Column:
    return F.nanvl(F.rint((cents - F.rint(cents)) * _MICROCENTS_PER_CENT), F.lit(0.0))


def sum_cents(cents: Column) -> Column:
    """Sum cents with decimal accuracy so that half-cent ties are preserved; 0 if there are no values."""
    return F.coalesce(
        F.sum(F.rint(cents))
        + F.sum(_fractional_microcents(cents)) / _MICROCENTS_PER_CENT,
        F.lit(0.0),
    )


def round_amount(amount: Column) -> Column:
    """Round an amount consistently with :func:`sum_cents`. Values too large for cent precision are unchanged."""
    cents = to_cents(amount)
    return F.when(
        F.abs(amount) < 1e15,
        from_cents(
            F.rint(cents) + _fractional_microcents(cents) / _MICROCENTS_PER_CENT
        ),
    ).otherwise(amount)


def money_sum(amount: Column) -> Column:
    """Sum amounts independently of row order; 0 if there are no values."""
    return F.coalesce(F.sum(to_cents(amount)) / 100, F.lit(0.0))


def exact_share(amount: Column, share: Fraction) -> Column:
    """Compute ``amount * share`` in decimal arithmetic, so that 90% of 1000.10 equals exactly 900.09."""
    if share == 1:
        return amount
    decimal_product = (
        amount.try_cast("decimal(30, 12)") * share.numerator / share.denominator
    )
    return F.when(
        F.abs(amount).between(1e-3, 1e17), decimal_product.cast("double")
    ).otherwise(amount * float(share))
