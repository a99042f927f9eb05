"""Exact rounding of euro amounts to bonus steps.

A step is a whole number of cents, so an amount can first be rounded to cents in the same direction
and then to the step with integer arithmetic. This avoids both floating-point error
(100 + 2500 * 0.28 evaluates to just above 800 and would round up an extra step) and the slow
decimal modulo.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import ceil, floor, greatest, least, lit, log, pmod, when


def round_up(value: Column, step: Column) -> Column:
    """Round `value` up to a multiple of `step`. Return null unless `step` is positive."""
    cents = _to_cents(ceil(value, 2))
    return _to_euros(cents + pmod(-cents, _step_cents(step)))


def round_down(value: Column, step: Column) -> Column:
    """Round `value` down to a multiple of `step`. Return null unless `step` is positive."""
    cents = _to_cents(floor(value, 2))
    return _to_euros(cents - pmod(cents, _step_cents(step)))


def at_least_zero(value: Column) -> Column:
    """Replace negative or null values with 0."""
    return greatest(value, lit(0))


def clamp(value: Column, low: Column, high: Column) -> Column:
    """Apply the lower bound `low`, then the upper bound `high`. Null arguments are ignored."""
    return least(greatest(value, low), high)


def price_bracket(price: Column, width: float) -> Column:
    """Return a log-scale bucket index. Each bucket spans a relative increase of about `width`."""
    return floor(log(greatest(price.cast("double"), lit(1.0))) / width)


def cents_to_euro(cents: Column) -> Column:
    """Convert a decimal amount from cents to euros without rounding."""
    return cents * lit(Decimal("0.01"))


def _to_cents(euros: Column) -> Column:
    return (euros * 100).cast("long")


def _step_cents(step: Column) -> Column:
    return when(step > 0, _to_cents(step))


def _to_euros(cents: Column) -> Column:
    return cents_to_euro(cents.cast("decimal(18,0)")).cast("decimal(18,2)")
