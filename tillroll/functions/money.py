"""Money expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.config import REFUNDED


def signed_amount(status: Column, amount: Column) -> Column:
    """Negate the amount of refunded lines; other lines keep their amount.

    The status must equal ``refunded`` exactly. Unary minus keeps the decimal
    type, so a ``decimal(14,2)`` amount stays ``decimal(14,2)``; a negative
    refund turns positive and NULL stays NULL.
    """
    return F.when(status == REFUNDED, -amount).otherwise(amount)


def coalesce_zero(measure: Column) -> Column:
    """A missing measure, or a sum over only NULLs, becomes 0."""
    return F.coalesce(measure, F.lit(0))
