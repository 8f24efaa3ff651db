"""Exact money sums in whole cents.

Amounts are ``decimal(18,2)``. Spark sums them into ``decimal(28,2)``
buffers, which it updates with arbitrary-precision arithmetic; queries with
dozens of conditional sums per row spend most of their time there. An
amount times 100 is a whole number of cents, so summing cents in a ``long``
is exact, stays in generated code, and converts back to ``decimal(28,2)``
at the end. One multiplication per line replaces one decimal addition per
sum.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(28,2)"


def cents(amount: Column) -> Column:
    """A ``decimal(18,2)`` amount as whole cents (``long``)."""
    return (amount * F.lit(100)).cast("long")


def from_cents(total: Column) -> Column:
    """A sum of cents back as ``decimal(28,2)``."""
    return (total.cast("decimal(38,0)") / F.lit(100)).cast(MONEY)
