"""Money columns: prices become exact cents before any sum.

Inside aggregations money travels as whole cents in a ``BIGINT``: sums of
longs run in generated code, whereas wide decimals fall back to
arbitrary-precision arithmetic.  Results are turned into ``DECIMAL(38,2)``
amounts at the end.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CENTS = "decimal(18,2)"
TOTAL = "decimal(38,2)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cents(price: Column | str) -> Column:
    """A double price rounded half-up to cents as ``DECIMAL(18,2)``.

    Spark rounds the shortest decimal text of the double, so 2.675 becomes
    2.68.  Summing cents instead of doubles makes totals and rankings
    independent of partitioning and summation order.  A price too large for
    the type, infinite or not a number is null.
    """
    return _col(price).try_cast(CENTS)


def price_cents(price: Column | str) -> Column:
    """A double price as whole cents (``BIGINT``), rounded half-up."""
    return (cents(price) * F.lit(100)).cast("bigint")


def amount(cents_col: Column | str) -> Column:
    """Whole cents back to an amount ``DECIMAL(38,2)``."""
    return (_col(cents_col).cast("decimal(38,0)") / F.lit(100)).cast(TOTAL)


def total(value: Column | str) -> Column:
    """Widen a decimal to the report type ``DECIMAL(38,2)``."""
    return _col(value).cast(TOTAL)


def zero_total() -> Column:
    return F.lit(0).cast(TOTAL)
