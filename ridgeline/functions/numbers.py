"""Numeric expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_prime(value: str | Column) -> Column:
    """Trial division by 2 and the odd numbers up to the square root.

    Values below 2 are not prime; 2 and 3 are handled before the division test
    (``sequence`` would count down for them).  The candidate array holds about
    sqrt(n)/2 items, at most ~23k for 32-bit input, and lives only inside one
    row's evaluation; a value beyond the 32-bit range is an error, not a huge
    array.
    """
    n = _col(value).cast("bigint")
    root = F.floor(F.sqrt(n.cast("double"))).cast("bigint")
    odd_divisors = F.sequence(F.lit(3).cast("bigint"), F.greatest(root, F.lit(3).cast("bigint")),
                              F.lit(2).cast("bigint"))
    has_odd_divisor = F.exists(odd_divisors, lambda d: (d <= root) & (n % d == 0))
    return (F.when(n > 2_147_483_647, F.raise_error(F.lit("is_prime takes values up to 2147483647")).cast("boolean"))
            .when(n < 2, F.lit(False))
            .when(n < 4, F.lit(True))
            .when(n % 2 == 0, F.lit(False))
            .otherwise(~has_odd_divisor))
