"""String and conditional expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def string_features(word: str | Column, prefix: str = "a", infix: str = "ou") -> list[Column]:
    """Upper case, lower case, code-point length, prefix and infix tests."""
    w = _col(word)
    lower = F.lower(w)
    return [
        F.upper(w).alias("upper_word"),
        lower.alias("lower_word"),
        F.char_length(w).cast("int").alias("n_chars"),
        lower.startswith(prefix).alias("starts_a"),
        lower.contains(infix).alias("has_ou"),
    ]


def bucket_labels(value: str | Column, bounds: Sequence[tuple[float, str]], default: str) -> Column:
    """Label by the first bound strictly exceeded; NULL and the rest get ``default``.

    ``bounds`` is ordered from the highest bound down, e.g.
    ``[(4, "Good"), (3, "Average"), (2, "Bad"), (0, "Very Bad")]``.
    """
    v = _col(value)
    expr = None
    for bound, label in bounds:
        expr = F.when(v > bound, label) if expr is None else expr.when(v > bound, label)
    return expr.otherwise(default) if expr is not None else F.lit(default)


#: Significant digits that tell any two single-precision values apart.
FLOAT_DIGITS = 9


def float_text(value: str | Column) -> Column:
    """Shortest plain decimal text that reads back as the same single-precision value.

    The value is printed with 1, 2, ... significant digits and at least one
    decimal; the first text that reads back as the same value wins.  Zero is
    ``0.0``; NaN and infinities keep Spark's own text.
    """
    v = _col(value).cast("float")
    exact = v.cast("double")
    whole_digits = F.floor(F.log10(F.abs(exact))).cast("int")
    choice = F.when(exact == 0, "0.0").when(F.isnan(v) | (F.abs(v) == float("inf")), v.cast("string"))
    for digits in range(1, FLOAT_DIGITS + 1):
        decimals = F.greatest(F.lit(1), F.lit(digits - 1) - whole_digits)
        printed = F.printf(F.concat(F.lit("%."), decimals.cast("string"), F.lit("f")), exact)
        text = F.regexp_replace(printed, r"(\.\d+?)0+$", "$1")
        choice = choice.when(text.try_cast("float") == v, text)
    return F.when(v.isNotNull(), choice)


def canonical_pair(a: str | Column, b: str | Column) -> tuple[Column, Column]:
    """The smaller value first: an undirected key for a pair."""
    return F.least(_col(a), _col(b)), F.greatest(_col(a), _col(b))
