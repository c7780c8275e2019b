"""Row-wise column expressions used by the feature recipes.

All are built-in Spark expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def row_sum(*cols: Column | str) -> Column:
    """Sum across columns, skipping NULLs; all NULL gives 0."""
    return reduce(lambda a, b: a + b, [F.coalesce(_col(c), F.lit(0)) for c in cols])


def non_null_count(*cols: Column | str) -> Column:
    """Number of non-NULL values across the columns."""
    return reduce(lambda a, b: a + b, [_col(c).isNotNull().cast("int") for c in cols])


def row_mean(*cols: Column | str) -> Column:
    """Mean across the non-NULL columns; NULL when all are NULL."""
    return F.try_divide(row_sum(*cols).cast("double"), non_null_count(*cols))


def row_product(*cols: Column | str) -> Column:
    """Product across columns as doubles; any NULL gives NULL."""
    return reduce(lambda a, b: a * b, [_col(c).cast("double") for c in cols])


def log1p_product(*cols: Column | str) -> Column:
    """ln(1 + product of the columns); NULL when any is NULL."""
    return F.log1p(row_product(*cols))


def ln_positive(c: Column | str) -> Column:
    """Natural log, NULL for zero, negative or NULL input (never -inf)."""
    c = _col(c)
    return F.when(c > 0, F.ln(c))


def floor_div(c: Column | str, divisor: int) -> Column:
    """Floor division as in Python's ``//`` (rounds towards minus infinity, unlike ``div``)."""
    return F.floor(_col(c).cast("double") / F.lit(divisor)).cast("double")


def floor_div_interaction(left: Column | str, right: Column | str, *factors: Column | str,
                          divisor: int = 3) -> Column:
    """``left // d * right // d * f1 * f2 ...`` evaluated left to right.

    The second floor division applies to the running product ``(left // d) * right``, not to
    ``right`` alone.
    """
    running = floor_div(left, divisor) * _col(right).cast("double")
    running = F.floor(running / F.lit(divisor)).cast("double")
    for f in factors:
        running = running * _col(f).cast("double")
    return running


def threshold_bucket(c: Column | str, threshold: float = 3, low: int = 1, high: int = 2) -> Column:
    """``low`` when the value is below the threshold, otherwise ``high``; NULL gives ``high``."""
    return F.when(_col(c) < threshold, F.lit(low)).otherwise(F.lit(high))


def cross_key(a: Column | str, b: Column | str, sep: str = "_") -> Column:
    """``a + sep + b``; NULL when either side is NULL (unlike ``concat_ws``)."""
    return F.concat(_col(a), F.lit(sep), _col(b))


def value_text(c: Column | str) -> Column:
    """Text form of a category value: strings as stored, numbers with at least one decimal."""
    return _col(c).cast("string")
