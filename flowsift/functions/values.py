"""Column expressions for missing and non-finite values.

pandas has one missing value; Spark has NULL and, in floating columns, NaN and the infinities. Flow
exports carry all of them (a zero-length flow yields infinite rates), and the classifier treats every
one of them as missing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_FLOATING = (T.DoubleType, T.FloatType)


def is_floating(dtype: T.DataType) -> bool:
    """Whether a column type can hold NaN and infinities."""
    return isinstance(dtype, _FLOATING)


def is_finite(c: Column) -> Column:
    """True for a finite number, false for NaN or an infinity, null for null."""
    return ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def finite_or_null(c: Column) -> Column:
    """The value when it is finite, otherwise null."""
    return F.when(is_finite(c), c)


def is_present(c: Column, dtype: T.DataType) -> Column:
    """True when a value is neither null nor, for a floating column, NaN or infinite."""
    if is_floating(dtype):
        # The explicit null test is a predicate Parquet can evaluate from row-group statistics.
        return c.isNotNull() & F.coalesce(is_finite(c), F.lit(False))
    return c.isNotNull()


def all_present(df: DataFrame, columns: list[str] | None = None) -> Column:
    """True when none of ``columns`` (default: every column) holds a missing value."""
    types = {f.name: f.dataType for f in df.schema.fields}
    names = list(columns) if columns is not None else list(types)
    cond = F.lit(True)
    for name in names:
        cond = cond & is_present(F.col(name), types[name])
    return cond
