"""Missing-value handling.

Delivered listing files write a missing value in several ways. Strings that are exactly one of
``MISSING_TOKENS`` and NaN in double columns are all turned into SQL NULL on entry, so that every
later operator deals with one kind of missing value. Other strings are kept exactly as stored:
case, surrounding spaces and accents all matter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The exact strings that mean "missing" in string fields (compared without trimming).
MISSING_TOKENS = ("", "NA", "NaN", "nan", "null", "NULL", "N/A", "None")


def clean_string(c: Column | str) -> Column:
    """NULL for a missing token, the stored string otherwise."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.isin(*MISSING_TOKENS), F.lit(None).cast("string")).otherwise(c)


def clean_double(c: Column | str) -> Column:
    """NULL for NaN, the value otherwise."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def is_missing(c: Column | str, data_type: T.DataType | None = None) -> Column:
    """True when the raw value is NULL, NaN or a missing token."""
    c = F.col(c) if isinstance(c, str) else c
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    if isinstance(data_type, T.StringType):
        return c.isNull() | c.isin(*MISSING_TOKENS)
    return c.isNull()


def clean_column(name: str, data_type: T.DataType) -> Column:
    """The normalised form of one column, keeping its name."""
    if isinstance(data_type, T.StringType):
        return clean_string(name).alias(name)
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        return clean_double(name).alias(name)
    return F.col(name)


def normalise_missing(df: DataFrame) -> DataFrame:
    """Turn every missing form into NULL in one projection."""
    return df.select(*[clean_column(f.name, f.dataType) for f in df.schema.fields])
