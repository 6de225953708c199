"""Replacing non-finite numbers, which JSON cannot represent."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_INF = float("inf")


def _clean(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return F.when(~F.isnan(c) & (F.abs(c) != F.lit(_INF)), c)
    if isinstance(dtype, T.StructType):
        if not dtype.fields:
            return c
        fields = [_clean(c[f.name], f.dataType).alias(f.name) for f in dtype.fields]
        return F.when(c.isNotNull(), F.struct(*fields))
    if isinstance(dtype, T.ArrayType):
        return F.transform(c, lambda e: _clean(e, dtype.elementType))
    if isinstance(dtype, T.MapType):
        return F.transform_values(c, lambda _, v: _clean(v, dtype.valueType))
    return c


def sanitize_non_finite(df: DataFrame) -> DataFrame:
    """NaN and +/-infinity become NULL at any nesting depth.

    The walk follows the schema, so it is a single projection of built-in
    expressions, whatever the nesting.
    """
    return df.select(*[_clean(F.col(f.name), f.dataType).alias(f.name) for f in df.schema.fields])
