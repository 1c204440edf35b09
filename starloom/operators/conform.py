"""Schema conformance: select columns by name and cast to target types."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def conform_schema(df: DataFrame, schema: T.StructType, fits_column: str | None = None) -> DataFrame:
    """Match ``df``'s columns to ``schema`` by name and cast each to its type.

    A value that cannot be represented in its target type becomes null. When
    ``fits_column`` is given, a boolean column of that name is added that is
    false exactly when some non-null input value became null in the cast.
    Columns of ``df`` not in ``schema`` are dropped; text is not changed.
    """
    cast_cols = []
    lost = []
    for f in schema.fields:
        source = F.col(f.name)
        cast = source.try_cast(f.dataType)
        cast_cols.append(cast.alias(f.name))
        lost.append(source.isNotNull() & cast.isNull())
    if fits_column is None:
        return df.select(cast_cols)
    any_lost = reduce(lambda a, b: a | b, lost)
    return df.select(*cast_cols, (~any_lost).alias(fits_column))
