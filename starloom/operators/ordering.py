"""Global ranks, positions and running sums without a single-partition window.

``Window.orderBy(...)`` with no partition moves every row into one task. Here Spark sorts
the rows over all partitions, splitting equal values by the tie-breakers, and each row's
place in the written result gives its position. Ranks come from one row per distinct
value, so any number of equal values is counted before it is ordered.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.operators.keys import in_written_order
from starloom.session import run_concurrently


def ordered_positions(
    df: DataFrame,
    value: str,
    tie_breakers: Sequence[str] = (),
    descending: bool = True,
    rank_col: str | None = None,
    position_col: str | None = None,
    running: Sequence[tuple[str, str]] = (),
    total: Sequence[tuple[str, str]] = (),
    buckets: int | None = None,
) -> DataFrame:
    """Add global ordering columns to ``df``.

    The order is ``value`` (descending by default; nulls last) then
    ``tie_breakers`` ascending.

    * ``rank_col``: 1 + number of rows with a strictly earlier ``value``.
    * ``position_col``: 1, 2, ... along the full order (ties broken by
      ``tie_breakers``; make them unique for a repeatable position).
    * ``running``: (source, name) pairs; ``name`` is the sum of ``source`` over
      all rows up to and including this one in the full order.
    * ``total``: (source, name) pairs; ``name`` is the sum of ``source`` over
      all rows.

    ``buckets`` sets the number of parts that are sorted; by default the session's
    shuffle partitions.
    """
    columns = df.columns
    order = [F.col(value).desc_nulls_last() if descending else F.col(value).asc_nulls_last(),
             *[F.col(c).asc_nulls_last() for c in tie_breakers]]
    parts = (buckets, *order) if buckets else order
    sums = sorted({source for source, _ in [*running, *total]})
    placed = in_written_order(df.repartitionByRange(*parts).sortWithinPartitions(*order), sums)
    upto = Window.partitionBy("_file").orderBy("_row").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    added = []
    if position_col:
        added.append((F.col("_before") + F.col("_row") + 1).cast("bigint").alias(position_col))
    for source, name in running:
        added.append((F.col(f"_before_{source}") + F.coalesce(F.sum(source).over(upto), F.lit(0))).alias(name))
    out = placed.select(*columns, *added, *[F.col(f"_all_{source}").alias(name) for source, name in total])
    return with_rank(out, value, rank_col, descending=descending) if rank_col else out


def with_rank(df: DataFrame, value: str, rank_col: str, within: Sequence[str] = (),
              descending: bool = True) -> DataFrame:
    """``rank_col`` = 1 + number of rows with a strictly earlier ``value`` (descending by
    default, nulls last) among rows equal in the columns ``within``."""
    return _add_rank(df, _value_ranks(df, value, within, descending), [*within, value], rank_col)


def with_ranks(df: DataFrame, ranks: dict[str, str]) -> DataFrame:
    """A rank column for each value column, as by :func:`with_rank`; the values are sorted
    side by side. ``df`` is read once for each, so it should be a written table."""
    found = run_concurrently([lambda v=v: _value_ranks(df, v, (), True) for v in ranks])
    return reduce(lambda rows, r: _add_rank(rows, r[0], [r[1]], ranks[r[1]]), zip(found, ranks, strict=True), df)


def _value_ranks(df: DataFrame, value: str, within: Sequence[str], descending: bool) -> DataFrame:
    """One row per distinct value, as ``_of_<column>`` with its ``_rank``."""
    keys = [*within, value]
    order = [*[F.col(c).asc_nulls_last() for c in within],
             F.col(value).desc_nulls_last() if descending else F.col(value).asc_nulls_last()]
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    placed = in_written_order(counts.orderBy(*order), ["_n"])
    upto = Window.partitionBy("_file").orderBy("_row").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    values = placed.select(*[F.col(c).alias(f"_of_{c}") for c in keys],
                           (F.col("_before__n") + F.sum("_n").over(upto) - F.col("_n") + 1).alias("_rank"))
    if within:
        groups = values.groupBy(*[F.col(f"_of_{c}").alias(f"_in_{c}") for c in within]).agg(
            (F.min("_rank") - 1).alias("_start"))
        same = reduce(lambda a, b: a & b, [F.col(f"_of_{c}").eqNullSafe(F.col(f"_in_{c}")) for c in within])
        values = values.join(groups, same).withColumn("_rank", F.col("_rank") - F.col("_start"))
    return values


def _add_rank(df: DataFrame, values: DataFrame, keys: list[str], rank_col: str) -> DataFrame:
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_of_{c}")) for c in keys])
    return df.join(values, same).select(*df.columns, F.col("_rank").cast("int").alias(rank_col))
