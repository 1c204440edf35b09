"""Dense, repeatable surrogate keys.

``number_rows`` numbers rows where they lie, which is cheapest; which row gets which id
then depends on how the input is partitioned.

``dense_ids`` numbers the rows of a DataFrame 1..N so that the same input gets
the same numbering on every run and at any input partitioning. Rows equal in
every column are interchangeable, so which copy gets which id does not matter.

How it scales:

1. Identical rows are collapsed with a count. The aggregation is partial
   (map-side), so even a group of copies holding a large share of all rows
   crosses the shuffle as one row per map task.
2. A group with more than ``chunk`` copies is split into chunk rows of at most
   ``chunk`` copies each, so no later task expands an unbounded group.
3. Each (row, chunk) goes to one of ``buckets`` hash buckets. A running sum of
   copies ordered by the row hash and then all columns inside each bucket
   gives the position within
   the bucket; the per-bucket totals (``buckets`` rows, a fixed bound) give
   each bucket's offset through a small broadcast join.
4. Chunks expand back into their copies, each with its own id.

No step gathers the data into one task: the only single-partition window runs
over the bucket totals, whose size is the ``buckets`` parameter.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.session import written

DEFAULT_BUCKETS = 4096
DEFAULT_CHUNK = 100_000


def dense_ids(df: DataFrame, id_col: str, buckets: int = DEFAULT_BUCKETS,
              chunk: int = DEFAULT_CHUNK, id_type: str = "bigint") -> DataFrame:
    """Return ``df`` with ``id_col`` first, numbering its rows 1..N densely.

    Rows are ordered by a 64-bit hash of all columns, then by the columns
    themselves (so the order is total and the same on every run); sorting on
    the hash first lets Spark's sort compare one long per row.
    """
    cols = df.columns
    hashed = df.withColumn("_h", F.xxhash64(*cols))
    collapsed = hashed.groupBy("_h", *cols).agg(F.count(F.lit(1)).alias("_copies"))
    chunked = (
        collapsed.withColumn("_chunk", F.explode(F.sequence(F.lit(0).cast("bigint"),
                                                            F.floor((F.col("_copies") - 1) / chunk))))
        .withColumn("_size", F.least(F.col("_copies") - F.col("_chunk") * chunk, F.lit(chunk).cast("bigint")))
        .withColumn("_bucket", F.pmod(F.xxhash64("_h", "_chunk"), F.lit(buckets)).cast("int"))
        .drop("_copies")
    )
    totals = chunked.groupBy("_bucket").agg(F.sum("_size").alias("_total"))
    offsets = totals.select(
        "_bucket",
        (F.sum("_total").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"),
    ).fillna(0, ["_offset"])
    order = [F.col("_h")] + [F.col(c).asc_nulls_first() for c in cols] + [F.col("_chunk")]
    within = Window.partitionBy("_bucket").orderBy(*order)
    positioned = chunked.withColumn(
        "_end", F.sum("_size").over(within.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    # One row per bucket: a table bounded by ``buckets``.
    numbered = positioned.join(F.broadcast(offsets), "_bucket")
    expanded = numbered.withColumn("_k", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("_size") - 1)))
    first = F.col("_offset") + F.col("_end") - F.col("_size") + 1
    return expanded.select((first + F.col("_k")).cast(id_type).alias(id_col), *cols)


def small_dense_ids(df: DataFrame, id_col: str, id_type: str = "int") -> DataFrame:
    """``dense_ids`` for small distinct sets (dimension members): the rows are
    already distinct, so there is no copy to expand; numbering follows the
    sort order of all columns."""
    return dense_ids(df, id_col, buckets=64, id_type=id_type)


def in_written_order(df: DataFrame, sums: Sequence[str] = ()) -> DataFrame:
    """``df`` written once and read back with each row's place: ``_file``, ``_row``
    (from 0 within its file) and ``_before``, the number of rows in earlier files. For each
    column of ``sums``, ``_before_<column>`` is its sum over earlier files and
    ``_all_<column>`` its sum over all.

    Files follow the partitions of ``df``, so a sorted frame keeps its order. Rows stay
    where they are; only one line per file is gathered to find where each file starts.
    """
    return _places(written(df), sums)


def _places(stored: DataFrame, sums: Sequence[str] = ()) -> DataFrame:
    """The places of :func:`in_written_order` for rows read from files."""
    # Files of different folders can share a name.
    placed = stored.select("*", F.col("_metadata.file_path").alias("_file"),
                           F.col("_metadata.row_index").alias("_row"))
    files = placed.groupBy("_file").agg(F.count(F.lit(1)).alias("_rows"),
                                        *[F.sum(c).alias(f"_rows_{c}") for c in sums])
    earlier = Window.orderBy(F.regexp_extract("_file", r"part-(\d+)[^/]*$", 1).cast("int"), "_file").rowsBetween(
        Window.unboundedPreceding, -1)
    suffixes = ["", *[f"_{c}" for c in sums]]
    starts = files.select("_file", *[
        F.coalesce(F.sum(f"_rows{x}").over(earlier), F.lit(0)).alias(f"_before{x}") for x in suffixes],
        *[F.sum(f"_rows_{c}").over(Window.partitionBy(F.lit(1))).alias(f"_all_{c}") for c in sums])
    return placed.join(written(starts, "files"), "_file")


def number_rows(df: DataFrame, id_col: str, start: int = 0, id_type: str = "bigint") -> DataFrame:
    """``df`` with ``id_col`` first, numbering its rows ``start`` + 1, ``start`` + 2, ... in the
    order of its partitions. No row moves, and a repeated task gives the same ids."""
    return number_written(written(df), id_col, start, id_type)


def number_written(stored: DataFrame, id_col: str, start: int = 0, id_type: str = "bigint") -> DataFrame:
    """:func:`number_rows` for rows that :func:`~starloom.session.written` returned, which are
    not written again. Of rows written apart, those of some values can be numbered alone; any
    other filter would leave gaps."""
    position = F.lit(start) + F.col("_before") + F.col("_row") + 1
    return _places(stored).select(position.cast(id_type).alias(id_col), *stored.columns)
