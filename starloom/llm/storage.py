"""Written tables that cut lineage, and splitting of oversized groups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.session import new_work_dir


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written below the shared checkpoint folder and read back.

    Later stages read the files instead of recomputing, a lost executor costs
    only its running tasks, and the planner knows the table's size.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def split_groups(df: DataFrame, group: str, row: Column, limit: int, cell: str = "cell") -> DataFrame:
    """Spread large groups over cells in which all their pairs still meet.

    A group of at most ``limit`` rows is one cell. A larger one is cut into
    blocks of about ``limit`` rows by the hash of ``row``, and each pair of
    blocks (a block with itself included) shares a cell, so no task has to hold
    more than about two blocks and any two rows of the group share a cell.
    """
    large = saved(
        df.groupBy(F.col(group).alias("_large")).agg(F.count(F.lit(1)).alias("_rows"))
        .where(F.col("_rows") > limit)
        .select("_large", F.ceil(F.col("_rows") / limit).cast("int").alias("_blocks")),
        "large-groups",
    )
    joined = df.join(large, F.col(group) == F.col("_large"), "left")
    own = F.pmod(F.xxhash64(row), F.col("_blocks")).cast("int")
    other = F.explode(F.when(F.col("_blocks").isNull(), F.array(F.lit(0)))
                      .otherwise(F.sequence(F.lit(0), F.col("_blocks") - 1)))
    return (
        joined.withColumn("_own", F.coalesce(own, F.lit(0))).withColumn("_other", other)
        .withColumn(cell, F.xxhash64(F.col(group), F.least("_own", "_other"), F.greatest("_own", "_other")))
        .drop("_large", "_blocks", "_own", "_other")
    )


SLOTS = 1 << 25


def _bits(keys: DataFrame, slot: Column) -> DataFrame:
    """The slots of all rows as bitmaps, one for each ``_bucket`` of 32,768 slots."""
    return keys.groupBy(F.bitmap_bucket_number(slot).alias("_bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("_bits"))


def _is_set(slot: str) -> Column:
    """Whether ``slot`` is in the bitmap joined to the row."""
    at = F.bitmap_bit_position(slot)
    byte = F.conv(F.hex(F.substring("_bits", F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return F.coalesce(F.call_function("shiftright", byte, (at % 8).cast("int")).bitwiseAND(F.lit(1)) == 1, F.lit(False))


def likely_among(key: Column, df: DataFrame, keys: DataFrame, into: str = "likely") -> DataFrame:
    """Add ``into`` to ``df``: false only where ``key`` is not in the single column of
    ``keys``. Rows so marked need not be shuffled for a join.

    A bit for each of 2^25 hash values tells; however many keys there are, the bits take
    4 MB, so they are broadcast.
    """
    def slot(value: Column) -> Column:
        return F.pmod(F.xxhash64(value), F.lit(SLOTS))

    joined = df.withColumn("_slot", slot(key)).join(
        F.broadcast(_bits(keys, slot(F.col(keys.columns[0])))), F.bitmap_bucket_number("_slot") == F.col("_bucket"), "left")
    return joined.withColumn(into, _is_set("_slot")).drop("_slot", "_bucket", "_bits")


def without(rows: DataFrame, gone: DataFrame) -> DataFrame:
    """``rows`` whose ``key`` (a whole number from 0) is not in ``gone``.

    Keys in a row share bitmaps, which take a bit for each row. So ``rows`` stay where they
    are, unless there are too many for Spark to broadcast the bitmaps.
    """
    bits = saved(_bits(gone, F.col("key")), "gone")
    return rows.join(bits, F.bitmap_bucket_number("key") == F.col("_bucket"), "left").where(~_is_set("key")).select(*rows.columns)
