"""Relational sources and targets over JDBC.

Reads are split into ``num_partitions`` range queries on a numeric column so
a large source table is extracted in parallel; zone-less timestamps stay
zone-less. Writes replace the rows of an existing table while keeping its
definition (``truncate``), as the staging reload does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_extract(spark: SparkSession, url: str, table: str, partition_column: str | None = None,
                  lower: int | None = None, upper: int | None = None, num_partitions: int = 1,
                  properties: dict[str, str] | None = None) -> DataFrame:
    """Full scan of a relational table, in parallel ranges of
    ``partition_column`` when given."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    reader = reader.option("preferTimestampNTZ", True)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", lower)
                  .option("upperBound", upper).option("numPartitions", num_partitions))
    return reader.load()


def truncate_reload(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
                    batch_size: int = 10_000) -> None:
    """Replace the rows of ``table`` keeping its definition."""
    writer = (df.write.format("jdbc").mode("overwrite").option("url", url).option("dbtable", table)
              .option("truncate", True).option("batchsize", batch_size))
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()
