"""Structured Streaming over the landing sales feed.

The feed is a folder of Parquet files that grows as sales land (files in
landing order). Every query keeps its progress and state in a checkpoint
folder, so a stopped query restarts after the last committed micro-batch.

Exactly-once output: each micro-batch writes its rows into a partition named
by the batch id with dynamic partition overwrite. A batch replayed after a
failure rewrites the same partition instead of appending a second copy.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom import schemas as S
from starloom.functions.calendar import instant_as_wall_clock, wall_clock_as_instant
from starloom.functions.money import line_revenue
from starloom.operators import staging as stg
from starloom.plans.visits import visit_parts
from starloom.plans.warehouse import is_missing


def read_feed(spark: SparkSession, feed_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """The landing feed as a stream, oldest files first. A micro-batch takes all files
    that have landed, or at most ``files_per_batch``."""
    feed = spark.readStream.schema(S.RAW_SALES).option("latestFirst", False)
    if files_per_batch:
        feed = feed.option("maxFilesPerTrigger", files_per_batch)
    return feed.parquet(feed_dir)


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    (
        df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


def ingest(spark: SparkSession, feed_dir: str, staging_dir: str, quarantine_dir: str,
           checkpoint: str, files_per_batch: int | None = None):
    """Start the ingest: rows passing the sales column checks are appended to
    ``staging_dir`` (staging types plus ``loaded_at``), the others to
    ``quarantine_dir`` with their reason. Runs until the files present at
    start are processed (``availableNow``); returns the started query."""

    def land(batch: DataFrame, batch_id: int) -> None:
        # The batch is read twice (staged and quarantined rows); keep it.
        batch.persist()
        _write_batch(stg.stage_sales(batch, keep_loaded_at=True), staging_dir, batch_id)
        rejected = batch.withColumn("reason", stg.sales_failure_reason()).filter(F.col("reason").isNotNull())
        _write_batch(rejected, quarantine_dir, batch_id)
        batch.unpersist()

    return (
        read_feed(spark, feed_dir, files_per_batch).writeStream
        .foreachBatch(land)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_staged(spark: SparkSession, staging_dir: str) -> DataFrame:
    """The staged stream output (all committed batches), empty before the first."""
    cols = S.SALE_COLUMNS + ["loaded_at"]
    try:
        return spark.read.parquet(staging_dir).select(*cols)
    except AnalysisException as error:
        if not is_missing(error):
            raise
        return spark.createDataFrame([], S.with_field(S.STAGED_SALES, "loaded_at", "timestamp_ntz"))


def valid_stream(feed: DataFrame, dim_product: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Streamed rows that are valid sales, with product type and segment
    (stream-static joins against the dimensions)."""
    staged = stg.stage_sales(feed, keep_loaded_at=True)
    return staged.join(dim_product, "product_id").join(dim_customer.select("customer_id", "segment"),
                                                       "customer_id")


def category_revenue(spark: SparkSession, feed_dir: str, dim_product: DataFrame, dim_customer: DataFrame,
                     result_dir: str, checkpoint: str, files_per_batch: int | None = None):
    """Keep revenue and units per product type up to date: a stateful
    streaming aggregation whose complete result is added to ``result_dir`` after
    every micro-batch; :func:`latest_revenue` reads the newest, so readers always find
    one. State and progress live in ``checkpoint``."""
    valid = valid_stream(read_feed(spark, feed_dir, files_per_batch), dim_product, dim_customer)
    totals = valid.groupBy("product_type").agg(
        F.sum(line_revenue("price", "quantity")).alias("total_revenue"),
        F.sum("quantity").cast("bigint").alias("total_quantity"),
    )

    return (
        totals.writeStream.outputMode("complete")
        .foreachBatch(lambda batch, batch_id: _write_batch(batch, result_dir, batch_id))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def latest_revenue(spark: SparkSession, result_dir: str) -> DataFrame:
    """Revenue and units per product type as of the newest complete micro-batch."""
    results = spark.read.parquet(result_dir)
    newest = results.agg(F.max("batch_id")).first()[0]
    return results.where(F.col("batch_id") == newest).drop("batch_id")


def hourly_channel_revenue(spark: SparkSession, feed_dir: str, dim_product: DataFrame, dim_customer: DataFrame,
                           result_dir: str, checkpoint: str, lateness: str = "2 hours", files_per_batch: int | None = None):
    """Revenue and sale lines per channel and sale hour. An hour is closed
    (and written once) when the watermark - the latest sale time seen less
    ``lateness`` - passes its end; rows for a closed hour are dropped."""
    valid = valid_stream(read_feed(spark, feed_dir, files_per_batch), dim_product, dim_customer)
    hourly = (
        valid.withColumn("event_time", wall_clock_as_instant("time_stamp"))
        .withWatermark("event_time", lateness)
        .groupBy(F.window("event_time", "1 hour"), F.col("channel").alias("channel_name"))
        .agg(F.sum(line_revenue("price", "quantity")).alias("total_revenue"),
             F.count(F.lit(1)).alias("sales"))
        .select(
            "channel_name",
            instant_as_wall_clock("window.start").alias("hour_start"),
            instant_as_wall_clock("window.end").alias("hour_end"),
            "total_revenue", "sales",
        )
    )
    return (
        hourly.writeStream.outputMode("append")
        .foreachBatch(lambda batch, batch_id: _write_batch(batch, result_dir, batch_id))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def shopping_visits(spark: SparkSession, feed_dir: str, dim_product: DataFrame, dim_customer: DataFrame,
                    result_dir: str, checkpoint: str, files_per_batch: int | None = None):
    """Keep shopping visits up to date: each micro-batch adds the visit parts of its sales to
    ``result_dir``. :func:`starloom.plans.visits.merge_visits` turns these into visits, so a
    late sale may still extend a visit or join two."""
    valid = valid_stream(read_feed(spark, feed_dir, files_per_batch), dim_product, dim_customer)
    return (
        valid.writeStream
        .foreachBatch(lambda batch, batch_id: _write_batch(visit_parts(batch), result_dir, batch_id))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
