"""Sign-ups followed to the first purchase, joined as streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

WITHIN = "INTERVAL 24 HOURS"


def _of_type(events: DataFrame, kind: str) -> DataFrame:
    return events.where((F.col("event_type") == kind) & F.col("ts").isNotNull() & F.col("user_id").isNotNull())


def _signup_key() -> F.Column:
    return F.sha2(F.to_json(F.struct("event_id", "ts", "user_id", "value", "props"), {"ignoreNullFields": "false"}), 256)


def follow_signups(spark: SparkSession, feed_dir: str, schema: StructType, result_dir: str, checkpoint: str):
    """Start joining the feed's sign-ups with purchases of the same user within a day after
    them, and write every match to ``result_dir``. Progress and the events seen so far lie in
    ``checkpoint``, so a restart resumes. No event is ever too late: nothing is dropped from
    the state. Runs until the files present at start are processed."""
    def feed() -> DataFrame:
        return spark.readStream.schema(schema).parquet(feed_dir)

    signups = _of_type(feed(), "signup").select(_signup_key().alias("signup"), F.col("user_id").alias("user"), F.col("ts").alias("signup_at"))
    purchases = _of_type(feed(), "purchase").select("user_id", F.col("ts").alias("purchase_at"))
    soon = ((F.col("user") == F.col("user_id")) & (F.col("purchase_at") > F.col("signup_at"))
            & (F.col("purchase_at") <= F.col("signup_at") + F.expr(WITHIN)))

    def write(batch: DataFrame, batch_id: int) -> None:
        first = batch.groupBy("signup").agg(F.min("purchase_at").alias("purchase_at"))
        first.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
            "batch_id").parquet(result_dir)

    return signups.join(purchases, soon).writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).trigger(
        availableNow=True).start()


def first_purchases(events: DataFrame, matches: DataFrame) -> DataFrame:
    """Every sign-up with its first purchase within a day, null if there is none. Events that
    are equal in all columns count once."""
    signups = _of_type(events, "signup").select("event_id", "ts", "user_id", "value", "props").distinct()
    first = matches.groupBy("signup").agg(F.min("purchase_at").alias("purchase_at"))
    return signups.withColumn("signup", _signup_key()).join(first, "signup", "left").select(
        "event_id", "user_id", F.col("ts").alias("signup_at"), "purchase_at")
