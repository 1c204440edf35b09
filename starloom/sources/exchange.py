"""Exchange files: CSV with a header and JSON documents.

CSV follows the usual exchange conventions: comma separated, double-quote
quoting with doubled quotes inside values, one header line per file, null as
an unquoted empty field and empty text as ``""``, blanks never trimmed.
Reads are positional under a declared schema (header names are ignored) and
fail on any malformed line, so a bad file loads nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.session import new_work_dir

# Timestamps: seconds, then a fraction of one to six digits when present.
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"

# Quoted empty fields are read as this marker and turned into empty text, so
# they stay apart from unquoted empty fields, which are null.
_EMPTY_MARK = "\u0000\u0001empty\u0001\u0000"

_CSV_COMMON = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "timestampNTZFormat": TIMESTAMP_FORMAT,
}


def csv_load(spark: SparkSession, path: str, schema: T.StructType, multi_line: bool = False) -> DataFrame:
    """Read CSV files with one header line by column position under ``schema``.

    ``mode=FAILFAST`` makes any malformed line (wrong number of fields, a value
    that does not parse) fail the load. All columns are parsed here, once, into a
    table below the checkpoint folder, so that a narrow query can't skip a bad field. ``multi_line`` allows
    quoted line breaks at the cost of reading each file in one task.
    """
    raw = (
        spark.read.schema(schema)
        .options(**_CSV_COMMON)
        .option("emptyValue", _EMPTY_MARK)
        .option("header", True)
        .option("enforceSchema", True)
        .option("mode", "FAILFAST")
        .option("multiLine", multi_line)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    cols = []
    for f in schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.StringType):
            c = F.when(c == _EMPTY_MARK, F.lit("")).otherwise(c)
        cols.append(c.alias(f.name))
    landed = new_work_dir(spark, "csv")
    raw.select(cols).write.parquet(landed)
    return spark.read.schema(schema).parquet(landed)


def csv_export(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV with a header per file, replacing ``path``.

    Zone-less timestamps are written as ``yyyy-MM-dd HH:mm:ss`` with a
    fraction only when it is non-zero; blanks are kept.
    """
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.TimestampNTZType, T.TimestampType)):
            cols.append(F.col(f.name).cast("string").alias(f.name))
        else:
            cols.append(F.col(f.name))
    (
        df.select(cols).write.mode("overwrite")
        .options(**_CSV_COMMON)
        .option("header", True)
        .option("quoteAll", False)
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def json_array_load(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """One row per element of the top-level JSON array in each file.

    Files are read in parallel; a missing key gives null.
    """
    return spark.read.schema(schema).option("multiLine", True).option("mode", "FAILFAST").json(path)


def json_export(df: DataFrame, path: str) -> None:
    """Write ``df`` as JSON records (one object per line), replacing ``path``.

    Decimals are written as JSON numbers with their scale; nulls are written
    as null.
    """
    df.write.mode("overwrite").option("ignoreNullFields", False).json(path)


def json_load(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read JSON records written by :func:`json_export`."""
    return spark.read.schema(schema).option("mode", "FAILFAST").json(path)


def json_array_export(df: DataFrame, path: str, rows_per_file: int = 50_000) -> None:
    """Write ``df`` as files that each hold one top-level JSON array of flat
    objects (null fields left out), replacing ``path``.

    Rows are spread by hash over ``ceil(rows / rows_per_file)`` buckets, so
    each array - built inside one task - stays near ``rows_per_file`` rows.
    """
    rows = df.count()
    files = max(1, -(-rows // rows_per_file))
    bucket = F.pmod(F.xxhash64(*df.columns), F.lit(files))
    arrays = (
        df.withColumn("_file", bucket)
        .groupBy("_file")
        .agg(F.to_json(F.collect_list(F.struct(*df.columns))).alias("value"))
    )
    # One folder per bucket, so every file holds exactly one array.
    arrays.write.mode("overwrite").partitionBy("_file").text(path)


def replace_collection(docs: DataFrame, target: str, fmt: str = "json") -> None:
    """Replace the whole document collection at ``target`` with ``docs``:
    the earlier collection is dropped and every document inserted."""
    docs.write.mode("overwrite").format(fmt).save(target)


def read_collection(spark: SparkSession, target: str, schema: T.StructType, fmt: str = "json") -> DataFrame:
    return spark.read.schema(schema).format(fmt).load(target)


def result_records(df: DataFrame) -> DataFrame:
    """One JSON object per row, keys in column order, nulls written as null."""
    return df.select(
        F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("record")
    )


def snapshot(df: DataFrame, path: str) -> None:
    """Export a table in restorable form: Parquet keeps the schema (names,
    order, types) with the rows, timestamps to the microsecond."""
    df.write.mode("overwrite").parquet(path)


def restore(spark: SparkSession, path: str) -> DataFrame:
    """Restore a table from a snapshot alone."""
    return spark.read.parquet(path)
