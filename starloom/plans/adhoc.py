"""Ad-hoc questions: screen generated SQL and run the accepted statements.

Generated SQL is screened with column expressions (no statement is run while
screening). Accepted statements run against the published star, exposed as
views ``analytics.<table>`` over the committed batches. Statements that mean the
same run once, as a job of their own writing its rows as JSON records, so one
failing statement cannot sink the others; answers are joined back to every
request that asked it.
"""

from __future__ import annotations

from collections.abc import Iterable
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.functions.sqltext import is_select, screen_statement
from starloom.plans.refresh import declare_layers
from starloom.session import run_concurrently, written
from starloom.sources.exchange import result_records

STATEMENTS_AT_ONCE = 64

ANSWER_SCHEMA = T.StructType(
    [
        T.StructField("statement", T.StringType()),
        T.StructField("row_number", T.LongType()),
        T.StructField("record", T.StringType()),
        T.StructField("error", T.StringType()),
    ]
)
# Which result answers a statement, or why it has none.
ASKED_SCHEMA = "statement string, result bigint, failure string"


def screen(ask_log: DataFrame) -> DataFrame:
    """``request_id, statement, accepted`` for each request."""
    statement = screen_statement("response_sql")
    return ask_log.select("request_id", statement.alias("statement")).withColumn(
        "accepted", is_select("statement"))


def create_layers(spark: SparkSession, warehouse, replace: bool = True) -> None:
    """Declare the ``staging`` and ``analytics`` namespaces with one view per
    published table (see :func:`starloom.plans.refresh.declare_layers`)."""
    declare_layers(spark, warehouse, replace=replace)


def select(spark: SparkSession, sql_text: str) -> DataFrame:
    """Run one caller-supplied query after screening it; raises ValueError
    when the screened statement does not start with SELECT."""
    probe = spark.createDataFrame([(sql_text,)], "response_sql string")
    row = probe.select(screen_statement("response_sql").alias("s")).select("s", is_select("s").alias("ok")).first()
    if not row["ok"]:
        raise ValueError("only SELECT statements are accepted")
    return spark.sql(row["s"].rstrip().rstrip(";"))


def run_statements(spark: SparkSession, statements: Iterable[str], out_dir: str) -> DataFrame:
    """The rows of each statement as JSON records; a statement that fails to analyse or run
    gives one row with the error instead.

    Generated statements often differ only in case, blanks or comments. Those that Spark
    resolves to the same plan and columns run once. Different ones run as independent jobs,
    a few at a time; only ``STATEMENTS_AT_ONCE`` are taken from ``statements`` ahead of them."""
    plans: dict[tuple[int, str], list[tuple[int, DataFrame]]] = {}
    count = 0

    def run_one(number: int, result: DataFrame) -> None:
        target = f"{out_dir}/results/result={number}"
        try:
            result_records(result).select(
                F.monotonically_increasing_id().alias("row_number"),
                "record",
                F.lit(None).cast("string").alias("error"),
            ).write.mode("overwrite").parquet(target)
        except Exception as exc:
            spark.createDataFrame([(None, None, _message(exc))], "row_number bigint, record string, error string").write.mode(
                "overwrite").parquet(target)

    some = False
    for batch_number, batch in enumerate(batched(statements, STATEMENTS_AT_ONCE)):
        some = True
        asked, fresh = [], []
        for statement in batch:
            try:
                result = spark.sql(statement.rstrip().rstrip(";"))
                alike = plans.setdefault((result.semanticHash(), result.schema.json()), [])
                number = next((n for n, other in alike if other.sameSemantics(result)), None)
            except Exception as exc:
                asked.append((statement, None, _message(exc)))
                continue
            if number is None:
                number, count = count, count + 1
                alike.append((number, result))
                fresh.append((number, result))
            asked.append((statement, number, None))
        run_concurrently([lambda n=n, r=r: run_one(n, r) for n, r in fresh])
        spark.createDataFrame(asked, ASKED_SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{out_dir}/asked/batch={batch_number}")
    if not some:
        return spark.createDataFrame([], ANSWER_SCHEMA)
    asked = spark.read.schema(ASKED_SCHEMA).parquet(f"{out_dir}/asked")
    failed = asked.where("result is null").select(
        "statement", F.lit(None).cast("bigint").alias("row_number"), F.lit(None).cast("string").alias("record"), F.col("failure").alias("error"))
    if not count:
        return failed
    results = spark.read.schema("row_number bigint, record string, error string, result bigint").parquet(f"{out_dir}/results")
    return asked.join(results, "result").select(*ANSWER_SCHEMA.fieldNames()).unionByName(failed)


def _message(error: Exception) -> str:
    return str(error) or type(error).__name__


def answer(spark: SparkSession, ask_log: DataFrame, out_dir: str) -> DataFrame:
    """One row per answer record of each accepted request: request_id,
    question, statement, record (JSON), error and row_number, which rises in the
    order of the statement's rows. Requests whose statement
    returns no rows keep one row with a null record."""
    screened = screen(ask_log).join(ask_log.select("request_id", "question"), "request_id")
    accepted = screened.filter("accepted")
    # The driver holds one file part of the distinct statements at a time.
    statements = written(accepted.select("statement").distinct(), "statements")
    answers = run_statements(spark, (r["statement"] for r in statements.toLocalIterator()), out_dir)
    return accepted.join(answers, "statement", "left").select(
        "request_id", "question", "statement", "record", "error", "row_number")
