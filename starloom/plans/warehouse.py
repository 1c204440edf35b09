"""Versioned table layers with all-or-nothing publication.

Parquet has no multi-table transaction, so a layer (``staging`` or
``analytics``) is a folder of tables, each partitioned by ``batch``, plus a
folder of commit records. A writer:

1. takes a new batch number, which no other attempt ever has,
2. writes every table's rows for that batch,
3. then writes one commit record with the batch, its base and its tables.

Readers take, for each table, the committed batches since the newest base that
wrote it: a full reload starts a new base, an append keeps the old one. Rows of a
batch without a commit record (a refused or stopped run) are never visible, now or
after later commits.
Partition pruning turns the batch filter into a folder listing, so readers do
not scan old batches. One writer per layer at a time is assumed.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass, field, replace

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.session import run_concurrently

_COMMIT_SCHEMA = T.StructType(
    [T.StructField("batch", T.LongType()), T.StructField("base", T.LongType()),
     T.StructField("tables", T.ArrayType(T.StringType())),
     T.StructField("largest", T.MapType(T.StringType(), T.LongType()))]
)
_BATCH = T.StructField("batch", T.LongType())


@dataclass(frozen=True)
class Commit:
    batch: int
    base: int
    # The visible batches of each table.
    parts: dict[str, tuple[int, ...]] = field(default_factory=dict)
    # The largest id of each numbered table.
    largest: dict[str, int] = field(default_factory=dict)

    def increment_of(self, table: str) -> Commit:
        """This commit with only the newest batch of ``table`` visible."""
        return replace(self, parts=self.parts | {table: (self.batch,)})


class Layer:
    """A named set of tables under ``root/name`` with batch commits.

    ``ids`` names the id column of tables whose appended rows continue the
    numbering; commits record their largest id, so an append reads no old rows.
    ``details`` names columns stored with a table that only :meth:`read_detailed` returns.
    """

    def __init__(self, spark: SparkSession, root: str, name: str, schemas: dict[str, T.StructType],
                 ids: dict[str, str] | None = None, details: dict[str, T.StructType] | None = None):
        self.spark = spark
        self.path = f"{root.rstrip('/')}/{name}"
        self.schemas = schemas
        self.ids = ids or {}
        self.details = details or {}
        self._head: Commit | None = None
        # Called after each commit, for example to renew views.
        self.after_commit: Callable[[], None] | None = None

    # Commits -------------------------------------------------------------

    def _commits_path(self) -> str:
        return f"{self.path}/_commits"

    def head(self, refresh: bool = False) -> Commit | None:
        """The newest committed batch, or None for an empty layer.

        The answer is remembered until this layer publishes again or
        ``refresh`` is set (to see batches committed by another writer).
        """
        if self._head is not None and not refresh:
            return self._head
        try:
            commits = (self.spark.read.schema(_COMMIT_SCHEMA).option("recursiveFileLookup", True)
                       .json(self._commits_path()))
            newest = commits.agg(F.max_by(F.struct("batch", "base"), "batch").alias("c")).first()["c"]
            if newest is None:
                return None
            # One small record per batch since the last full load.
            records = commits.where(F.col("batch") >= newest["base"]).collect()
        except AnalysisException as error:
            if not is_missing(error):
                raise
            return None
        parts = {name: tuple(sorted(r["batch"] for r in records if name in r["tables"])) for name in self.schemas}
        largest = next(r["largest"] for r in records if r["batch"] == newest["batch"])
        self._head = Commit(newest["batch"], newest["base"], parts, largest or {})
        return self._head

    def largest_id(self, table: str) -> int:
        """The largest published id of a numbered table, 0 when it is empty."""
        head = self.head()
        if head is not None and table in head.largest:
            return head.largest[table]
        return self._scan_largest(table, head)

    def _scan_largest(self, table: str, commit: Commit | None) -> int:
        return self.read(table, commit).agg(F.max(self.ids[table])).first()[0] or 0

    # Reading ---------------------------------------------------------------

    def table_path(self, table: str) -> str:
        return f"{self.path}/{table}"

    def _stored(self, table: str) -> list[T.StructField]:
        return self.schemas[table].fields + self.details.get(table, T.StructType()).fields

    def read(self, table: str, commit: Commit | None = None) -> DataFrame:
        """The published rows of ``table`` (empty when nothing is published)."""
        return self.read_detailed(table, commit).select(*self.schemas[table].fieldNames())

    def read_detailed(self, table: str, commit: Commit | None = None) -> DataFrame:
        """Like :meth:`read`, with the table's further stored columns."""
        fields = self._stored(table)
        commit = commit or self.head()
        batches = commit.parts.get(table, ()) if commit else ()
        if not batches:
            return self.spark.createDataFrame([], T.StructType(fields))
        # The declared schema saves a job that would read a file's footer.
        rows = self.spark.read.schema(T.StructType([*fields, _BATCH])).parquet(self.table_path(table))
        return rows.where(F.col("batch").isin(*batches)).drop("batch")

    def count(self, table: str) -> int:
        return self.read(table).count()

    # Writing ---------------------------------------------------------------

    def publish(self, tables: dict[str, DataFrame], full: bool,
                checks: list | None = None) -> Commit:
        """Write ``tables`` as the next batch and commit it (see :meth:`prepare`)."""
        return self.commit(self.prepare(tables, full, checks))

    def prepare(self, tables: dict[str, DataFrame], full: bool, checks: list | None = None) -> Commit:
        """Write and check ``tables`` as the next batch, which readers see only
        after :meth:`commit`.

        ``full`` starts a new base (the batch replaces all earlier rows);
        otherwise the batch is appended. ``checks`` are callables run after
        the rows are written and before the commit; each returns a list of
        problems, and any problem aborts the publication.
        """
        current = self.head(refresh=True)
        batch = max(time.time_ns() // 1000, current.batch + 1 if current else 1)
        base = batch if (full or current is None) else current.base
        before = {} if full or current is None else current.parts

        def write(name: str) -> None:
            conformed = tables[name].select([F.col(f.name).cast(f.dataType).alias(f.name) for f in self._stored(name)])
            (
                conformed.withColumn("batch", F.lit(batch).cast("bigint"))
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("batch")
                .parquet(self.table_path(name))
            )

        # The tables are independent jobs: submit them together so small
        # tables do not wait on each other.
        run_concurrently([lambda n=n: write(n) for n in tables])
        pending = Commit(batch, base, {n: before.get(n, ()) + ((batch,) if n in tables else ()) for n in self.schemas},
                         {} if full or current is None else dict(current.largest))

        def find_largest(name: str) -> list[str]:
            earlier = self.largest_id(name) if before else 0
            pending.largest[name] = max(earlier, self._scan_largest(name, pending.increment_of(name)))
            return []

        problems = [p for found in run_concurrently([
            *[lambda c=c: c(self, pending) for c in checks or []],
            *[lambda n=n: find_largest(n) for n in self.ids.keys() & tables.keys()]]) for p in found]
        if problems:
            raise PublishError(problems)
        return pending

    def commit(self, pending: Commit) -> Commit:
        """Make a prepared batch visible."""
        tables = sorted(name for name, batches in pending.parts.items() if pending.batch in batches)
        largest = [F.lit(x) for item in pending.largest.items() for x in item]
        record = self.spark.range(1, numPartitions=1).select(
            F.lit(pending.batch).alias("batch"), F.lit(pending.base).alias("base"),
            F.array(*map(F.lit, tables)).cast("array<string>").alias("tables"),
            F.create_map(*largest).cast("map<string, bigint>").alias("largest"))
        record.write.mode("overwrite").json(f"{self._commits_path()}/batch={pending.batch:012d}")
        self._head = pending
        if self.after_commit:
            self.after_commit()
        return pending


def is_missing(error: AnalysisException) -> bool:
    """Whether a folder is not there yet or holds no data files."""
    return error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


class PublishError(RuntimeError):
    """Raised when the checks of a batch fail; the batch stays unpublished."""

    def __init__(self, problems: list[str]):
        super().__init__("; ".join(problems))
        self.problems = problems
