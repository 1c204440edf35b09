"""Session settings and the shared work folder.

Jobs that cut lineage or publish tables write below the folder the cluster
names in ``spark.checkpoint.dir``. The library reads that setting from the
session. Only a local-mode session that names none gets a fresh folder of its
own (see :func:`ensure_checkpoint_dir`); a cluster session must name one.
"""

from __future__ import annotations

import tempfile
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

# Settings the plans rely on: adaptive execution re-plans joins from measured
# sizes (runtime broadcast of small sides, skew-join splitting of hot keys) and
# coalesces small shuffle partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "starloom",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the plans assume."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named in ``spark.checkpoint.dir``.

    Raises when the session names none: a job that must survive executor loss
    cannot fall back to a folder only one machine sees.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder all executors share "
            "(for local runs, call starloom.session.use_checkpoint_dir)"
        )
    return configured.rstrip("/")


def use_checkpoint_dir(spark: SparkSession, path: str) -> str:
    """Name ``path`` as the checkpoint folder when the session names none.

    An existing setting always wins. Returns the folder in use.
    """
    current = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if current:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(current)
        return current.rstrip("/")
    spark.conf.set("spark.checkpoint.dir", path)
    spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The checkpoint folder of the session.

    When the session names none and runs in local mode, a new folder under
    the system temp directory is named first (a single machine shares it with
    itself); on a cluster the setting must come from the cluster.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not configured:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder all executors share")
        configured = tempfile.mkdtemp(prefix="run-")
    return use_checkpoint_dir(spark, configured)


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder below the checkpoint folder for one run."""
    root = ensure_checkpoint_dir(spark)
    return f"{root}/starloom/{purpose}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint: materialises ``df`` in the shared checkpoint folder
    so later stages and retried tasks read it back instead of recomputing."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def written(df: DataFrame, purpose: str = "rows", apart: str | None = None) -> DataFrame:
    """``df`` written below the checkpoint folder and read back, so that it runs once
    and later plans know its size. With ``apart``, its last column, each value's rows lie in
    files of their own: a filter on it reads no others."""
    path = new_work_dir(df.sparkSession, purpose)
    writer = df.write.partitionBy(apart) if apart else df.write
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` dealt by ``keys`` over all shuffle partitions of the session. Adaptive execution
    joins partitions by their bytes, and narrow rows compress so well that one task then sorts
    or groups millions of them; here each task keeps an even share."""
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def run_concurrently(tasks: list, max_workers: int = 4) -> list:
    """Run independent Spark actions from a few driver threads (Spark runs
    jobs from different threads side by side); returns their results in order
    and re-raises the first failure."""
    if len(tasks) <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=min(max_workers, len(tasks))) as pool:
        futures = [pool.submit(t) for t in tasks]
        return [f.result() for f in futures]
