"""From raw documents to a tokenized training mix.

Each stage takes (spark, documents, data folder) and returns the documents it keeps, the
last one their token ids. :func:`run` writes every stage's result below the shared
checkpoint folder and hands it to the next.
"""

from __future__ import annotations

import re
from itertools import count

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm import tokenizer
from starloom.llm.credentials import find_secrets, redact
from starloom.llm.mixing import WORD, mix, place_in_queue, source_cuts
from starloom.llm.near_duplicates import near_duplicates
from starloom.llm.quality import fit_quality, score_quality
from starloom.llm.storage import saved, without


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = fit_quality(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return score_quality(docs, model).where("keep").select("row.*")


def numbered(docs: DataFrame) -> DataFrame:
    """Each document as ``row``, with a ``key`` of its own: ids may be null or shared by
    different documents. The key is the row's place in the files it is read from, so it stays
    the same however often they are read. Other rows are written first."""
    parts = [re.match(r"part-(\d+)", name.rsplit("/", 1)[-1]) for name in docs.inputFiles()]
    if not parts or not all(parts) or len({p[1] for p in parts}) < len(parts) or _places(docs) is None:
        docs = saved(docs, "numbered")
    return _places(docs)


def _places(docs: DataFrame) -> DataFrame | None:
    file = F.regexp_extract("_metadata.file_name", r"^part-(\d+)", 1).cast("long")
    try:
        return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                           (F.shiftleft(file, 40) + F.col("_metadata.row_index")).alias("key"))
    except AnalysisException:  # the rows no longer know their files
        return None


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies (shingles of five words, similarity 0.8 or
    more): the one of smallest id, null last. Documents without words are no copies of each
    other."""
    rows = numbered(docs)
    found = saved(near_duplicates(rows.select("key", "row.text"), id="key").select("key", "component_id"), "groups")
    # Joined by key alone: a group can be so large that no task should have to hold it.
    members = found.join(rows.select("key", "row.doc_id"), "key")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "key")
    members = saved(members.select("component_id", order.alias("place")), "members")
    first = members.groupBy("component_id").agg(F.min("place")["key"].alias("key"))
    gone = members.select(F.col("place")["key"].alias("key")).join(first, "key", "left_anti")
    return without(rows, gone).select("row.*")


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with each secret in their texts replaced by a mark."""
    mark = next(name for n in count() if (name := f"secrets_{n}") not in docs.columns)
    found = find_secrets(docs, into=mark)
    return found.withColumn("text", redact(F.col("text"), F.col(mark))).select(*[F.col(f"`{c}`") for c in docs.columns])


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents of a weighted mix, each as often as the mix takes it. A document cut by
    the end of the mix stays whole if at least half of it is taken. Documents without words
    give nothing to train on."""
    rows = numbered(docs)
    cuts = saved(source_cuts(mix(rows.select("key", "row.doc_id", "row.source", "row.text"), row="key"), "source", "key"), "cuts")
    # A source's queue is cut at one place, so each document is decided on where it lies.
    ends = cuts.select(F.col("source").alias("of"), "passes", "last")
    more = F.coalesce(place_in_queue(F.col("key")) <= F.col("last"), F.lit(False)).cast("int")
    taken = rows.where(F.col("row.text").rlike(WORD)).join(ends, F.col("row.source").eqNullSafe(F.col("of")))
    return taken.select("row", F.explode(F.array_repeat(F.lit(0), F.col("passes") + more))).select("row.*")


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Each document's id, source and SentencePiece ids."""
    return tokenizer.encode(docs.select("doc_id", "source", "text")).select("doc_id", "source", "pieces")


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("mixing", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), name)
    return docs
