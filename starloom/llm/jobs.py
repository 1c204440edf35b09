"""Ready-made jobs over a folder of tables. Each takes a session and the folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm import tokenizer
from starloom.llm.alignment import align
from starloom.llm.credentials import secret_report
from starloom.llm.language import fit_languages, language
from starloom.llm.mixing import mix
from starloom.llm.near_duplicates import near_duplicates
from starloom.llm.neighbours import approximate_top_k, exact_top_k, usable
from starloom.llm.quality import fit_quality, score_quality
from starloom.llm.repeated_passages import remove_repeated
from starloom.llm.warc import archive_pages

QUERY_STEP = 20


def _read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SentencePiece ids, and the text decoded from them."""
    found = tokenizer.encode(_read(spark, data_dir, "documents").select("doc_id", "text"), decoded="decoded")
    return found.select("doc_id", "pieces", F.size("pieces").alias("n_pieces"), "decoded")


def exact_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 highest integer inner products of every twentieth vector with all others,
    components scaled to 64ths and rounded down. Vectors with a non-finite component take
    no part; they are dropped first, since rounding would turn them into whole numbers."""
    rows = _read(spark, data_dir, "embeddings").where(usable(F.col("embedding"))).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(64 * x.cast("double")).cast("double")).alias("embedding"))
    found = exact_top_k(rows, rows.where(F.col("vec_id") % QUERY_STEP == 0))
    return found.withColumn("score", F.col("score").cast("long"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality from its own text and from its source and language."""
    docs = _read(spark, data_dir, "documents")
    scored = score_quality(docs.select("doc_id", "text", "source", "lang"), fit_quality(docs, _read(spark, data_dir, "labels")))
    return scored.select("row.doc_id", "own_quality", "host_quality", "path_quality", "quality", "keep")


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's WARC record, as read back from the archives written."""
    return archive_pages(_read(spark, data_dir, "pages"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's group of near copies, by shingles of two words."""
    return near_duplicates(_read(spark, data_dir, "documents"), width=2)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document a weighted mix of the sources takes."""
    return mix(_read(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "finish_time")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's words, how many of them repeat an earlier passage, and a digest of
    the others."""
    left = remove_repeated(_read(spark, data_dir, "documents"), digest=True)
    return left.select("doc_id", "n_words", "n_removed", F.lower(F.hex("kept")).alias("kept_sha256"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's credentials, by kind and place."""
    return secret_report(_read(spark, data_dir, "documents"))


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest of all vectors to every twentieth, by one-bit codes and reranking."""
    rows = _read(spark, data_dir, "embeddings")
    return approximate_top_k(rows, rows.where(F.col("vec_id") % QUERY_STEP == 0))


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's groups of tokens that two tokenizers end alike, and how common the
    id pairs are that overlap in it."""
    found = align(_read(spark, data_dir, "documents"), digest=True)
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum",
                        F.lower(F.hex("groups")).alias("groups_sha256"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's language, learned from three quarters of the labelled ones; the
    others are marked as held out."""
    docs = _read(spark, data_dir, "documents").select("doc_id", "text", "lang").withColumn(
        "held_out", F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2)
    model = fit_languages(docs.where("not held_out"))
    found = docs.select("doc_id", "held_out", language(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")
