"""Mix sources to target weights by weighted fair queueing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.storage import saved

# A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
ROWS_PER_SLICE = 2_000


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def numbered_sources(sizes: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Total size and weight of each source. ``weights`` repeat along the
    sources in code point order, null last."""
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    # A range sort gives every row its partition and its place there.
    placed = saved(totals.orderBy(F.col("source").asc_nulls_last())
                   .withColumn("place", F.monotonically_increasing_id()), "sources")
    part = F.shiftright("place", 33)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("n")).select(
        "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))  # a row for each partition
    number = F.col("start") + F.col("place").bitwiseAND(F.lit((1 << 33) - 1))
    repeated = F.array(*[F.lit(float(w)) for w in weights])
    return placed.withColumn("part", part).join(starts, "part").select(
        "source", "source_size", F.get(repeated, F.pmod(number, F.lit(len(weights))).cast("int")).alias("weight"))


def with_targets(sources: DataFrame, budget_share: float, max_repeats: float) -> DataFrame:
    """Add ``target``: the source's share by weight of ``budget_share`` times all
    sizes. A target stops at ``max_repeats`` times its source's size, and the
    excess is shared again by weight until no target is above."""
    size, weight, cap = F.col("source_size"), F.col("weight"), F.col("source_size") * max_repeats
    first = sources.agg(F.sum(size).alias("all"), F.sum(weight).alias("weights")).first()
    budget = (first["all"] or 0) * budget_share
    share = budget / first["weights"] if first["weights"] else 0.0
    while True:  # each pass stops at least one more source, or ends
        free = F.col("source_size") * max_repeats > weight * share
        now = sources.agg(F.sum(F.when(~free, cap)).alias("stopped"), F.sum(F.when(free, weight)).alias("weights")).first()
        if not now["weights"]:
            break
        more = (budget - (now["stopped"] or 0)) / now["weights"]
        if more <= share * (1 + 1e-12):
            break
        share = more
    return sources.withColumn("target", F.least(cap, weight * share).cast("double"))


def place_in_queue(row: Column, seed: int = 17) -> Column:
    """Where a row stands in its source's shuffled queue, to be compared with other rows."""
    return F.struct(F.xxhash64(F.lit(seed), row).alias("hash"), row.alias("row"))


def source_cuts(mixed: DataFrame, source: str, row: str) -> DataFrame:
    """Where the mix ends in each source's queue, from the result of :func:`mix`.

    A document is taken as a whole, at least half of it counting as all. Then every document
    of a source is taken ``passes`` times, and those up to ``last`` in the queue once more.
    """
    times = F.round(F.col("taken") / F.col("size")).cast("int")
    held = mixed.where("size > 0").select(source, times.alias("times"), place_in_queue(F.col(row)).alias("place"))
    most = held.groupBy(source, "times").agg(F.max("place").alias("last"))
    return most.groupBy(source).agg(F.min("times").alias("passes"), F.max(F.struct("times", "last")).alias("end")).select(
        source, "passes", F.when(F.col("end.times") > F.col("passes"), F.col("end.last")).alias("last"))


def mix(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), budget_share: float = 1.5, max_repeats: int = 2,
        seed: int = 17, id: str = "doc_id", source: str = "source", text: str = "text", row: str | None = None) -> DataFrame:
    """How many words of each document a mix of the sources takes.

    Documents queue within their source in an order shuffled by hash. A document's
    virtual finish time is the number of its source's words up to its end,
    divided by the source's target; a second pass over a source queues behind the
    first. All sources reach time 1 together, when the total budget is used up,
    so the mix is the queue in order of finish time, cut at time 1. The document
    that lies across the cut gives the words before it.

    Returns the id, source, ``size`` (words; a null text has none),
    ``source_size``, ``target``, ``taken`` (words, repeats counted) and
    ``finish_time``, range-sorted by it. Documents that give nothing come last
    with a null time. Repeated rows queue separately, a null source is a source
    of its own, an empty table gives an empty mix, and reruns agree.

    ``row`` names a column that tells rows apart. The queue then follows
    :func:`place_in_queue` of it, and it is returned as well.
    """
    own = [F.col(row).alias("row")] if row else []
    sizes = saved(docs.select(F.col(id).alias("id"), F.col(source).alias("source"), word_count(F.col(text)).alias("size"), *own),
                  "sizes")
    sources = saved(with_targets(numbered_sources(sizes, weights), budget_share, max_repeats), "targets")
    # The shuffled order is cut in slices, so that a large source is no single task.
    slices = max(1, -(-sizes.count() // ROWS_PER_SLICE))
    key = place_in_queue(F.col("row"), seed)["hash"] if row else F.xxhash64(F.lit(seed), "id", "size")
    queued = sizes.withColumn("key", key).withColumn("slice", F.floor((F.col("key").cast("double") / 2.0**64 + 0.5) * slices))
    before = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = queued.groupBy("source", "slice").agg(F.sum("size").alias("words")).select(
        F.col("source").alias("of"), F.col("slice").alias("at"),
        F.coalesce(F.sum("words").over(before), F.lit(0)).alias("start"))  # a row for each source and slice
    within = Window.partitionBy("source", "slice").orderBy("key", "row" if row else "id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = queued.withColumn("upto", F.sum("size").over(within))
    placed = local.join(saved(starts, "slices"), F.col("source").eqNullSafe(F.col("of")) & (F.col("slice") == F.col("at")))
    placed = placed.drop("of", "at").join(sources.select(F.col("source").alias("of"), "source_size", "target"),
                                          F.col("source").eqNullSafe(F.col("of")))
    begin, goal = F.col("start") + F.col("upto") - F.col("size"), F.round("target").cast("long")
    taken, finish = F.lit(0).cast("long"), F.lit(None).cast("double")
    for n in range(max_repeats):
        part = F.greatest(F.lit(0), F.least(F.col("size"), goal - F.col("source_size") * n - begin))
        end = (F.col("source_size") * n + begin + part) / F.nullif(F.col("target"), F.lit(0.0))
        taken, finish = taken + part, F.when(part > 0, end).otherwise(finish)
    return placed.select(F.col("id").alias(id), F.col("source").alias(source), "size", "source_size", "target",
                         taken.alias("taken"), finish.alias("finish_time"), *[F.col("row").alias(row) for _ in own]).orderBy(F.asc_nulls_last("finish_time"), id)
