"""Near-duplicate documents by b-bit MinHash.

1. Equal shingle sets become one node. Every node gets 112 minima: bands of four
   choose its buckets, and the two low bits of each are packed as its signature.
2. Within a bucket, equal bits of two signatures, corrected for chance, estimate
   the similarity. Pairs that may be similar enough join a candidate group.
3. Within a candidate group, full sets are compared, and confirmed links give the
   final groups.

No step lists all pairs of a bucket or group: it returns a tree of links for each
part that hangs together. Large buckets are cut in blocks that meet in pairs, large
groups in blocks whose best linked texts meet. At a similarity of 0.8, bands miss a link with a chance of 4 in 10 million, the estimate
with 3 in 10 million.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.storage import likely_among, saved, split_groups
from starloom.llm.words import fixed_binary, mix, slices, split_words, whole_groups, word_hashes
from starloom.operators.components import connected_components

BANDS, ROWS, BITS = 28, 4, 2
MINIMA = BANDS * ROWS
BUCKET_BLOCK, GROUP_BLOCK = 4096, 512
_LANES = -(-MINIMA * BITS // 64)
_PAIRS = np.uint64(0x5555555555555555)
_RANDOM = np.random.default_rng(5)
_FACTORS = _RANDOM.integers(1, 2**63, MINIMA, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_OFFSETS = _RANDOM.integers(0, 2**63, MINIMA, dtype=np.uint64)
_BLOCK = 2048


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text of a slice. A text of fewer
    than ``width`` words has its whole sequence as one shingle."""
    words = split_words(texts)
    hashes = word_hashes(words, lower=True)
    for a, b in zip(words.first[:-1], words.first[1:], strict=True):
        n = min(width, b - a)
        if not n:
            yield np.zeros(0, np.uint64)
            continue
        joined = np.full(b - a - n + 1, n, np.uint64)
        for j in range(n):
            joined = mix(joined + hashes[a + j:b - n + 1 + j])
        yield np.unique(joined)


def minima(shingles: np.ndarray) -> np.ndarray:
    least = np.full(MINIMA, 2**32 - 1, np.uint64)
    for at in range(0, len(shingles), _BLOCK):
        part = (shingles[at:at + _BLOCK] * _FACTORS[:, None] + _OFFSETS[:, None]) >> np.uint64(32)
        np.minimum(least, part.min(axis=1), out=least)
    return least


def packed(least: np.ndarray) -> np.ndarray:
    """The low bits of all minima in 64-bit lanes."""
    low = np.zeros(_LANES * 64 // BITS, np.uint64)
    low[:MINIMA] = least & np.uint64(2**BITS - 1)
    return np.bitwise_or.reduce(low.reshape(_LANES, -1) << np.arange(0, 64, BITS, dtype=np.uint64), axis=1)


def estimated_similarity(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Share of equal minima behind rows of packed signatures: the share of equal low
    bits, less what chance makes equal."""
    x = a ^ b
    differ = np.bitwise_count((x | (x >> np.uint64(1))) & _PAIRS).sum(axis=1, dtype=np.int64)
    chance = 2.0**-BITS
    return ((1 - differ / MINIMA) - chance) / (1 - chance)


def _least_estimate(similarity: float) -> float:
    """Five standard deviations below ``similarity``."""
    chance = 2.0**-BITS
    equal = similarity + (1 - similarity) * chance
    return similarity - 5 * (equal * (1 - equal) / MINIMA) ** 0.5 / (1 - chance)


def _node(shingles: np.ndarray) -> bytes:
    """The name of a shingle set."""
    return xxhash.xxh3_128_digest(shingles.tobytes())


def _describe(width: int):
    schema = pa.schema([("id", pa.int64()), ("n_shingles", pa.int64()), ("node", pa.binary()), ("signature", pa.binary()),
                        ("buckets", pa.list_(pa.int64()))])

    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in slices(batch.column("text")):
                size, node, signature, buckets = [], [], [], []
                for shingles in shingle_sets(texts, width):
                    least = minima(shingles)
                    band = np.arange(BANDS, dtype=np.uint64)
                    for row in least.reshape(BANDS, ROWS).T:
                        band = mix(band + row)
                    size.append(len(shingles))
                    node.append(_node(shingles))
                    signature.append(packed(least).tobytes())
                    buckets.append(band.view(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(at, len(texts)), pa.array(size, pa.int64()), pa.array(node, pa.binary()),
                     pa.array(signature, pa.binary()), pa.array(buckets, pa.list_(pa.int64()))], schema=schema)
    return describe


def _tree(cells: np.ndarray, signatures: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Links between rows of equal cell (sorted) whose estimate is ``least`` or more,
    without those inside parts that already hang together."""
    ends = np.searchsorted(cells, cells, "right")
    part = np.arange(len(cells))
    left, right, near, step = [], [], part, 0
    while len(near):
        step += 1
        near = near[near + step < ends[near]]
        i = near[part[near] != part[near + step]]
        i = i[estimated_similarity(signatures[i], signatures[i + step]) >= least]
        if len(i):
            left.append(i)
            right.append(i + step)
            a, b = part[i], part[i + step]
            np.minimum.at(part, np.maximum(a, b), np.minimum(a, b))
            while (part[part] != part).any():
                part = part[part]
    none = np.zeros(0, np.int64)
    return np.concatenate([none, *left]), np.concatenate([none, *right])


_EDGES = pa.schema([("u", pa.binary()), ("v", pa.binary())])


def _candidates(least: float):
    def candidates(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "cell"):
            signatures = fixed_binary(table["signature"], _LANES * 8).view(np.uint64)
            i, j = _tree(table["cell"].to_numpy(), signatures, least)
            nodes = table["node"].combine_chunks()
            yield pa.RecordBatch.from_arrays([nodes.take(pa.array(i)), nodes.take(pa.array(j))], schema=_EDGES)
    return candidates


def _shared(sets: list[np.ndarray]) -> np.ndarray:
    """Size of the intersection of each two sets."""
    member = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    values, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    renumbered = np.cumsum(count > 1) - 1  # a shingle of one set is in no intersection
    some = count[column] > 1
    member, column = member[some], renumbered[column[some]]
    order = np.argsort(column, kind="stable")
    member, column = member[order], column[order]
    total = np.zeros((len(sets), len(sets)), np.float32)
    for at in range(0, int(column[-1]) + 1 if len(column) else 0, _BLOCK):
        a, b = np.searchsorted(column, [at, at + _BLOCK])
        table = np.zeros((len(sets), _BLOCK), np.float32)
        table[member[a:b], column[a:b] - at] = 1
        total += table @ table.T
    return total


def _confirmed(width: int, percent: int):
    def confirm(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "cell"):
            sets = [s for _, part in slices(table["text"].combine_chunks()) for s in shingle_sets(part, width)]
            # An id that several texts share has brought all of them.
            own = [i for i, node in enumerate(table["node"].to_pylist()) if _node(sets[i]) == node]
            if not own:
                continue
            cells, nodes, sets = table["cell"].to_numpy()[own], table["node"].take(own).to_pylist(), [sets[i] for i in own]
            left, right = [], []
            starts = np.flatnonzero(np.r_[True, cells[1:] != cells[:-1]])
            for a, b in zip(starts, [*starts[1:], len(cells)], strict=True):
                size = np.array([len(s) for s in sets[a:b]])
                shared = _shared(sets[a:b])
                linked = 100 * shared >= percent * (size[:, None] + size - shared)
                np.fill_diagonal(linked, True)
                part, before = np.arange(b - a), None
                while before is None or (part != before).any():
                    before, part = part, np.where(linked, part, b - a).min(axis=1)
                # All of a part hang on its best linked set, which most likely meets other blocks' sets too.
                order = np.lexsort((-linked.sum(axis=1), part))
                head = order[np.searchsorted(part[order], part)]
                others = np.flatnonzero(head != np.arange(b - a))
                left += [nodes[a + i] for i in others]
                right += [nodes[a + i] for i in head[others]]
            yield pa.RecordBatch.from_arrays([pa.array(left, pa.binary()), pa.array(right, pa.binary())], schema=_EDGES)
    return confirm


def _sizes(members: DataFrame) -> DataFrame:
    return members.groupBy("component").agg(F.count(F.lit(1)).alias("n"))


def _in_blocks(texts: DataFrame, sizes: DataFrame) -> DataFrame:
    """Each text in one ``cell``: its group, or a block of it if ``sizes`` has the group."""
    block = F.pmod(F.xxhash64("node"), F.ceil(F.col("n") / GROUP_BLOCK))
    return texts.join(sizes, "component", "left").select(
        F.xxhash64("component", F.coalesce(block, F.lit(0))).alias("cell"), "node", "text")


def _parts_meet(members: DataFrame, passes: list[DataFrame]) -> DataFrame:
    """Cells (``node``, ``cell``) in which any two nodes of a group meet that ``passes`` leave
    apart. Nodes of a group's largest part meet only those outside it."""
    placed = members.select("component", "node", F.col("node").alias("part"))
    for links in passes:  # each hangs a node on one other, which the next may hang on a third
        heads = links.dropDuplicates(["u"]).select(F.col("u").alias("part"), F.col("v").alias("head"))
        placed = placed.join(heads, "part", "left").select("component", "node", F.coalesce("head", "part").alias("part"))
    placed = saved(placed, "parts")
    parts = placed.groupBy("component", "part").agg(F.count(F.lit(1)).alias("n"))
    most = parts.groupBy("component").agg(F.max(F.struct("n", "part")).alias("most"), F.sum("n").alias("n"))
    inside = F.ceil(F.col("most.n") / GROUP_BLOCK)
    outside = F.ceil((F.col("n") - F.col("most.n")) / GROUP_BLOCK)
    blocks = saved(most.where(F.col("n") > F.col("most.n")).select(
        "component", F.col("most.part").alias("largest"), inside.alias("inside"), outside.alias("outside")), "blocks")
    # The blocks outside the largest part are numbered first.
    largest, hashed = F.col("part") == F.col("largest"), F.xxhash64("node")
    own = F.when(largest, F.col("outside") + F.pmod(hashed, "inside")).otherwise(F.pmod(hashed, "outside"))
    last = F.when(largest, F.col("outside")).otherwise(F.col("outside") + F.col("inside")) - 1
    other = F.explode(F.sequence(F.lit(0).cast("long"), last))
    return placed.join(blocks, "component").select("component", "node", own.alias("own"), other.alias("other")).select(
        "node", F.xxhash64("component", F.least("own", "other"), F.greatest("own", "other")).alias("cell"))


def _confirmed_links(members: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Links that connect whatever is similar enough within the candidate groups.

    A group of at most GROUP_BLOCK texts is compared at once. The blocks of a larger one are
    compared each by itself, then the best linked text of every part found, until one part is
    left or parts no longer join. Only groups still in parts then have those compared in full.
    So a large group of near copies sends each text about once, not once for each block.
    """
    def compared(cells: DataFrame) -> DataFrame:
        links = cells.repartition("cell").sortWithinPartitions("cell").mapInArrow(_confirmed(width, percent), "u binary, v binary")
        return saved(links.where("u != v"), "links")

    sizes = saved(_sizes(members).where(F.col("n") > GROUP_BLOCK), "large-groups")
    found = compared(_in_blocks(texts, sizes))
    if sizes.isEmpty():
        return found
    passes = [found]
    members = saved(members.join(sizes, "component", "left_semi"), "large-group-members")
    texts = saved(texts.join(sizes, "component", "left_semi"), "large-group-texts")
    heads, before, all_met = members, members.count(), False
    while True:
        heads = saved(heads.join(found.select(F.col("u").alias("node")), "node", "left_anti"), "heads")
        sizes = saved(_sizes(heads).where("n > 1"), "groups-in-parts")
        now = sizes.agg(F.sum("n").alias("heads"), F.max("n").alias("most")).first()
        if not now["heads"]:
            return reduce(DataFrame.unionByName, passes)
        if all_met or 2 * now["heads"] > before:
            break
        before, all_met = now["heads"], now["most"] <= GROUP_BLOCK
        heads = heads.join(sizes, "component", "left_semi")
        found = compared(_in_blocks(texts.join(heads, "node", "left_semi"), sizes))
        passes.append(found)
    cells = _parts_meet(members.join(sizes, "component", "left_semi"), passes)
    passes.append(compared(texts.join(cells, "node").select("cell", "node", "text")))
    return reduce(DataFrame.unionByName, passes)


def near_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text", width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents that share ``percent`` of their shingles of ``width`` words.

    Words are runs of anything but ASCII white space, with A-Z as a-z. Two documents
    are linked if their sets' intersection is at least ``percent`` hundredths of their
    union (80 or more); a group is what links connect. Returns for every row its id,
    ``n_shingles``, ``component_id`` (the group's smallest id) and ``kept``, true where
    the id is that smallest one. A null or blank text has no shingles and is a group
    of its own. Rows with a null id are grouped, but name a group only if all of it is
    null. Repeated rows are equal texts like any other.
    """
    source = docs.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text"))
    marked = saved(source.mapInArrow(
        _describe(width), "id long, n_shingles long, node binary, signature binary, buckets array<long>"), "signatures")
    filled = marked.where("n_shingles > 0")

    spread = filled.dropDuplicates(["node"]).select("node", "signature", F.explode("buckets").alias("bucket"))
    cells = split_groups(spread, "bucket", F.col("node"), BUCKET_BLOCK).select("cell", "node", "signature")
    maybe = cells.repartition("cell").sortWithinPartitions("cell").mapInArrow(
        _candidates(_least_estimate(percent / 100)), "u binary, v binary")
    groups = saved(connected_components(maybe), "candidates")

    ids = saved(filled.groupBy("node").agg(F.min("id").alias("id")), "nodes")
    members = saved(groups.join(ids, "node"), "members")
    near = likely_among(F.col("id"), source, members.select("id")).where("likely")
    texts = near.join(members.withColumnRenamed("id", "of"), F.col("id").eqNullSafe(F.col("of"))).select("node", "component", "text")
    found = connected_components(_confirmed_links(members.select("node", "component"), texts, width, percent))

    named = ids.join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = saved(named.groupBy("component").agg(F.min("id").alias("component_id")), "components")
    named = saved(named.join(least, "component").select("node", "component_id"), "named")
    grouped = filled.join(named, "node").select("id", "n_shingles", "component_id")
    alone = marked.where("n_shingles = 0").select("id", "n_shingles", F.col("id").alias("component_id"))
    return grouped.unionByName(alone).select(
        F.col("id").alias(id), "n_shingles", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))
