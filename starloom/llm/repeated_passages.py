"""Remove passages that an earlier document, or an earlier place, already has.

A suffix automaton of the whole corpus fits no machine and bounds no broadcast, so the
reference is split into shards that hold all a window can match:

1. The smallest hash among a window's eight-word runs is its *anchor*. Equal windows have
   equal anchors, and neighbouring windows mostly share one: a *stretch* of the text.
2. Stretches whose anchor occurs once are unique. The others are cut out of their texts
   and meet at their anchor, equal ones as one.
3. There, in order of place, each stretch is streamed through a suffix automaton of those
   before it. Matching statistics of a window's length or more mark repeated words.

Stretches of one anchor that are too many for a task are cut in blocks that meet in pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.storage import likely_among, saved, split_groups
from starloom.llm.words import Words, mix, slices, split_words, whole_groups, word_hashes

RUN = 8
SHARD = 4096
_NO_ID = -(2**63)


class SuffixAutomaton:
    """All runs of words of the passages added so far."""

    def __init__(self) -> None:
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]

    def _state(self, length: int, link: int, following: dict[bytes, int]) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        return len(self.next) - 1

    def _split(self, state: int, word: bytes) -> int:
        """The state that ``word`` leads to from ``state``, holding only what ends there."""
        old = self.next[state][word]
        if self.length[old] == self.length[state] + 1:
            return old
        new = self._state(self.length[state] + 1, self.link[old], dict(self.next[old]))
        self.link[old] = new
        while state >= 0 and self.next[state].get(word) == old:
            self.next[state][word] = new
            state = self.link[state]
        return new

    def add(self, words: Sequence[bytes]) -> None:
        last = 0
        for word in words:
            if word in self.next[last]:
                last = self._split(last, word)
                continue
            new, state = self._state(self.length[last] + 1, 0, {}), last
            while state >= 0 and word not in self.next[state]:
                self.next[state][word] = new
                state = self.link[state]
            if state >= 0:
                self.link[new] = self._split(state, word)
            last = new

    def matching(self, words: Sequence[bytes]) -> Iterator[int]:
        """For each word, how many words up to it occur together in the passages."""
        state = length = 0
        for word in words:
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state = self.next[state][word]
                length += 1
            yield length


def stretches(words: Words, window: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each text of a slice: the anchor, the first window and the number of windows
    of its stretches."""
    hashes = word_hashes(words)
    run = min(RUN, window)
    runs = np.zeros(max(0, len(hashes) - run + 1), np.uint64)
    for j in range(run):
        runs = mix(runs + hashes[j:j + len(runs)])
    choices = window - run + 1
    best = runs[choices - 1:].copy()
    place = np.arange(len(best)) + choices - 1
    for j in range(choices - 2, -1, -1):  # of equal hashes the first counts
        lower = runs[j:j + len(best)] <= best
        best = np.where(lower, runs[j:j + len(best)], best)
        place = np.where(lower, np.arange(j, j + len(best)), place)
    for a, b in zip(words.first[:-1], words.first[1:], strict=True):
        count = max(0, b - a - window + 1)
        own = place[a:a + count]
        starts = np.flatnonzero(np.r_[np.ones(min(1, count), bool), own[1:] != own[:-1]])
        yield best[a:a + count][starts].view(np.int64), starts, np.diff(np.r_[starts, count])


_STRETCH = pa.schema([("anchor", pa.int64()), ("id", pa.int64()), ("copy", pa.int64()), ("start", pa.int32()), ("n", pa.int32())])


def _find(window: int):
    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, copies = batch.column("id").to_numpy(), batch.column("copy").to_numpy()
            for at, texts in slices(batch.column("text")):
                found = list(stretches(split_words(texts), window))
                size = [len(x[0]) for x in found]
                anchor, start, n = (np.concatenate(x) for x in zip(*found, strict=True))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor), pa.array(np.repeat(ids[at:at + len(texts)], size)), pa.array(np.repeat(copies[at:at + len(texts)], size)),
                     pa.array(start.astype(np.int32)), pa.array(n.astype(np.int32))], schema=_STRETCH)
    return find


def _cut(window: int):
    schema = pa.schema([*_STRETCH, ("passage", pa.binary())])

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in slices(batch.column("text")):
                rows = []
                for i, text in enumerate(texts.to_pylist()):
                    words = text.encode().split()
                    key = batch.column("id")[at + i].as_py(), batch.column("copy")[at + i].as_py()
                    for s in batch.column("found")[at + i].as_py():
                        rows.append((s["anchor"], *key, s["start"], s["n"], b" ".join(words[s["start"]:s["start"] + s["n"] + window - 1])))
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)
    return cut


def _match(window: int):
    schema = pa.schema(list(_STRETCH)[1:])

    def match(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "cell"):
            shard, known, repeated = None, SuffixAutomaton(), []
            for cell, id, copy, start, passage in zip(*(table[c].to_pylist() for c in ("cell", "id", "copy", "start", "passage")), strict=True):
                if cell != shard:
                    shard, known = cell, SuffixAutomaton()
                words = passage.split(b" ")
                ends = [i for i, length in enumerate(known.matching(words)) if length >= window]
                repeated += [(id, copy, start + i - window + 1, 1) for i in ends]
                if len(ends) < len(words) - window + 1:
                    known.add(words)
            columns = zip(*repeated, strict=True) if repeated else [()] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)
    return match


def _strip(window: int):
    schema = pa.schema([("id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept", pa.binary())])

    def strip(batches: Iterable[pa.RecordBatch], digest: bool) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in slices(batch.column("text")):
                words, rows = split_words(texts), []
                for i, (a, b) in enumerate(zip(words.first[:-1], words.first[1:], strict=True)):
                    cover = np.zeros(b - a + 1, np.int64)
                    for s in batch.column("removed")[at + i].as_py() or ():
                        cover[s["start"]] += 1
                        cover[s["start"] + s["n"] + window - 1] -= 1
                    kept = np.flatnonzero(np.cumsum(cover[:-1]) == 0)
                    text = _joined(words, kept + a, i)
                    rows.append((batch.column("id")[at + i].as_py(), b - a, b - a - len(kept), hashlib.sha256(text).digest() if digest else text))
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)
    return strip


def _joined(words: Words, kept: np.ndarray, text: int) -> bytes:
    """The ``kept`` words of one text, joined by single blanks."""
    if not len(kept):
        return b""
    first, last = words.bounds[text], words.bounds[text + 1]
    data = np.append(words.data[first:last], np.uint8(32))
    begin, end = words.begin[kept] - first, words.end[kept] - first
    edges = np.zeros(len(data) + 1, np.int8)
    edges[begin] = 1
    edges[end + 1] -= 1  # with the byte behind the word, which becomes the blank
    data[end] = 32
    return data[np.cumsum(edges[:-1], dtype=np.int8) > 0][:-1].tobytes()


def remove_repeated(docs: DataFrame, id: str = "doc_id", text: str = "text", window: int = 20, digest: bool = False) -> DataFrame:
    """Remove every word covered by ``window`` consecutive words that also start earlier:
    in a document of smaller id, or further up in the same one.

    Words are runs of anything but ASCII white space. Windows are judged on the texts as
    they come, not on what is left of them. Returns for every row its id, ``n_words``,
    ``n_removed`` and ``kept``: the words left, joined by single blanks, in UTF-8, or with
    ``digest`` their SHA-256. A null text has no words; a null id comes before all others;
    different texts of one id are ordered by hash, and equal ones count as one.
    """
    named = docs.select(F.coalesce(F.col(id).cast("long"), F.lit(_NO_ID)).alias("id"), F.col(text).alias("text"))
    twice = saved(named.groupBy(F.col("id").alias("of")).agg(F.count(F.lit(1)).alias("rows")).where("rows > 1"), "repeated-ids")
    source = named.join(twice, F.col("id") == F.col("of"), "left").select(
        "id", F.when(F.col("of").isNull(), F.lit(0)).otherwise(F.xxhash64("text")).cast("long").alias("copy"), "text")

    found = source.mapInArrow(_find(window), "anchor long, id long, copy long, start int, n int")
    often = saved(found.groupBy("anchor").agg(F.count(F.lit(1)).alias("rows")).where("rows > 1").select("anchor"), "anchors")
    known = likely_among(F.col("anchor"), found, often).where("likely").drop("likely")
    suspects = saved(known.join(often, "anchor").groupBy("id", "copy").agg(
        F.collect_set(F.struct("anchor", "start", "n")).alias("found")), "suspects")
    near = likely_among(F.col("id"), source, suspects.select("id")).where("likely").drop("likely")
    passages = saved(near.join(suspects, ["id", "copy"]).mapInArrow(
        _cut(window), "anchor long, id long, copy long, start int, n int, passage binary"), "passages")

    place = F.struct("id", "copy", "start")
    same = F.xxhash64("passage")
    firsts = saved(passages.groupBy("anchor", "passage").agg(F.min(place).alias("first")).select(
        "anchor", "passage", "first", same.alias("same")), "first-passages")
    later = passages.withColumn("same", same).join(firsts.select("anchor", "same", "first"), ["anchor", "same"]).where(
        place != F.col("first")).select("id", "copy", "start", "n")
    cells = split_groups(firsts, "anchor", F.col("passage"), SHARD).select("cell", "first.*", "passage")
    partly = cells.repartition("cell").sortWithinPartitions("cell", "id", "copy", "start").mapInArrow(
        _match(window), "id long, copy long, start int, n int")
    removed = saved(later.unionByName(partly).groupBy("id", "copy").agg(
        F.collect_set(F.struct("start", "n")).alias("removed")), "removed")

    # Only documents that lose words meet the list of them; the others stay where they are.
    strip = _strip(window)
    marked = likely_among(F.col("id"), source, removed.select("id"))
    touched = marked.where("likely").join(removed, ["id", "copy"], "left")
    whole = marked.where("not likely").withColumn("removed", F.lit(None).cast(removed.schema["removed"].dataType))
    left = touched.unionByName(whole).mapInArrow(
        lambda batches: strip(batches, digest), "id long, n_words long, n_removed long, kept binary")
    return left.select(F.nullif("id", F.lit(_NO_ID)).alias(id), "n_words", "n_removed", "kept")
