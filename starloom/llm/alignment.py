"""Which tokens of two tokenizers cover the same text.

Tokenizer A is a byte-level byte-pair model, B a SentencePiece model. Both encode a text
after one blank, so their tokens cover the same bytes. Places where a token of each ends
cut these into groups. They are found by divide and conquer: an interval looks for a
shared end near its middle, by bisection, and both sides are searched in turn; an
interval without one is a group.

Ids are linked where their tokens overlap. To compare each link with the whole corpus,
documents stay in slices of about a megabyte. Each slice asks once for every different id
pair it holds, so that pairs rather than links are shuffled.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from starloom.llm.storage import saved
from starloom.llm.tokenizer import model_bytes
from starloom.llm.words import slices

BYTE_LEVEL_FILE = "byte_bpe_50k.json"
SLICE = 1 << 20
PART = 100_000
_WALK = 8  # tokens an interval looks at on each side of its middle before it looks at all
# How byte-level models of this kind split a text before merging.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class Vocabularies(NamedTuple):
    a: tiktoken.Encoding
    b: SentencePieceProcessor
    file_a: str
    bytes_a: np.ndarray  # each id's bytes
    bytes_b: np.ndarray
    size_a: np.ndarray  # and their number
    size_b: np.ndarray
    shown: np.ndarray  # each id as text, followed by a comma, a bar or a semicolon


def _byte_alphabet() -> dict[str, int]:
    """The visible characters that stand for bytes in a byte-level vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def _piece_bytes(piece: str, single: bool) -> bytes:
    return bytes([int(piece[3:-1], 16)]) if single else piece.replace("▁", " ").encode()


@lru_cache(1)
def vocabularies(byte_level: bytes, pieces: bytes) -> Vocabularies:
    """Both tokenizers from the contents of their files."""
    alphabet = _byte_alphabet()
    listed = json.loads(byte_level)
    special = {token["content"] for token in listed["added_tokens"]}
    ranks = {bytes(alphabet[c] for c in token): i for token, i in listed["model"]["vocab"].items() if token not in special}
    b = SentencePieceProcessor(model_proto=pieces)
    bytes_a = np.full(max(ranks.values()) + 1, b"", object)
    bytes_a[list(ranks.values())] = list(ranks)
    bytes_b = np.array([_piece_bytes(b.id_to_piece(i), b.is_byte(i)) for i in range(b.get_piece_size())], object)
    shown = np.array([[f"{i}{mark}" for i in range(max(len(bytes_a), len(bytes_b)))] for mark in ",|;"], object)
    sizes = (np.array([len(token) for token in tokens]) for tokens in (bytes_a, bytes_b))
    return Vocabularies(tiktoken.Encoding("byte-level", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={}), b, byte_level.decode(),
                        bytes_a, bytes_b, *sizes, shown)


@lru_cache(1)
def unlimited(file: str) -> Tokenizer:
    """Tokenizer A from a slower library, which takes runs of letters of any length."""
    tokenizer = Tokenizer.from_str(file)
    tokenizer.encode_special_tokens = True
    return tokenizer


_EDGE = re.compile(r"(?s)(?<=\S) (?=.)")


def encode_both(whole: str, known: Vocabularies) -> tuple[np.ndarray, np.ndarray]:
    """Both tokenizers' ids of a text that starts with a blank. No token of either crosses
    from a word to the blank behind it, so a long text is encoded in parts."""
    a, b, at = [], [], 0
    while at < len(whole):
        edge = _EDGE.search(whole, at + PART)
        stop = edge.start() if edge else len(whole)
        part = whole[at:stop]
        # The faster library gives up on runs of about a million letters.
        ids = (known.a.encode_ordinary(part) if len(part) < 3 * PART
               else unlimited(known.file_a).encode(part, add_special_tokens=False).ids)
        a.append(np.array(ids, np.int64))
        b.append(np.array(known.b.encode(part[1:], num_threads=1), np.int64))
        at = stop
    return np.concatenate(a), np.concatenate(b)


def shared_ends(a: np.ndarray, b: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Which of the ascending ends ``a`` are also in ``b``. Those at ``last`` are known to
    be; between two of them lies one text."""
    shared = np.zeros(len(a), bool)
    shared[last] = True
    low, high = np.concatenate([[0], last + 1])[:len(last)], last
    while True:
        some = high > low
        low, high = low[some], high[some]
        if not len(low):
            return shared
        middle, found = (low + high) // 2, np.full(len(low), -1)
        waiting = np.arange(len(low))
        for step in range(_WALK):
            for at in (middle[waiting] + step, middle[waiting] - step - 1):
                inside = (at >= low[waiting]) & (at < high[waiting]) & (found[waiting] < 0)
                place, asked = at[inside], waiting[inside]
                equal = b[np.searchsorted(b, a[place])] == a[place]
                found[asked[equal]] = place[equal]
            waiting = waiting[(found[waiting] < 0) & (high[waiting] - low[waiting] > 2 * step + 1)]
            if not len(waiting):
                break
        for k in waiting:
            own = a[low[k]:high[k]]
            equal = np.flatnonzero(b[np.searchsorted(b, own)] == own)
            if len(equal):
                found[k] = low[k] + equal[np.argmin(np.abs(equal + low[k] - middle[k]))]
        hit = found >= 0
        shared[found[hit]] = True
        low, high = np.stack([low[hit], found[hit] + 1], 1).ravel(), np.stack([found[hit], high[hit]], 1).ravel()


class Aligned(NamedTuple):
    """Texts one after the other. Bounds have an entry for each text, and the end."""

    bounds_a: np.ndarray
    bounds_b: np.ndarray
    groups: np.ndarray  # of each text
    listed: list[str]  # the groups of each text, as ``a1,a2|b1;a3|b2,b3``
    links: np.ndarray  # id pairs of overlapping tokens: A's id times 2^32, plus B's
    bounds: np.ndarray  # of each text's links


def align_texts(texts: Iterable[str], known: Vocabularies) -> Aligned:
    """Align each text. An empty one, and one that either tokenizer changes, has no tokens."""
    found_a, found_b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    sizes = []
    for text in texts:
        a = b = np.zeros(0, np.int64)
        if text:
            whole = " " + text
            a, b = encode_both(whole, known)
            if not b"".join(known.bytes_a[a]) == b"".join(known.bytes_b[b]) == whole.encode():
                a = b = np.zeros(0, np.int64)
        found_a.append(a)
        found_b.append(b)
        sizes.append((len(a), len(b)))
    a, b = np.concatenate(found_a), np.concatenate(found_b)
    del found_a, found_b
    bounds_a, bounds_b = (np.concatenate([[0], np.cumsum(n)]).astype(np.int64) for n in np.array(sizes).reshape(-1, 2).T)
    ends_a = np.cumsum(known.size_a[a])
    ends_b = np.cumsum(known.size_b[b])
    cut_a = shared_ends(ends_a, ends_b, np.unique(bounds_a[1:][np.diff(bounds_a) > 0]) - 1)
    last_b = np.searchsorted(ends_b, ends_a)  # the B token in which each A token ends
    cut_b = np.zeros(len(b), bool)
    cut_b[last_b[cut_a]] = True

    # Each group lists its A ids, then its B ids.
    before_a, before_b = np.concatenate([[0], np.cumsum(cut_a)]), np.concatenate([[0], np.cumsum(cut_b)])
    through_a, through_b = np.flatnonzero(cut_a) + 1, np.concatenate([[0], np.flatnonzero(cut_b) + 1])
    ordered = np.empty(len(a) + len(b), object)
    ordered[np.arange(len(a)) + through_b[before_a[:-1]]] = known.shown[cut_a.astype(int), a]
    ordered[np.arange(len(b)) + through_a[before_b[:-1]]] = known.shown[2 * cut_b, b]
    parts = bounds_a + bounds_b
    listed = ["".join(ordered[i:j])[:-1] for i, j in zip(parts[:-1], parts[1:], strict=True)]

    first_b = np.concatenate([[0], last_b + cut_a])[:len(a)]
    times = last_b - first_b + 1
    upto = np.concatenate([[0], np.cumsum(times)])
    partner = np.arange(upto[-1]) - np.repeat(upto[:-1] - first_b, times)
    return Aligned(bounds_a, bounds_b, np.diff(before_a[bounds_a]), listed, np.repeat(a, times) << 32 | b[partner], upto[bounds_a])


_SLICED = pa.schema([
    ("slice", pa.int64()), ("id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()), ("groups", pa.binary()),
    ("links", pa.list_(pa.int32())), ("pairs", pa.list_(pa.int64())), ("times", pa.list_(pa.int64()))])


def _aligned(byte_level: bytes, pieces: bytes, digest: bool):
    def align(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, number = vocabularies(byte_level, pieces), TaskContext.get().partitionId() << 32
        for batch in batches:
            for at, texts in slices(batch.column("text"), SLICE):
                number += 1
                n = len(texts)
                found = align_texts((t.as_py() for t in texts), known)
                pairs, place, times = np.unique(found.links, return_inverse=True, return_counts=True)
                groups = [g.encode() for g in found.listed]
                if digest:
                    groups = [hashlib.sha256(g).digest() if g else g for g in groups]
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(n, number)), batch.column("id").slice(at, n), pa.array(np.diff(found.bounds_a)),
                    pa.array(np.diff(found.bounds_b)), pa.array(found.groups), pa.array(groups, pa.binary()),
                    pa.ListArray.from_arrays(pa.array(found.bounds.astype(np.int32)), pa.array(place.astype(np.int32))),
                    pa.nulls(n, pa.list_(pa.int64())), pa.nulls(n, pa.list_(pa.int64()))], schema=_SLICED)
                # The slice's own row: its different pairs, in order.
                yield pa.RecordBatch.from_pylist([{"slice": number, "pairs": pairs, "times": times}], schema=_SLICED)
    return align


_RESULT = pa.schema([("id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()), ("n_links", pa.int64()),
                     ("n_best", pa.int64()), ("count_sum", pa.int64()), ("groups", pa.binary())])


def _weighed(documents: pa.Table, pairs: pa.Table) -> pa.Table:
    """Sums over each document's links, from the counts of its slice's pairs."""
    counts, best = (np.zeros(len(pairs) + 1, np.int64) for _ in range(2))
    counts[pairs["place"].to_numpy()], best[pairs["place"].to_numpy()] = pairs["links"].to_numpy(), pairs["best"].to_numpy()
    links = documents["links"].combine_chunks()
    bounds = np.concatenate([[0], np.cumsum(links.value_lengths().to_numpy(zero_copy_only=False))]).astype(np.int64)
    place = links.flatten().to_numpy()
    sums = [np.diff(np.concatenate([[0], np.cumsum(values[place])])[bounds]) for values in (best, counts)]
    kept = [documents[name] for name in ("id", "n_a", "n_b", "n_groups")]
    return pa.Table.from_arrays([*kept, pa.array(np.diff(bounds)), *map(pa.array, sums), documents["groups"]], schema=_RESULT)


def align(docs: DataFrame, id: str = "doc_id", text: str = "text", byte_level: str | None = None, pieces: str | None = None,
          digest: bool = False) -> DataFrame:
    """Align the tokens of each text under a byte-level model and a SentencePiece model.

    Returns for every row its id, the numbers of tokens (``n_a``, ``n_b``), of groups and
    of links (pairs of overlapping tokens), and the ``groups`` as UTF-8 bytes in the form
    ``a1,a2|b1;a3|b2,b3``, or their SHA-256 with ``digest``. An id pair's count is the
    number of links in all documents that hold it: ``count_sum`` adds up the counts of the
    document's links, ``n_best`` says how many links no other pair of their B id beats.

    Strings of special tokens are plain text. A text that is null, empty or changed by a
    tokenizer (such as one holding U+2581) has no tokens, zeros and no groups. Repeated
    rows each count, ids may be null, and an empty table gives an empty result.
    ``byte_level`` and ``pieces`` are paths of the two files; by default they lie in the
    folder that ``TOKENIZER_DIR`` names.
    """
    with open(byte_level or os.path.join(os.environ["TOKENIZER_DIR"], BYTE_LEVEL_FILE), "rb") as f:
        files = f.read(), model_bytes(pieces)
    rows = docs.select(F.col(f"`{id}`").cast("long").alias("id"), F.col(f"`{text}`").cast("string").alias("text"))
    sliced = saved(rows.mapInArrow(
        _aligned(*files, digest), "slice long, id long, n_a long, n_b long, n_groups long, groups binary, links array<int>, "
        "pairs array<long>, times array<long>"), "aligned")

    held = sliced.where("pairs is not null").select("slice", F.posexplode(F.arrays_zip("pairs", "times")).alias("place", "held")).select(
        "slice", "place", "held.*")
    counts = held.groupBy("pairs").agg(F.sum("times").alias("links"))
    # At most one row for each id of A lies in a window.
    most = F.max("links").over(Window.partitionBy(F.col("pairs").bitwiseAND(F.lit(2**32 - 1))))
    counts = saved(counts.withColumn("best", (F.col("links") == most).cast("long")), "pair-counts")
    asked = held.select("slice", "place", "pairs").join(counts, "pairs").select(F.col("slice").alias("of"), "place", "links", "best")
    summed = sliced.where("pairs is null").drop("pairs", "times").groupBy("slice").cogroup(asked.groupBy("of")).applyInArrow(
        _weighed, "id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups binary")
    return summed.withColumnRenamed("id", id)
