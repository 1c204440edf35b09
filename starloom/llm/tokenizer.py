"""SentencePiece encoding and decoding, with giant texts encoded in parallel.

Ordinary texts go through the SentencePiece library whole. A giant text is cut
into chunks at any character. What one chunk has to know of the text before it is
only the piece that crosses its left edge, its *state*. So each chunk is scanned
on its own for the exits that every possible entry can reach. This transfer matrix
has max-plus weights of 0 (allowed) and minus infinity (not allowed), stored as
bit masks of entries. Matrices combine associatively; once the states at all edges
are known, every chunk traces its own pieces.

The weights rest on a property of byte-pair encoding: pieces in a row are the
encoding of their text exactly if each two neighbours are. The file must therefore
be a byte-pair model with byte fallback.
"""

from __future__ import annotations

import os
from array import array
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import accumulate

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from starloom.llm.storage import saved
from starloom.llm.words import return_memory, slices

MODEL_FILE = "piece_bpe_32k.model"
GIANT = 100_000
CHUNK = 20_000
SLICE = 1 << 18
_APART = "\ue000"  # a private character: no piece holds it, so nothing merges across it

State = tuple[int, int]  # characters of the crossing piece before and behind an edge
Matrix = dict[State, set[State]]  # the entries that can reach each exit


def model_bytes(path: str | None = None) -> bytes:
    """A model file, read where the job starts and sent along with its tasks. The
    default lies in the folder that ``TOKENIZER_DIR`` names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as f:
        return f.read()


class ChunkScanner:
    """Scans chunks of normalised text with the pieces of one model."""

    def __init__(self, model: bytes):
        self.library = SentencePieceProcessor(model_proto=model)
        size = range(self.library.get_piece_size())
        special = (self.library.is_control, self.library.is_unknown, self.library.is_byte, self.library.is_unused)
        self.ids = {self.library.id_to_piece(i): i for i in size if not any(f(i) for f in special)}
        self.longest = max(map(len, self.ids))
        self.prefixes = {piece[:n] for piece in self.ids for n in range(1, len(piece) + 1)}
        self._skip = len(self.library.encode(_APART))
        self.follows = lru_cache(1 << 20)(self._follows)

    def _follows(self, left: str, right: str) -> bool:
        """Whether the two stay apart, and whole, when their joined text is encoded."""
        wanted = [i for piece in (left, right) if piece for i in self.piece_ids(piece)]
        return self.library.encode(_APART + left + right)[self._skip:] == wanted

    def piece_ids(self, piece: str) -> list[int]:
        known = self.ids.get(piece)
        return [known] if known is not None else self.library.encode(_APART + piece)[self._skip:]

    def entries(self, left: str, rest: str) -> list[State]:
        """Every piece that could cross the edge between the two texts."""
        if not left:
            return [(0, 0)]
        return [(back, ahead) for back in range(1, min(self.longest, len(left)) + 1)
                for ahead in range(min(self.longest - back, len(rest)) + 1)
                if left[-back:] + rest[:ahead] in self.ids or back + ahead == 1]

    def _advance(self, text: str, begin: int, end: int, entries: list[State]) -> dict[int, dict[int, int]]:
        """For each place the pieces that end there, by start, with the bits of the
        entries that lead to them."""
        live: dict[int, dict[int, int]] = defaultdict(dict)
        for bit, (back, ahead) in enumerate(entries):
            live[begin + ahead][begin - back] = 1 << bit
        for at in range(begin, end):
            before = live.get(at)
            if not before:
                continue
            for stop in range(at + 1, min(at + self.longest, len(text)) + 1):
                piece = text[at:stop]
                if stop > at + 1 and piece not in self.prefixes:
                    break
                if piece in self.ids or stop == at + 1:
                    bits = 0
                    for start, old in before.items():
                        if self.follows(text[start:at], piece):
                            bits |= old
                    if bits:
                        live[stop][at] = bits
        return live

    def transfer(self, left: str, body: str, right: str) -> Matrix:
        """Which entries of the chunk ``body`` can reach which exits."""
        entries = self.entries(left, body + right)
        end = len(left) + len(body)
        live = self._advance(left + body + right, len(left), end, entries)
        return {(end - start, stop - end): {e for bit, e in enumerate(entries) if bits >> bit & 1}
                for stop, pieces in live.items() if stop >= end for start, bits in pieces.items() if start < end}

    def trace(self, left: str, body: str, right: str, entry: State, leave: State) -> list[int]:
        """Ids of the pieces that start in ``body``, between two known states. They
        are what the library makes of their text alone, since any stretch of an
        encoding is the encoding of its own text."""
        text, begin, end = left + body + right, len(left) + entry[1], len(left) + len(body) + leave[1]
        return self.library.encode(_APART + text[begin:end])[self._skip:]


def combine(first: Matrix, second: Matrix) -> Matrix:
    """The transfer matrix of two neighbouring chunks. Associative."""
    both = {leave: set().union(*(first[e] for e in entries if e in first)) for leave, entries in second.items()}
    return {leave: entries for leave, entries in both.items() if entries}


def edge_states(matrices: list[Matrix]) -> list[State]:
    """The state at each edge of a text, its start and its end included."""
    reached = list(accumulate(matrices, combine))
    states = [next(s for s in reached[-1] if s[1] == 0)]  # the last piece ends with the text
    for k in range(len(matrices) - 1, 0, -1):
        states.append(next(s for s in matrices[k][states[-1]] if s in reached[k - 1]))
    return [(0, 0), *reversed(states)]


def _chunks(model: bytes, size: int):
    def cut(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scanner = ChunkScanner(model)
        for batch in batches:
            for key, text in batch.itertuples(index=False):
                text, edge = scanner.library.normalize(text), scanner.longest
                for n, at in enumerate(range(0, len(text), size)):
                    yield pd.DataFrame({"key": [key], "chunk": [n], "left": [text[max(0, at - edge):at]],
                                        "body": [text[at:at + size]], "right": [text[at + size:at + size + edge]]})
    return cut


def _encode_giants(texts: DataFrame, model: bytes, size: int) -> DataFrame:
    """Pieces of each ``key``'s ``text``, by parallel scan of its chunks."""
    chunks = texts.mapInPandas(_chunks(model, size), "key string, chunk int, left string, body string, right string")
    chunks = saved(chunks.repartition("key", "chunk"), "chunks")

    def transfer(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scanner = ChunkScanner(model)
        for batch in batches:
            yield pd.DataFrame([
                (key, n, [[*leave, *entry] for leave, entries in scanner.transfer(*parts).items() for entry in entries])
                for key, n, *parts in batch.itertuples(index=False)], columns=["key", "chunk", "links"])

    def settle(text: pd.DataFrame) -> pd.DataFrame:
        text = text.sort_values("chunk")
        matrices: list[Matrix] = []
        for links in text["links"]:
            matrix: Matrix = defaultdict(set)
            for a, b, c, d in links:
                matrix[int(a), int(b)].add((int(c), int(d)))
            matrices.append(matrix)
        states = edge_states(matrices)
        return pd.DataFrame({"key": text["key"].values, "chunk": text["chunk"].values,
                             "entry": [list(s) for s in states[:-1]], "leave": [list(s) for s in states[1:]]})

    def trace(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scanner = ChunkScanner(model)
        for batch in batches:
            yield pd.DataFrame([
                (key, n, scanner.trace(left, body, right, tuple(entry), tuple(leave)))
                for key, n, left, body, right, entry, leave in batch.itertuples(index=False)], columns=["key", "chunk", "pieces"])

    matrices = chunks.mapInPandas(transfer, "key string, chunk int, links array<array<int>>")
    states = matrices.groupBy("key").applyInPandas(settle, "key string, chunk int, entry array<int>, leave array<int>")
    traced = chunks.join(states, ["key", "chunk"]).select("key", "chunk", "left", "body", "right", "entry", "leave").mapInPandas(
        trace, "key string, chunk int, pieces array<int>")
    ordered = F.array_sort(F.collect_list(F.struct("chunk", "pieces")))
    return traced.groupBy("key").agg(F.flatten(F.transform(ordered, lambda c: c["pieces"])).alias("found"))


def _encoder(model: bytes, back: bool):
    """Piece ids of texts, and the texts decoded from them if ``back``, in one pass over
    small slices. The ids of a batch are gathered in one array, never held twice."""
    def batch(library: SentencePieceProcessor, column: pa.Array) -> pa.Array:
        ids, ends, texts = array("i"), array("i", [0]), [pa.array([], pa.string())]
        for _, part in slices(column, SLICE):
            found = library.encode(part.to_pylist(), num_threads=1)
            for pieces in found:
                ids.fromlist(pieces)
                ends.append(len(ids))
            texts.append(pa.array([library.decode(i) for i in found], pa.string()) if back else pa.nulls(len(found), pa.string()))
        return pa.StructArray.from_arrays([_lists(ends, ids), pa.concat_arrays(texts)], ["pieces", "decoded"])

    @F.arrow_udf("pieces array<int>, decoded string")
    def encoded(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        library = SentencePieceProcessor(model_proto=model)
        for column in columns:
            yield batch(library, column)
            del column  # before the next one arrives
            return_memory()
    return encoded


def _lists(ends: array, values: array) -> pa.Array:
    """Lists of whole numbers that lie one after another in ``values``, which is not copied."""
    ends, values = (pa.Array.from_buffers(pa.int32(), len(x), [None, pa.py_buffer(x)]) for x in (ends, values))
    return pa.ListArray.from_arrays(ends, values)


def encode(docs: DataFrame, text: str = "text", into: str = "pieces", model: bytes | None = None, giant: int = GIANT,
           chunk: int = CHUNK, decoded: str | None = None) -> DataFrame:
    """Add ``into``, the piece ids of each text, to all columns of ``docs``; a column
    already named ``into`` is replaced.

    Texts of more than ``giant`` characters are scanned in chunks of ``chunk``
    characters, equal ones once. An empty text has no pieces, a null text null.
    ``decoded`` names a column for the text that the ids give back, as :func:`decode`
    would add it in a pass of its own.
    """
    model = model or model_bytes()
    row = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c not in (into, decoded)]).alias("row"),
                      F.col(f"`{text}`").alias("text"))
    large = F.length("text") > giant
    found = row.where(~F.coalesce(large, F.lit(False))).select("row", "text", _encoder(model, bool(decoded))("text").alias("found"))
    there = F.col("text").isNotNull()
    ordinary = found.select("row", F.when(there, F.col("found.pieces")).alias("pieces"), F.when(there, F.col("found.decoded")).alias("decoded"))
    giants = row.where(large).withColumn("key", F.sha2("text", 256))
    scanned = _encode_giants(giants.select("key", "text").dropDuplicates(["key"]), model, chunk)
    scanned = decode(scanned, "found", model=model) if decoded else scanned.withColumn("decoded", F.lit(None).cast("string"))
    both = ordinary.unionByName(giants.join(scanned, "key").select("row", F.col("found").alias("pieces"), "decoded"))
    return both.select("row.*", F.col("pieces").alias(into), *[F.col("decoded").alias(name) for name in [decoded] if name])


def decode(docs: DataFrame, pieces: str = "pieces", into: str = "decoded", model: bytes | None = None) -> DataFrame:
    """Add ``into``, the text of each row's piece ids; null ids give null. The result
    is the encoded text, but for the model's own normalisation."""
    model = model or model_bytes()

    @F.arrow_udf("string")
    def texts(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        library = SentencePieceProcessor(model_proto=model)
        for ids in columns:
            yield pa.array([None if not x.is_valid else library.decode(x.as_py()) for x in ids], pa.string())

    return docs.withColumn(into, texts(F.col(f"`{pieces}`")))
