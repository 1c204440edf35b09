"""WARC archives: one gzip member per record, written and read as streams."""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from typing import BinaryIO

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.storage import saved
from starloom.session import new_work_dir

_CHUNK = 1 << 20
_END = b"\r\n\r\n"
_RECORDS = ("record_id string, record_type string, refers_to string, target_uri string, payload_bytes long, "
            "payload_digest string, intact boolean, payload binary")


def sha1_base32(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _header(first: str, fields: dict[str, object]) -> bytes:
    """Header lines; line breaks inside a value become blanks, absent values no line."""
    lines = [f"{k}: {' '.join(str(v).splitlines())}" for k, v in fields.items() if v is not None]
    return "\r\n".join([first, *lines]).encode() + _END


def record(record_id: str, target_uri: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """One gzip member: a response with its payload, or, with ``refers_to``, a
    revisit that keeps only the headers."""
    http = _header("HTTP/1.1 200 OK", {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)})
    block = http if refers_to is not None else http + payload
    head = _header("WARC/1.1", {
        "WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": f"<{record_id}>", "WARC-Date": date,
        "WARC-Target-URI": target_uri, "WARC-Payload-Digest": f"sha1:{sha1_base32(payload)}",
        "WARC-Block-Digest": f"sha1:{sha1_base32(block)}",
        "WARC-Profile": refers_to and "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "WARC-Refers-To": refers_to and f"<{refers_to}>",
        "Content-Type": "application/http;msgtype=response", "Content-Length": len(block)})
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(head + block + _END) + packer.flush()


def _members(stream: BinaryIO) -> Iterator[Iterator[bytes]]:
    """The unpacked pieces of each gzip member in turn. A member must be used up
    before the next is asked for."""
    rest = stream.read(_CHUNK)

    def pieces() -> Iterator[bytes]:
        nonlocal rest
        member = zlib.decompressobj(31)
        while not member.eof:
            if not rest:
                raise EOFError("the archive ends inside a record")
            yield member.decompress(rest, _CHUNK)
            rest = member.unconsumed_tail or member.unused_data or (b"" if member.eof else stream.read(_CHUNK))
        rest = rest or stream.read(_CHUNK)

    while rest:
        yield pieces()


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}


def read_records(stream: BinaryIO) -> Iterator[dict]:
    """The records of an archive, one in memory at a time.

    ``Content-Length`` frames the block. ``intact`` tells whether the record ends
    where it says and all its digests hold. A revisit has no payload; its length
    is that of the payload it stands for.
    """
    for pieces in _members(stream):
        data = bytearray()
        for piece in pieces:
            data += piece
        end = data.find(_END)
        head = _fields(bytes(data[:end]))
        size = int(head.get("content-length", 0))
        block = bytes(data[end + 4:end + 4 + size])
        whole = end >= 0 and len(block) == size and data[end + 4 + size:] == _END
        http, _, payload = block.partition(_END)
        digest, kind = head.get("warc-payload-digest", "").removeprefix("sha1:"), head.get("warc-type")
        revisit = kind == "revisit"
        intact = whole and head.get("warc-block-digest", "").removeprefix("sha1:") in ("", sha1_base32(block))
        yield {
            "record_id": head.get("warc-record-id", "").strip("<>"), "record_type": kind,
            "refers_to": head["warc-refers-to"].strip("<>") if "warc-refers-to" in head else None,
            "target_uri": head.get("warc-target-uri"),
            "payload_bytes": int(_fields(http).get("content-length", 0)) if revisit else len(payload), "payload_digest": digest,
            "intact": intact and (revisit or digest in ("", sha1_base32(payload))), "payload": None if revisit else payload,
        }


def write_archives(pages: DataFrame, folder: str, id: str = "page_id", url: str = "url", payload: str = "html",
                   least_shared: int = 0, archive_bytes: int = 256 << 20) -> DataFrame:
    """Write one record for each row of ``pages`` below ``folder``, which all
    executors share, and return the archives' paths.

    Of equal payloads of ``least_shared`` bytes or more, the one with the largest id
    is stored and the others refer to it. Payloads are written as UTF-8; null is
    empty. Rows with a null id refer to others but are never referred to; rows that
    repeat the largest id are each stored. A new archive starts after
    ``archive_bytes``. Every attempt of a task writes files of its own name, and only
    those of the attempts that succeeded are returned.
    """
    rows = pages.select(F.col(id).alias("id"), F.col(url).alias("url"),
                        F.coalesce(F.col(payload).cast("binary"), F.lit(b"")).alias("payload")).withColumn("digest", F.sha1("payload"))
    shared = saved(
        rows.where(F.octet_length("payload") >= least_shared).groupBy(F.col("digest").alias("of"))
        .agg(F.max("id").alias("kept"), F.count(F.lit(1)).alias("n")).where((F.col("n") > 1) & F.col("kept").isNotNull()),
        "shared-payloads").select("of", "kept")
    linked = rows.join(shared, F.col("digest") == F.col("of"), "left").select(
        "id", "url", "payload", F.when(~F.col("id").eqNullSafe(F.col("kept")), F.col("kept")).alias("refers_to"))
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def name(key: object) -> str | None:
        return None if pd.isna(key) else f"urn:record:{int(key)}"

    def write(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        out, file = None, ""
        for batch in batches:
            for key, address, data, other in batch.itertuples(index=False):
                if out is None:
                    file = f"{uuid.uuid4().hex}.warc.gz"
                    out = store.open_output_stream(f"{root}/{file}", compression=None)
                out.write(record(name(key) or "urn:record:", address, data, name(other), date))
                if out.tell() >= archive_bytes:
                    out.close()
                    out = None
                    yield pd.DataFrame({"path": [f"{folder}/{file}"]})
        if out is not None:
            out.close()
            yield pd.DataFrame({"path": [f"{folder}/{file}"]})

    text_ids = linked.withColumns({c: F.col(c).cast("string") for c in ("id", "refers_to")})
    return saved(text_ids.mapInPandas(write, "path string"), "archives")


def read_archives(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """The records of the archives that the ``path`` column names, one task for each
    archive. ``payloads`` false leaves their bytes behind once they are checked."""
    def read(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path in batch["path"]:
                store, file = fs.FileSystem.from_uri(path)
                with store.open_input_stream(file, compression=None) as stream:
                    held, size = [], 0
                    for row in read_records(stream):
                        size += 500 + (len(row["payload"] or b"") if payloads else 0)
                        held.append(row if payloads else row | {"payload": None})
                        if size > 8 * _CHUNK:
                            yield pd.DataFrame(held)
                            held, size = [], 0
                    if held:
                        yield pd.DataFrame(held)

    tasks = max(1, archives.count())
    return archives.select("path").repartition(tasks).mapInPandas(read, _RECORDS)


def archive_pages(pages: DataFrame) -> DataFrame:
    """Write all pages to archives, read these back and report each page's record."""
    archives = write_archives(pages, new_work_dir(pages.sparkSession, "warc"))

    def number(name: str):
        return F.nullif(F.regexp_extract(name, r"(-?\d+)$", 1), F.lit("")).cast("long")

    return read_archives(archives, payloads=False).select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        number("refers_to").alias("refers_to"), "target_uri", "intact")
