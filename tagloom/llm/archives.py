"""Zstandard-compressed WARC archives: one frame per record, behind a frame that holds their dictionary."""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagloom.llm import files
from tagloom.session import cut_lineage

DICTIONARY_MAGIC = 0x184D2A5D
SKIPPABLE = range(0x184D2A50, 0x184D2A60)
FRAME_MAGIC = 0xFD2FB528
ARCHIVE_BYTES = 256 << 20
DICTIONARY_BYTES = 64 << 10
SAMPLE_PAGES, SAMPLE_CHARS = 500, 16_000
LEVEL = 3
#: More pages than this with one payload are joined with their first page by a broadcast, and never meet in a task.
MANY_COPIES = 100_000

_RECORD_TYPE = "page_id long, url string, record_type string, refers_to long, payload_bytes long, " \
               "payload_digest string, payload binary, record_id string"


def train_dictionary(pages: DataFrame) -> bytes:
    """A compression dictionary from about 500 pages spread over all; empty if they are too few or too short."""
    every = pages.count() // SAMPLE_PAGES + 1
    rows = pages.where(F.pmod(F.xxhash64("page_id", "url", "html"), F.lit(every)) == 0) \
        .select(F.substring("html", 1, SAMPLE_CHARS).alias("html")).dropna().limit(SAMPLE_PAGES).collect()
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, [r["html"].encode() for r in rows]).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    fields = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Date": date,
              "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
              "WARC-Payload-Digest": f"sha1:{_digest(payload)}", "Content-Type": "application/http; msgtype=response"}
    if url is not None:
        fields["WARC-Target-URI"] = quote(url, safe="%/:=&?~#+!$,;'@()*[]|")
    if refers_to is None:
        block += payload
    else:
        fields["WARC-Refers-To"] = f"<urn:page:{refers_to}>"
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    fields["Content-Length"] = str(len(block))
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def _payload() -> Column:
    return F.coalesce(F.encode("html", "utf-8"), F.lit(b""))


def find_revisits(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Pages whose payload an earlier page has: (``page_id``, ``digest``, ``refers_to``).

    Of equal payloads with at least ``least_bytes`` bytes, that of the smallest page id is the first.
    The digest tells apart pages that share an id.
    """
    digests = cut_lineage(pages.where("page_id IS NOT NULL").where(F.octet_length(_payload()) >= least_bytes)
                          .select("page_id", F.sha1(_payload()).alias("digest")).distinct(), "digests")
    shared = cut_lineage(digests.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("pages"))
                         .where("pages > 1"), "shared")
    # Payloads with this many pages are few.
    many = F.broadcast(shared.where(F.col("pages") > MANY_COPIES))
    found = digests.join(many, "digest").unionByName(
        digests.join(many, "digest", "left_anti").join(shared.where(F.col("pages") <= MANY_COPIES), "digest"))
    return found.where("page_id > refers_to").select("page_id", "digest", "refers_to")


def write_archives(pages: DataFrame, revisits: DataFrame, folder: str, dictionary: bytes = b"") -> DataFrame:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``) below ``folder``.

    Returns the ``path`` of every archive.  Null pages have an empty payload.
    A repeated task writes the same names again.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for at in range(0, len(batch), 256) for row in batch.slice(at, 256).to_pylist())
        part, number, row = TaskContext.get().partitionId(), 0, next(rows, None)
        shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        packer = zstandard.ZstdCompressor(level=LEVEL, dict_data=shared, write_checksum=True)
        while row is not None:
            path, size = f"{folder}/part-{part:06d}-{number:04d}.warc.zst", 0
            with files.writing(path) as out:
                if dictionary:
                    out.write(struct.pack("<II", DICTIONARY_MAGIC, len(dictionary)) + dictionary)
                while row is not None and size < ARCHIVE_BYTES:
                    size += out.write(packer.compress(_record(
                        row["page_id"], row["url"], (row["html"] or "").encode(), row["refers_to"], date)))
                    row = next(rows, None)
            number += 1
            yield pa.RecordBatch.from_pydict({"path": [path]})

    rows = pages.select("page_id", "url", "html", F.sha1(_payload()).alias("digest")) \
        .join(revisits, ["page_id", "digest"], "left").drop("digest")
    return cut_lineage(rows.mapInArrow(write, "path string"), "archives")


class _Frames:
    """The frames of an archive, read in blocks: memory holds one record and one block."""

    def __init__(self, path: str) -> None:
        self.path, self.file, self.held = path, files.reading(path), b""

    def _take(self, n: int) -> bytes:
        while len(self.held) < n and (block := self.file.read(max(1 << 20, n - len(self.held)))):
            self.held += block
        if len(self.held) < n:
            raise ValueError(f"{self.path} ends within a frame")
        taken, self.held = self.held[:n], self.held[n:]
        return taken

    def _magic(self) -> int | None:
        if not self.held:
            self.held = self.file.read(1 << 20)
        if not self.held:
            return None
        magic = self._take(4)
        self.held = magic + self.held
        return struct.unpack("<I", magic)[0]

    def __iter__(self) -> Iterator[bytes]:
        shared, first = None, True
        while (magic := self._magic()) is not None:
            if magic in SKIPPABLE:
                body = self._take(struct.unpack("<I", self._take(8)[4:])[0])
                if magic == DICTIONARY_MAGIC and first:
                    if body[:4] == struct.pack("<I", FRAME_MAGIC):
                        body = zstandard.ZstdDecompressor().decompressobj().decompress(body)
                    shared = zstandard.ZstdCompressionDict(body)
            elif magic == FRAME_MAGIC:
                frame, parts = zstandard.ZstdDecompressor(dict_data=shared).decompressobj(), []
                while not frame.eof:
                    parts.append(frame.decompress(self.held or self._take(1)))
                    self.held = frame.unused_data if frame.eof else self.file.read(1 << 20)
                    if not frame.eof and not self.held:
                        raise ValueError(f"{self.path} ends within a frame")
                yield b"".join(parts)
            else:
                raise ValueError(f"{self.path} has something else than a frame")
            first = False


def _number(urn: str | None) -> int | None:
    found = re.fullmatch(r"<urn:page:(-?\d+)>", urn or "")
    return int(found[1]) if found else None


def _fields(lines: list[bytes]) -> dict[str, str]:
    """Header fields by lower-case name; a line that starts with a space goes on with the one before."""
    fields, name = {}, ""
    for line in lines:
        text = line.decode("utf-8", "replace")
        if text[:1] in (" ", "\t") and name:
            fields[name] += " " + text.strip()
            continue
        name, colon, value = text.partition(":")
        name = name.strip().lower()
        if not colon or not name:
            raise ValueError(f"not a header field: {text[:60]!r}")
        fields[name] = value.strip()
    return fields


def parse_record(record: bytes) -> dict:
    """Split a record of any type and check what its header says of it; raises ValueError if something is wrong.

    The version and the block's length are always checked, and the payload's length and SHA-1 digest where they are given and
    the payload isn't sent in chunks.  A record that holds an HTTP message has its body as payload, others have
    their block, and revisits none.  ``page_id`` and ``refers_to`` are null unless the ids are numbers of pages.
    """
    head, gap, rest = record.partition(b"\r\n\r\n")
    version, *lines = head.split(b"\r\n")
    if not gap or not re.match(rb"WARC/\d", version):
        raise ValueError(f"not a record: {record[:60]!r}")
    fields = _fields(lines)
    name, length = fields.get("warc-record-id"), fields.get("content-length", "")
    if not length.isdecimal() or len(rest) != int(length) + 4 or rest[-4:] != b"\r\n\r\n":
        raise ValueError(f"{name}: the block has another length than its header says")
    kind, payload, http = fields.get("warc-type", "").lower(), rest[:-4], {}
    if fields.get("content-type", "").lower().startswith("application/http"):
        message, _, payload = payload.partition(b"\r\n\r\n")
        http = _fields(message.split(b"\r\n")[1:])
    size, digest = http.get("content-length", ""), fields.get("warc-payload-digest", "").removeprefix("sha1:")
    if kind == "revisit":
        payload = None
    elif "transfer-encoding" not in http and "warc-truncated" not in fields:
        if size.isdecimal() and kind == "response" and len(payload) != int(size):
            raise ValueError(f"{name}: the payload has another length than its header says")
        if re.fullmatch("[A-Z2-7]{32}", digest) and _digest(payload) != digest:
            raise ValueError(f"{name}: the payload doesn't fit its digest")
    return {"page_id": _number(name), "url": fields.get("warc-target-uri", "").strip("<>") or None, "record_type": kind,
            "refers_to": _number(fields.get("warc-refers-to")),
            "payload_bytes": len(payload) if payload is not None else int(size) if size.isdecimal() else None,
            "payload_digest": digest or (_digest(payload) if payload is not None else None), "payload": payload, "record_id": name}


def read_archives(paths: DataFrame, payloads: bool = True) -> DataFrame:
    """Every record of the archives whose ``path`` is given, validated; revisits have a null payload.

    The archives may come from elsewhere and hold records of any type.

    ``payloads=False`` leaves that column null, once the payload has been checked.
    """
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                        ("refers_to", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                        ("payload", pa.binary()), ("record_id", pa.string())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for batch in batches for p in batch["path"].to_pylist()):
            rows, size = [], 0
            for record in _Frames(path):
                rows.append(parse_record(record) | ({} if payloads else {"payload": None}))
                size += len(record)
                if size > 8 << 20:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, size = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema)

    return paths.repartition(max(1, paths.count())).mapInArrow(read, _RECORD_TYPE)
