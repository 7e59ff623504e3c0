"""Web archives: write captures as WARC records, read them back, and assemble transactions.

Each capture is three records: the response (or, if an equal payload is stored elsewhere, a
revisit that refers to it), the request and the metadata. The last two name the first as
concurrent; assembly joins them on that id into one nested row per capture.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagflow.llm import files
from tagflow.session import stored

#: An archive file is closed at the first capture after this many bytes.
ARCHIVE_BYTES = 1 << 30
#: Date of every record; the pages carry none.
NO_DATE = "1970-01-01T00:00:00Z"

_RECORD = ("record_id string, record_type string, target_uri string, concurrent_to string, refers_to string, "
           "payload_digest string, payload_bytes long, block string")
_END = b"\r\n\r\n"


def record_id(page_id: int | None, kind: str) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}:{kind}>"


def page_of(record: str | None) -> int | None:
    """The page id in a record id made by :func:`record_id`."""
    number = (record or "::").split(":")[-2]
    return int(number) if number else None


def _record(headers: dict[str, str | None], block: bytes, payload: bytes = b"") -> bytes:
    """One record as a gzip member of its own. Line breaks in header values become spaces."""
    lines = [f"{k}: {' '.join(v.split())}" for k, v in headers.items() if v]
    head = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block) + len(payload)}"]).encode() + _END
    packer = zlib.compressobj(1, zlib.DEFLATED, 31)
    return packer.compress(head + block) + packer.compress(payload) + packer.compress(_END) + packer.flush()


def capture_records(page: dict) -> bytes:
    """The records of one page with ``page_id``, ``url``, ``html``, ``sha1`` and ``response_id``."""
    payload = (page["html"] or "").encode()
    digest = "sha1:" + base64.b32encode(bytes.fromhex(page["sha1"])).decode()
    revisit = page["revisit"]
    main = record_id(page["page_id"], "capture")
    common = {"WARC-Date": NO_DATE, "WARC-Target-URI": page["url"]}
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    first = _record(
        {"WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": main, **common,
         "WARC-Payload-Digest": digest, "Content-Type": "application/http; msgtype=response",
         "WARC-Refers-To": record_id(page["response_id"], "capture") if revisit else None,
         "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisit else None},
        http, b"" if revisit else payload)
    request = _record({"WARC-Type": "request", "WARC-Record-ID": record_id(page["page_id"], "request"), **common,
                       "WARC-Concurrent-To": main, "Content-Type": "application/http; msgtype=request"},
                      f"GET {' '.join((page['url'] or '/').split())} HTTP/1.1\r\n\r\n".encode())
    metadata = _record({"WARC-Type": "metadata", "WARC-Record-ID": record_id(page["page_id"], "metadata"), **common,
                        "WARC-Concurrent-To": main, "Content-Type": "application/warc-fields"},
                       f"payload-bytes: {len(payload)}\r\n".encode())
    return first + request + metadata


def write_archives(pages: DataFrame, folder: str, min_bytes: int = 0) -> DataFrame:
    """Write a capture for every row and return the names of the archives (``archive``).

    ``pages`` needs ``page_id``, ``url`` and ``html``; other columns are ignored. Among payloads of
    at least ``min_bytes`` that are equal, the one with the largest ``page_id`` is stored and the
    others refer to it. A null html is an empty payload; a null url is left out of the records.
    Rows that repeat a ``page_id`` are written each. An empty table gives no archive.
    """
    html = F.coalesce("html", F.lit(""))
    hashed = pages.select("page_id", "url", html.alias("html"), F.sha1(html).alias("sha1"))
    shared = (hashed.where(F.octet_length("html") >= min_bytes).groupBy("sha1")
              .agg(F.max("page_id").alias("response_id"), F.count("*").alias("n")).where("n > 1").drop("n"))
    roles = hashed.join(shared, "sha1", "left").withColumn("revisit", F.coalesce(
        ~F.col("page_id").eqNullSafe(F.col("response_id")) & F.col("response_id").isNotNull(), F.lit(False)))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, name, size = None, "", 0
        for batch in batches:
            for row in range(batch.num_rows):
                if out is None:
                    out, name = files.create(folder, f"{TaskContext.get().partitionId():06d}", ".warc.gz")
                    size = 0
                size += out.write(capture_records({k: batch[k][row].as_py() for k in batch.schema.names}))
                if size >= ARCHIVE_BYTES:
                    out.close()
                    yield pa.RecordBatch.from_pydict({"archive": [name]})
                    out = None
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"archive": [name]})

    return stored(roles.mapInArrow(write, "archive string"), "archive-list")


class _Unpacked:
    """Reads the bytes of all gzip members of a stream, one after the other."""

    def __init__(self, stream):
        self.stream, self.packer, self.data, self.at = stream, zlib.decompressobj(31), b"", 0

    def _more(self) -> bool:
        if self.packer.eof:
            rest, self.packer = self.packer.unused_data, zlib.decompressobj(31)
        else:
            rest = b""
        packed = rest or self.stream.read(1 << 20)
        if not packed:
            return False
        self.data, self.at = self.data[self.at:] + self.packer.decompress(packed), 0
        return True

    def until(self, mark: bytes) -> bytes | None:
        while (end := self.data.find(mark, self.at)) < 0:
            if not self._more():
                return None
        start, self.at = self.at, end + len(mark)
        return self.data[start:end]

    def take(self, n: int) -> bytes:
        parts = []
        while n > len(self.data) - self.at:
            parts.append(self.data[self.at:])
            n -= len(parts[-1])
            self.at = len(self.data)
            if not self._more():
                raise EOFError("the archive ends within a record")
        parts.append(self.data[self.at : self.at + n])
        self.at += n
        return b"".join(parts)


def parse_archive(stream) -> Iterator[dict]:
    """The records of one archive. Digest and size of a response's payload are taken from its bytes."""
    source = _Unpacked(stream)
    while (head := source.until(_END)) is not None:
        headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:] if ": " in line)
        block = source.take(int(headers["Content-Length"]))
        source.take(len(_END))
        kind, digest, size, text = headers["WARC-Type"], None, None, None
        if kind in ("response", "revisit"):
            http, _, payload = block.partition(_END)
            if kind == "response":
                digest, size = base64.b32encode(hashlib.sha1(payload).digest()).decode(), len(payload)
            else:
                digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
                size = next(int(x.split(b":")[1]) for x in http.split(b"\r\n") if x.lower().startswith(b"content-length:"))
        else:
            text = block.decode()
        yield {"record_id": headers["WARC-Record-ID"], "record_type": kind, "target_uri": headers.get("WARC-Target-URI"),
               "concurrent_to": headers.get("WARC-Concurrent-To"), "refers_to": headers.get("WARC-Refers-To"),
               "payload_digest": digest, "payload_bytes": size, "block": text}


def read_archives(archives: DataFrame) -> DataFrame:
    """One row per record of the archives, without the payloads; each archive is read by a task of its own."""
    fields = pa.schema([(n, pa.int64() if t == "long" else pa.string()) for n, t in (c.split() for c in _RECORD.split(", "))])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name in batch["archive"].to_pylist():
                rows = []
                with files.open_stream(name) as stream:
                    for record in parse_archive(stream):
                        rows.append(record)
                        if len(rows) == 5_000:
                            yield pa.RecordBatch.from_pylist(rows, schema=fields)
                            rows = []
                yield pa.RecordBatch.from_pylist(rows, schema=fields)

    # Written out, as the size of the records cannot be told from the list of archives.
    return stored(archives.repartitionByRange(max(1, archives.count()), "archive").mapInArrow(read, _RECORD), "archive-records")


def assemble(records: DataFrame) -> DataFrame:
    """One nested row per capture: the response or revisit with the records concurrent to it.

    Of several requests (or metadata records) that name one capture, the first by id is shown and
    ``n_concurrent`` counts all. Records that name no known capture give no row.
    """
    others = records.where(F.col("concurrent_to").isNotNull()).groupBy("concurrent_to").agg(
        *[F.min(F.when(F.col("record_type") == kind, F.struct("record_id", "block"))).alias(kind) for kind in ("request", "metadata")],
        F.count("*").alias("n_concurrent"))
    captures = records.where(F.col("record_type").isin("response", "revisit")).drop("concurrent_to", "block")
    return captures.join(others, F.col("record_id") == F.col("concurrent_to"), "left").select(
        F.struct(*captures.columns).alias("capture"), "request", "metadata", F.coalesce("n_concurrent", F.lit(0)).alias("n_concurrent"))
