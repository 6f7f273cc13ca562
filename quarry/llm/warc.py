"""Write pages as WARC archives and read archives back record by record.

Each record is a gzip member of its own, so archives can be joined and read from
any record on.  Pages with the same large payload are stored once: the others are
``revisit`` records that name the page holding it.  Writing and reading stream:
a task holds one record at a time, however large its archive is.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.context import run_dir, small_side
from quarry.llm.tables import read_corpus, stored

LEAST_REVISIT_BYTES = 1000
CHUNK = 1 << 20


def frame_record(headers: dict[str, str], payload: bytes) -> bytes:
    """One WARC record as a gzip member: version line, headers, empty line, payload, two line ends."""
    head = "".join(f"{name}: {value}\r\n" for name, value in (headers | {"Content-Length": str(len(payload))}).items())
    packer = zlib.compressobj(1, zlib.DEFLATED, 31)
    return packer.compress(b"WARC/1.1\r\n" + head.encode() + b"\r\n" + payload + b"\r\n\r\n") + packer.flush()


def members(stream) -> Iterator[bytes]:
    """The content of each gzip member, unpacked chunk by chunk."""
    unpack, parts, rest = zlib.decompressobj(31), [], b""
    while True:
        rest = rest or stream.read(CHUNK)
        if not rest:
            if parts:
                raise ValueError("the archive ends within a record")
            return
        parts.append(unpack.decompress(rest))
        rest = unpack.unused_data
        if unpack.eof:
            yield b"".join(parts)
            unpack, parts = zlib.decompressobj(31), []


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Headers and payload of a record; the payload's length and digest must agree with the headers."""
    head, found, body = record.partition(b"\r\n\r\n")
    version, *lines = head.decode().split("\r\n")
    if not found or not version.startswith("WARC/"):
        raise ValueError(f"not a WARC record: {version[:40]!r}")
    headers = dict(line.split(": ", 1) for line in lines)
    length = int(headers["Content-Length"])
    payload = body[:length]
    if len(payload) != length or body[length:] != b"\r\n\r\n":
        raise ValueError(f"{headers.get('WARC-Record-ID')}: the content is not {length} bytes long")
    if headers["WARC-Block-Digest"] != digest_header(hashlib.sha1(payload)):
        raise ValueError(f"{headers.get('WARC-Record-ID')}: the digest differs")
    return headers, payload


def digest_header(sha1) -> str:
    return "sha1:" + base64.b32encode(sha1.digest()).decode()


def digest_hex(header: str) -> str:
    return base64.b32decode(header.removeprefix("sha1:")).hex()


def mark_revisits(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Pages with ``page``, ``url``, ``payload`` and ``refers_to``: the page that keeps an equal large payload.

    The largest id of a payload keeps it.  Ids and digests are shuffled, and the
    pages themselves only when more than a million of them are revisits.
    """
    payload = F.encode(F.coalesce(F.col(html_col), F.lit("")), "UTF-8")
    large = (pages.where(F.octet_length(html_col) >= LEAST_REVISIT_BYTES)
             .select(F.col(id_col).alias("page"), F.sha1(payload).alias("digest")))
    keepers = large.groupBy("digest").agg(F.max("page").alias("keeper"), F.count("*").alias("n")).where("n > 1")
    again = (large.join(keepers, "digest").where("page < keeper")
             .groupBy("page").agg(F.max("keeper").alias("refers_to")))
    rows = pages.select(F.col(id_col).alias("page"), F.col(url_col).alias("url"), payload.alias("payload"))
    return rows.join(small_side(stored(again, "warc-revisits")), "page", "left")


def write_archives(pages: DataFrame, folder: str, date: str = "2024-01-01T00:00:00Z") -> DataFrame:
    """Write one archive per partition of ``mark_revisits`` rows below ``folder``; returns ``path``, ``records``.

    Every attempt of a task writes a file of its own name, and only the returned
    paths count, so an attempt that was lost leaves nothing that is read later.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = pafs.FileSystem.from_uri(folder if "://" in folder or folder.startswith("file:") else f"file://{folder}")
        path, n, out = f"{root}/{uuid.uuid4().hex}.warc.gz", 0, None
        for batch in batches:
            for page, url, payload, refers_to in zip(*(batch[c] for c in ("page", "url", "payload", "refers_to"))):
                if out is None:
                    store.create_dir(root, recursive=True)
                    out = store.open_output_stream(path, compression=None)
                payload, refers_to = payload.as_py(), refers_to.as_py()
                digest = digest_header(hashlib.sha1(payload))
                headers = {
                    "WARC-Type": "response" if refers_to is None else "revisit",
                    "WARC-Record-ID": f"<urn:page:{page.as_py()}>", "WARC-Date": date,
                    "WARC-Target-URI": " ".join((url.as_py() or "").split()), "WARC-Payload-Digest": digest,
                    "WARC-Payload-Length": str(len(payload)),
                }
                if refers_to is not None:
                    headers |= {"WARC-Refers-To": f"<urn:page:{refers_to}>",
                                "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
                    payload, digest = b"", digest_header(hashlib.sha1(b""))
                out.write(frame_record(headers | {"WARC-Block-Digest": digest}, payload))
                n += 1
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [path], "records": pa.array([n], pa.int64())})

    return pages.mapInArrow(write, "path string, records long")


def read_archives(archives: DataFrame, folder: str, with_payload: bool = True) -> DataFrame:
    """One row per record of the archives in column ``path``: id, type, payload size and digest, refers_to, url, payload.

    Archives are read from front to back.  A record cut short, of a wrong length or
    with a wrong digest fails the job, naming the record.  A revisit has a NULL payload.
    """
    fields = [("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("payload_bytes", pa.int64()),
              ("payload_digest", pa.string()), ("refers_to", pa.int64())] + [("payload", pa.binary())] * with_payload
    kinds = "page_id long, url string, record_type string, payload_bytes long, payload_digest string, refers_to long"

    def number(urn: str | None) -> int | None:
        return int(urn[len("<urn:page:"):-1]) if urn else None

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = pafs.FileSystem.from_uri(folder if "://" in folder or folder.startswith("file:") else f"file://{folder}")
        rows, held = [], 0
        for batch in batches:
            for path in batch["path"].to_pylist():
                with store.open_input_stream(path, compression=None) as stream:
                    for record in members(stream):
                        headers, payload = parse_record(record)
                        kind = headers["WARC-Type"]
                        rows.append((number(headers["WARC-Record-ID"]), headers["WARC-Target-URI"], kind,
                                     int(headers["WARC-Payload-Length"]), digest_hex(headers["WARC-Payload-Digest"]),
                                     number(headers.get("WARC-Refers-To")), *[payload if kind == "response" else None] * with_payload))
                        held += len(payload) * with_payload
                        if len(rows) >= 10_000 or held > 16 * CHUNK:
                            yield table(rows)
                            rows, held = [], 0
        yield table(rows)

    def table(rows) -> pa.RecordBatch:
        columns = list(zip(*rows)) or [[]] * len(fields)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, (_, t) in zip(columns, fields)], [n for n, _ in fields])

    return archives.select("path").mapInArrow(read, kinds + ", payload binary" * with_payload)


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page and list the records read back from the archives.

    NULL pages are stored with an empty payload; pages under 1000 bytes are always
    stored in full.
    """
    folder = run_dir(spark, "warc")
    archives = stored(write_archives(mark_revisits(read_corpus(spark, data_dir, "pages")), folder), "warc-list")
    records = read_archives(archives.repartition(max(1, archives.count())), folder, with_payload=False)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
