"""WARC archives: one gzip member per record, written by Spark tasks and read back record by record."""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.sources.tables import written

# Compressed bytes read at once; a member is decompressed as they come.
READ_BYTES = 1 << 20
_DATE = "1970-01-01T00:00:00Z"
_RECORD = "page_id long, url string, record_type string, refers_to long, payload_digest string, payload binary"


class WarcError(ValueError):
    """An archive breaks the format, or a payload does not match its digest."""


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _line(value: str) -> str:
    """A header value on one line."""
    return " ".join(value.split())


def record(page_id: int | None, url: str | None, payload: bytes, response: int | None) -> bytes:
    """One record as a gzip member; a revisit names the response and has no payload of its own."""
    headers = ["WARC/1.1", f"WARC-Type: {'response' if response is None else 'revisit'}", f"WARC-Date: {_DATE}",
               f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
               f"WARC-Payload-Digest: sha1:{_digest(payload)}", "Content-Type: text/html; charset=utf-8"]
    if url is not None:
        headers.append(f"WARC-Target-URI: {_line(url)}")
    if response is not None:
        headers += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                    f"WARC-Refers-To: <urn:page:{response}>"]
        payload = b""
    headers.append(f"Content-Length: {len(payload)}")
    pack = zlib.compressobj(6, wbits=31)
    return pack.compress("\r\n".join(headers).encode() + b"\r\n\r\n" + payload + b"\r\n\r\n") + pack.flush()


def members(stream) -> Iterator[bytes]:
    """The decompressed gzip members of a stream, one after the other."""
    data = stream.read(READ_BYTES)
    while data:
        unpack, parts = zlib.decompressobj(wbits=31), []
        while not unpack.eof:
            if not data:
                raise WarcError("the archive ends inside a record")
            parts.append(unpack.decompress(data))
            data = unpack.unused_data if unpack.eof else stream.read(READ_BYTES)
        yield b"".join(parts)
        data = data or stream.read(READ_BYTES)


def parse(member: bytes) -> tuple:
    """The fields of one record, its payload framed by Content-Length and checked against its digest."""
    head, found, rest = member.partition(b"\r\n\r\n")
    version, *lines = head.decode().split("\r\n")
    headers = {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
    size = int(headers.get("content-length", -1))
    if not found or not version.startswith("WARC/") or size < 0 or rest[size:] != b"\r\n\r\n":
        raise WarcError("a record is not framed by its Content-Length")
    kind, digest, payload = headers["warc-type"], headers["warc-payload-digest"].removeprefix("sha1:"), rest[:size]
    if kind == "response" and _digest(payload) != digest:
        raise WarcError(f"the payload of {headers['warc-record-id']} does not match its digest")
    page = lambda name: int(x) if (x := headers.get(name, "").removeprefix("<urn:page:").removesuffix(">")) else None
    return (page("warc-record-id"), headers.get("warc-target-uri"), kind, page("warc-refers-to"), digest,
            payload if kind == "response" else None)


def write_warc(pages: DataFrame, folder: str, least_bytes: int = 0) -> DataFrame:
    """Archive every page under ``folder``, one file per task, and return the files' ``path`` and ``records``.

    ``pages`` has ``page_id``, ``url`` and ``html``; other columns are ignored. Null
    html is an empty payload. Of pages with equal payloads of at least
    ``least_bytes``, the one with the largest id is the response and the others
    refer to it; rows that repeat an id and a payload are all responses, and so are
    pages with a null id. ``folder`` must be reachable from every executor; a task that runs again
    writes a new file, and only files named in the result belong to the archive.
    """
    page = pages.select(F.col("page_id").cast("long").alias("page_id"), "url",
                        F.coalesce("html", F.lit("")).alias("html"))
    digests = page.where("page_id is not null").where(F.octet_length("html") >= least_bytes) \
        .select("page_id", F.unhex(F.sha2("html", 256)).alias("digest"))
    latest = digests.groupBy("digest").agg(F.max("page_id").alias("response"), F.count("*").alias("n")).where("n > 1")
    revisits = (digests.join(latest.drop("n"), "digest").where("page_id < response")
                .select("page_id", "digest", "response").distinct())
    marked = page.withColumn("digest", F.unhex(F.sha2("html", 256))).join(revisits, ["page_id", "digest"], "left") \
        .select("page_id", "url", "html", "response")

    def run(batches):
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        path, n = f"{root}/pages-{uuid.uuid4().hex}.warc.gz", 0
        with store.open_output_stream(path, compression=None) as out:
            for batch in batches:
                for row in zip(*batch.columns, strict=True):
                    page_id, url, html, response = (x.as_py() for x in row)
                    out.write(record(page_id, url, html.encode(), response))
                    n += 1
        if n:
            yield pa.RecordBatch.from_pydict({"path": [path.rsplit("/", 1)[1]], "records": [n]})

    return marked.mapInArrow(run, "path string, records long")


def read_warc(files: DataFrame, folder: str) -> DataFrame:
    """Read the archives named by ``path`` under ``folder``, each in one sequential pass.

    Returns ``page_id, url, record_type, refers_to, payload_digest, payload``;
    a revisit's payload is null. A damaged record raises ``WarcError``.
    """
    names = [f.split()[0] for f in _RECORD.split(", ")]
    kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.binary()]

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)],
                                          names=names)

    def run(batches):
        store, root = fs.FileSystem.from_uri(folder)
        for path in (p for b in batches for p in b.column("path").to_pylist()):
            rows, held = [], 0
            with store.open_input_stream(f"{root}/{path}", compression=None) as stream:
                for member in members(stream):
                    rows.append(parse(member))
                    held += len(member)
                    if held > 4 << 20:
                        yield batch(rows)
                        rows, held = [], 0
            if rows:
                yield batch(rows)

    return files.select("path").mapInArrow(run, _RECORD)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Add ``payload_bytes``, the size of the full payload; a revisit takes it from the response it refers to."""
    # Written, so that archives are read once and the join knows the true size of its sides.
    sized = written(records.withColumn("payload_bytes", F.octet_length("payload").cast("long")).drop("payload"), "records")
    revisits = sized.where("record_type = 'revisit'").drop("payload_bytes")
    sizes = sized.where("record_type = 'response' and page_id is not null") \
        .groupBy(F.col("page_id").alias("refers_to"), "payload_digest").agg(F.first("payload_bytes").alias("payload_bytes"))
    return sized.where("record_type = 'response'").unionByName(revisits.join(sizes, ["refers_to", "payload_digest"], "left"))
