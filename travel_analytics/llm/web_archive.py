"""Write web pages as WARC archives and make every record readable on its own.

A writer that gzips a whole file as one stream leaves records that can only be reached
by inflating all before them. The normaliser inflates such a file once, from front to
back, writes every record again as a gzip member of its own, and puts the members'
offsets into an index beside the file. Readers then fetch single records.
"""

from __future__ import annotations

import gzip
import hashlib
import json
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from travel_analytics.llm.stages import stored

LEAST_REVISIT_BYTES = 100
READ_BYTES = 1 << 20
INDEX = ".index.jsonl"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def opened(path: str) -> tuple[fs.FileSystem, str]:
    """The file system that holds a path or URI, and the path within it; Spark's names for S3 are known, too."""
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", path))


def with_revisits(pages: DataFrame) -> DataFrame:
    """(page_id, url, payload, digest, refers_to): what each record holds, and the page it only revisits."""
    payload = F.coalesce(F.encode(F.col("html"), "UTF-8"), F.lit(b""))
    full = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.sha2("payload", 256))
    sums = full.select("page_id", "digest", F.length("payload").alias("bytes")).where(F.col("bytes") >= LEAST_REVISIT_BYTES)
    # Grouping by length too has Spark deal the rows anew for the join, where it can split a frequent page.
    firsts = sums.groupBy("digest", "bytes").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    again = sums.join(firsts.select("digest", "refers_to"), "digest").where("page_id <> refers_to").select("page_id", "digest", "refers_to").distinct()
    return full.join(again, ["page_id", "digest"], "left")


def record(page_id: int, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record; a revisit keeps the payload's HTTP header and drops the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{page_id}>", f"WARC-Date: {date}"]
    if url:
        lines.append("WARC-Target-URI: " + "".join(url.split()))
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {PROFILE}"]
    lines += [f"WARC-Payload-Digest: sha256:{digest}", "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def header(data: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in data.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def write_streams(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write one archive per task into ``folder``, each a single gzip stream; returns their paths."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A repeated attempt writes its own file; only the successful one's path is returned.
        path = f"{folder}/pages-{TaskContext.get().taskAttemptId():08d}.warc.gz"
        system, place = opened(path)
        system.create_dir(place.rsplit("/", 1)[0], recursive=True)
        with system.open_output_stream(place, compression=None) as raw, gzip.GzipFile(fileobj=raw, mode="wb", compresslevel=6, mtime=0) as out:
            for batch in batches:
                for row in zip(*(batch.column(c) for c in ("page_id", "url", "payload", "digest", "refers_to")), strict=True):
                    out.write(record(*(x.as_py() for x in row), date))
        yield pa.RecordBatch.from_arrays([pa.array([path])], names=["path"])

    return stored(pages.mapInArrow(run, "path string"))


def records(raw) -> Iterator[bytes]:
    """The records of a gzipped archive, one or many members, inflated once and held one at a time."""
    inflate, held, need = zlib.decompressobj(31), bytearray(), None
    while packed := raw.read(READ_BYTES):
        while packed:
            held += inflate.decompress(packed)
            packed = inflate.unused_data
            if inflate.eof:
                inflate = zlib.decompressobj(31)
        begin = 0
        while True:
            if need is None and (end := held.find(b"\r\n\r\n", begin)) >= 0:
                need = end - begin + 8 + int(header(bytes(held[begin:end]))["content-length"])
            if need is None or len(held) - begin < need:
                break
            yield bytes(held[begin : begin + need])
            begin, need = begin + need, None
        del held[:begin]
    if held:
        raise ValueError("the archive ends inside a record")


def normalise(archives: DataFrame) -> DataFrame:
    """Rewrite each archive of ``archives`` (path) with one gzip member per record; returns the new paths.

    The index beside a new archive has one JSON line per record: id, offset, length.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("path").to_pylist():
                new = f"{path.removesuffix('.warc.gz')}-records-{TaskContext.get().taskAttemptId():08d}.warc.gz"
                (system, source), (_, target) = opened(path), opened(new)
                offset = 0
                with system.open_input_file(source) as raw, system.open_output_stream(target, compression=None) as out, system.open_output_stream(target + INDEX) as index:
                    for one in records(raw):
                        member = gzip.compress(one, 6, mtime=0)
                        out.write(member)
                        name = header(one[: one.index(b"\r\n\r\n")])["warc-record-id"]
                        index.write(json.dumps({"id": name, "offset": offset, "length": len(member)}).encode() + b"\n")
                        offset += len(member)
                yield pa.RecordBatch.from_arrays([pa.array([new])], names=["path"])

    # A task for each archive, which the stored result keeps for its readers.
    return stored(archives.repartitionByRange(max(1, archives.count()), "path").mapInArrow(run, "path string"))


def read_records(archives: DataFrame) -> DataFrame:
    """Every record, fetched by the index beside its archive.

    Returns page_id, url, record_type, refers_to, payload (null for revisits),
    payload_bytes and payload_digest (SHA-256), both of the full payload.
    """

    def number(name: str | None) -> int | None:
        return int(name.strip("<>").rpartition(":")[2]) if name else None

    names = ["page_id", "url", "record_type", "refers_to", "payload", "payload_bytes", "payload_digest"]
    types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary(), pa.int64(), pa.string()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("path").to_pylist():
                system, place = opened(path)
                with system.open_input_stream(place + INDEX) as index:
                    entries = [json.loads(line) for line in index.read().splitlines()]
                with system.open_input_file(place) as raw:
                    for a in range(0, len(entries), 200):
                        rows = []
                        for entry in entries[a : a + 200]:
                            top, _, block = gzip.decompress(raw.read_at(entry["length"], entry["offset"])).partition(b"\r\n\r\n")
                            fields, (http, _, payload) = header(top), block[:-4].partition(b"\r\n\r\n")
                            full = fields["warc-type"] == "response"
                            digest = hashlib.sha256(payload).hexdigest() if full else fields["warc-payload-digest"].removeprefix("sha256:")
                            size = len(payload) if full else int(header(http)["content-length"])
                            rows.append((number(fields["warc-record-id"]), fields.get("warc-target-uri"), fields["warc-type"], number(fields.get("warc-refers-to")), payload if full else None, size, digest))
                        yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows, strict=True), types, strict=True)], names=names)

    return archives.mapInArrow(run, "page_id long, url string, record_type string, refers_to long, payload binary, payload_bytes long, payload_digest string")


def archive(pages: DataFrame, folder: str) -> DataFrame:
    """Archive ``pages`` (page_id, url, html) in ``folder`` and return the paths of the normalised files.

    Of pages with equal payloads of LEAST_REVISIT_BYTES bytes or more, the one with the
    least page_id is a full response and the others revisit it. A null html is an empty
    payload. Rows without a page_id cannot be named and are left out, as are other columns.
    Rows that repeat a page_id have a record each.
    """
    return normalise(write_streams(with_revisits(pages.where("page_id is not null")), folder))
