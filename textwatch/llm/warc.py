"""Deterministic sharded WARC writer and reader.

Pages are sorted by id and dealt into ranges of about equal size, whose bounds depend on the
pages alone. Each range is written to its own archives; a new one starts once the compressed
file reaches the size limit. Headers and digests are made anew from the payloads. Of pages with
equal payloads, the one with the largest id holds the payload, and the others refer to it.

A file is written under a temporary name and then renamed, and only the manifest, written last,
makes it part of the collection. A repeated task writes the same bytes to the same names, so a
lost executor leaves at most temporary files that no reader looks at.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, functions as F

from textwatch.llm.storage import stored

#: Archives are closed once they have this many compressed bytes.
FILE_BYTES = 16 * 2**20
#: Payload bytes of one range, about; its pages are written by one task, to several archives.
RANGE_BYTES = 256 * 2**20
#: The bounds of the ranges are quantiles of so many ids, drawn by hash.
BOUND_SAMPLE = 20_000
#: Records carry a fixed date, so that equal pages make equal archives.
DATE = "1970-01-01T00:00:00Z"

MANIFEST = "file string, n_records long, n_bytes long, sha256 string"
RECORDS = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long"


def payload_digest(payload: bytes) -> str:
    """Bare base32 SHA-1 of a payload."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_bytes(page_id: int, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One WARC record: a response with its payload, or a revisit that refers to one."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    target = "".join((url or "").split())
    headers = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{page_id}>",
        f"WARC-Date: {DATE}",
        *([f"WARC-Target-URI: {target}"] if target else []),
        f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
        f"WARC-Block-Digest: sha1:{payload_digest(block)}",
    ]
    if refers_to is not None:
        headers += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: <urn:page:{refers_to}>"]
    headers += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(headers).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def read_records(file) -> Iterator[tuple[dict[str, str], bytes]]:
    """(headers, block) of every record of an open, compressed archive, one at a time."""
    with gzip.open(file) as stream:
        while line := stream.readline():
            if not line.strip():
                continue
            headers = {}
            while (line := stream.readline()).strip():
                name, _, value = line.decode().partition(":")
                headers[name.lower()] = value.strip()
            yield headers, stream.read(int(headers["content-length"]))


class _Archives:
    """Writes the archives of one range, closing each at the size limit."""

    def __init__(self, folder: str, number: int):
        self.store, self.folder = fs.FileSystem.from_uri(folder)
        self.number, self.count, self.file = number, 0, None

    def write(self, record: bytes) -> Iterator[tuple]:
        if self.file is None:
            self.name = f"pages-{self.number:06d}-{self.count:04d}.warc.gz"
            self.temporary = f"{self.folder}/.{self.name}.{uuid.uuid4().hex}"
            self.file = self.store.open_output_stream(self.temporary, compression=None)
            self.records, self.bytes, self.sha = 0, 0, hashlib.sha256()
        packed = gzip.compress(record, 6, mtime=0)
        self.file.write(packed)
        self.sha.update(packed)
        self.records, self.bytes = self.records + 1, self.bytes + len(packed)
        if self.bytes >= FILE_BYTES:
            yield self.close()

    def close(self) -> tuple:
        self.file.close()
        self.store.move(self.temporary, f"{self.folder}/{self.name}")
        self.file, self.count = None, self.count + 1
        return self.name, self.records, self.bytes, self.sha.hexdigest()


def _writer(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archives, done, current, responses = None, [], None, {}
        for batch in batches:
            for row in zip(*(batch.column(n) for n in ("range", "page_id", "url", "html", "response_id"))):
                number, page_id, url, html, response_id = (x.as_py() for x in row)
                if page_id != current:
                    current, responses = page_id, {}
                if html is None:  # Which page responds to this one's digest; such entries come first.
                    responses[url] = response_id
                    continue
                if archives is None or archives.number != number:
                    if archives is not None and archives.file is not None:
                        done.append(archives.close())
                    archives = _Archives(folder, number)
                digest = hashlib.sha1(html).hexdigest()
                done += archives.write(record_bytes(page_id, url, html, responses[digest]))
                if responses[digest] is None:  # Further rows with this id and payload refer to the first.
                    responses[digest] = page_id
        if archives is not None and archives.file is not None:
            done.append(archives.close())
        names = ["file", "n_records", "n_bytes", "sha256"]
        columns = list(zip(*done)) or [()] * 4
        kinds = [pa.string(), pa.int64(), pa.int64(), pa.string()]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)

    return run


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write every row of ``pages`` (page_id, url, html) as a record; returns the manifest.

    ``folder`` is a new folder on storage that all executors share, as a path or URI. A null
    html is an empty payload. Pages without an id can't be named and raise an error.
    """
    spark = pages.sparkSession
    where = folder if "://" in folder or folder.startswith("file:") else f"file://{folder}"
    where = where.replace("file:/", "file:///", 1) if where.startswith("file:/") and not where.startswith("file://") else where
    store, path = fs.FileSystem.from_uri(where)
    store.create_dir(path, recursive=True)

    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    pages = pages.select(F.when(F.col("page_id").isNull(), F.raise_error(F.lit("a page has no page_id"))).otherwise(F.col("page_id")).alias("page_id"), "url", payload.alias("html"))
    named = stored(pages.select("page_id", F.sha1("html").alias("digest"), F.length("html").cast("long").alias("size")), "archives")
    latest = named.groupBy("digest").agg(F.max("page_id").alias("latest"))
    other = F.when(F.col("latest") != F.col("page_id"), F.col("latest"))
    responses = named.select("page_id", "digest").distinct().join(latest, "digest").select("page_id", F.col("digest").alias("url"), F.lit(None).cast("binary").alias("html"), other.alias("response_id"))

    ranges = max(1, -(-(named.agg(F.sum("size")).first()[0] or 0) // RANGE_BYTES))
    sample = named.select("page_id").distinct().orderBy(F.xxhash64("page_id"), "page_id").limit(BOUND_SAMPLE).toPandas()["page_id"].sort_values().tolist()
    bounds = sorted({sample[k * len(sample) // ranges] for k in range(1, ranges)}) if sample else []
    range_of = F.pandas_udf(lambda ids: ids.map(lambda i: bisect_right(bounds, i)).astype("int32"), "int")

    rows = pages.withColumn("response_id", F.lit(None).cast("long")).union(responses)
    rows = rows.withColumn("range", range_of("page_id")).repartition(4 * (len(bounds) + 1), "range").sortWithinPartitions("range", "page_id", F.col("html").isNotNull(), "html", "url")
    manifest = rows.select("range", "page_id", "url", "html", "response_id").mapInArrow(_writer(where), MANIFEST)
    manifest.write.parquet(f"{where}/manifest")
    return read_manifest(spark, where)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """The committed archives of a folder."""
    return spark.read.schema(MANIFEST).parquet(f"{folder}/manifest").withColumn("folder", F.lit(folder))


def read_archives(manifest: DataFrame) -> DataFrame:
    """One row per record of the archives that a manifest names, from the records' own headers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for folder, name in zip(batch.column("folder"), batch.column("file")):
                store, path = fs.FileSystem.from_uri(folder.as_py())
                rows = []
                with store.open_input_stream(f"{path}/{name}", compression=None) as file:
                    for headers, block in read_records(file):
                        size = next(int(x.split(b":")[1]) for x in block.split(b"\r\n\r\n", 1)[0].split(b"\r\n") if x.startswith(b"Content-Length"))
                        page, refers = (int(v.rsplit(":", 1)[1][:-1]) if (v := headers.get(k)) else None for k in ("warc-record-id", "warc-refers-to"))
                        rows.append((page, headers.get("warc-target-uri"), size, headers["warc-payload-digest"].removeprefix("sha1:"), headers["warc-type"], refers))
                kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64()]
                names = ["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to"]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

    files = manifest.select("folder", "file")
    # As many tasks as files; without a number, these few short rows would all go to one.
    return files.repartition(max(1, files.count()), "file").mapInArrow(run, RECORDS)
