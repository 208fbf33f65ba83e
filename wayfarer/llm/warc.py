"""Web archives of pages, written in order, in files of even size, the same on every run.

Pages are dealt into ranges of ids that hold similar amounts of html. A task writes its ranges sorted and
starts a new file when one is full. Files get their names only once they are complete, and a
manifest lists them. Readers take the manifest's files alone, so what a lost task leaves is never read.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from bisect import bisect
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer.llm.common import materialize
from wayfarer.session import ship_package

RANGE_BYTES = 32 << 20  # of html in a range of ids
FILE_BYTES = 64 << 20  # compressed, after which a file is full
MIN_SHARED = 1000  # bytes from which equal payloads are stored once
DATE = "1970-01-01T00:00:00Z"
CHUNK = 1 << 20
MANIFEST = "_manifest"


def _record(kind: str, page_id: int | None, number: int, url: str, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One record as a gzip member. A revisit keeps the HTTP headers of its page but not the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http + payload if kind == "response" else http
    headers = [
        "WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}:{digest}:{number}>", f"WARC-Date: {date}",
        f"WARC-Target-URI: {' '.join(url.split())}", f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(body)}",
    ]
    if kind == "response":
        headers.append(f"WARC-Block-Digest: sha1:{hashlib.sha1(body).hexdigest()}")
    else:
        headers += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: <urn:page:{refers_to}:{digest}:0>"]
    packer = zlib.compressobj(4, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(headers).encode() + b"\r\n\r\n" + body + b"\r\n\r\n") + packer.flush()


class _Files:
    """The archive files of one range, each renamed from a temporary name when it is complete."""

    def __init__(self, folder: str, shard: int, file_bytes: int):
        self.store, self.root = fs.FileSystem.from_uri(folder)
        self.shard, self.file_bytes, self.part, self.out = shard, file_bytes, 0, None
        self.done: list[tuple[str, int, int]] = []

    def write(self, record: bytes) -> None:
        if self.out is None:
            self.temporary = f"{self.root}/_temporary-{uuid.uuid4().hex}"
            self.out, self.bytes, self.records = self.store.open_output_stream(self.temporary, compression=None), 0, 0
        self.out.write(record)
        self.bytes += len(record)
        self.records += 1
        if self.bytes >= self.file_bytes:
            self.close()

    def close(self) -> None:
        if self.out is not None:
            self.out.close()
            name = f"pages-{self.shard:06d}-{self.part:04d}.warc.gz"
            self.store.move(self.temporary, f"{self.root}/{name}")
            self.done.append((name, self.records, self.bytes))
            self.part, self.out = self.part + 1, None


def _writer(folder: str, file_bytes: int, date: str) -> callable:
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come by range, id and digest; before pages with a shared payload comes the id that keeps it."""
        files, done, last, number, keeper = None, [], None, 0, None
        for batch in batches:
            for row in zip(*(batch[name] for name in ("shard", "page_id", "digest", "keeper", "url", "html"))):
                shard, page_id, digest, holds, url = (value.as_py() for value in row[:5])
                if files is None or shard != files.shard:
                    if files:
                        files.close()
                        done += files.done
                    files = _Files(folder, shard, file_bytes)
                if last != (page_id, digest):
                    last, number, keeper = (page_id, digest), 0, None
                if holds is not None:
                    keeper = holds
                    continue
                first = keeper is None or (page_id == keeper and number == 0)
                files.write(_record("response" if first else "revisit", page_id, number, url or "", row[5].as_py() or b"", digest, keeper, date))
                number += 1
        if files:
            files.close()
            done += files.done
        columns = zip(*done) if done else [[], [], []]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64(), pa.int64()))], names=["file", "records", "bytes"])

    return write


def _key() -> Column:
    """Text that orders rows by page_id, nulls first, then by digest."""
    number = F.lpad(F.hex(F.col("page_id").bitwiseXOR(F.lit(-(1 << 63)))), 16, "0")
    return F.concat(F.coalesce(number, F.lit("")), F.lit(" "), "digest")


def _bounds(payloads: DataFrame, range_bytes: int) -> list[str]:
    """The first keys of all ranges but the first, for ranges of about `range_bytes` whatever the ids."""
    # The order is fixed, so that sizes can be added up over its partitions.
    ordered = payloads.select(_key().alias("key"), "size").orderBy("key").checkpoint()
    sizes = {row["part"]: row["size"] for row in ordered.groupBy(F.spark_partition_id().alias("part")).agg(F.sum("size").alias("size")).collect()}
    before = dict(zip(sorted(sizes), accumulate((sizes[part] for part in sorted(sizes)), initial=0)))

    def starts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done, last = before.get(TaskContext.get().partitionId(), 0), -1
        for batch in batches:
            size = batch["size"].to_numpy().astype(np.int64)
            number = (done + np.cumsum(size) - size) // range_bytes
            new = np.flatnonzero(np.diff(number, prepend=last))
            yield pa.record_batch([number[new], batch["key"].take(pa.array(new))], ["number", "key"])
            if len(number):
                done, last = done + int(size.sum()), number[-1]

    found = ordered.mapInArrow(starts, "number long, key string").groupBy("number").agg(F.min("key").alias("key"))
    return sorted({row["key"] for row in found.collect()})[1:]


def write_archives(pages: DataFrame, folder: str, range_bytes: int = RANGE_BYTES, file_bytes: int = FILE_BYTES, date: str = DATE) -> DataFrame:
    """Write a record for every row of `pages` (page_id, url, html) to a new folder that all executors
    reach, and return the manifest: file, records, bytes.

    Of records with equal payloads of MIN_SHARED bytes or more, that with the largest page_id holds the
    payload and the others refer to it; of its own repeats, one does. A null html is an empty payload.
    Records without a page_id are written too, but none refers to them. Same rows, same files."""
    spark = pages.sparkSession
    ship_package(spark)
    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root)
    payload = F.coalesce(F.encode("html", "UTF-8"), F.lit(b""))
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), payload.alias("html")).withColumn("digest", F.sha1("html"))
    light = materialize(rows.select("page_id", "digest", F.octet_length("html").alias("size")), "payloads")

    bounds = _bounds(light, range_bytes)
    shard = F.arrow_udf(lambda keys: pa.array([bisect(bounds, key) for key in keys.to_pylist()], pa.int32()), "int")(_key())

    shared = (light.where(F.col("size") >= MIN_SHARED).groupBy("digest").agg(F.max("page_id").alias("keeper"), F.count("*").alias("n")).where("n > 1 and keeper is not null"))
    marks = light.select("page_id", "digest").distinct().join(shared, "digest")
    none = lambda kind: F.lit(None).cast(kind)
    together = (rows.select(shard.alias("shard"), "page_id", "digest", none("long").alias("keeper"), "url", "html")
                .union(marks.select(shard, "page_id", "digest", "keeper", none("string"), none("binary"))))
    written = (together.repartitionById(len(bounds) + 1, F.col("shard")).sortWithinPartitions("shard", "page_id", "digest", F.col("keeper").asc_nulls_last(), "url")
               .mapInArrow(_writer(folder, file_bytes, date), "file string, records long, bytes long"))
    written.write.parquet(f"{folder}/{MANIFEST}")
    return spark.read.parquet(f"{folder}/{MANIFEST}")


def _members(stream) -> Iterator[bytes]:
    """The records of an archive, unpacked one after the other."""
    unpacker, parts, data = zlib.decompressobj(31), [], b""
    while data := data or stream.read(CHUNK):
        parts.append(unpacker.decompress(data))
        data = unpacker.unused_data
        if unpacker.eof:
            yield b"".join(parts)
            unpacker, parts = zlib.decompressobj(31), []


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """All records of the files in the folder's manifest: page_id, url, record_type, payload_digest,
    payload_bytes, refers_to and payload (null for revisits). A payload that differs from its digest fails."""
    ship_package(spark)
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("payload_digest", pa.string()),
                        ("payload_bytes", pa.int64()), ("refers_to", pa.int64()), ("payload", pa.binary())])

    def parse(record: bytes) -> tuple:
        head, _, body = record.partition(b"\r\n\r\n")
        fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        http, _, payload = body[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
        digest, response = fields["WARC-Payload-Digest"].removeprefix("sha1:"), fields["WARC-Type"] == "response"
        if response and hashlib.sha1(payload).hexdigest() != digest:
            raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
        page = lambda name: int(fields[name].split(":")[2] or -1) if name in fields and fields[name].split(":")[2] else None
        size = int(dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:])["Content-Length"])
        return page("WARC-Record-ID"), fields["WARC-Target-URI"], fields["WARC-Type"], digest, size, page("WARC-Refers-To"), payload if response else None

    def load(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        pack = lambda rows: pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)
        for batch in batches:
            for name in batch["file"].to_pylist():
                rows, held = [], 0
                with store.open_input_stream(f"{root}/{name}", compression=None) as stream:
                    for record in _members(stream):
                        rows.append(parse(record))
                        held += len(record)
                        if held > 8 * CHUNK:
                            yield pack(rows)
                            rows, held = [], 0
                if rows:
                    yield pack(rows)

    files = spark.read.parquet(f"{folder}/{MANIFEST}").select("file")
    return files.repartition(max(files.count(), 1), "file").mapInArrow(load, "page_id long, url string, record_type string, payload_digest string, "
                                                                       "payload_bytes long, refers_to long, payload binary")
