"""Web pages in WARC files, with a two-level capture index.

Archives are written by Spark itself: a record is a row of text that the writer ends with the two line breaks
which close a WARC record. Reading returns every record's headers, block and byte range. The index holds one
line per capture, sorted by reversed host name, in compressed blocks; a sparse directory holds each block's
first key. A lookup binary-searches the directory, opens the blocks that can hold the key, and reads only the byte ranges
they name.
"""

from __future__ import annotations

import hashlib
import json
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellmetrics.llm.components import sized_for_join
from wellmetrics.sources.storage import saved

END = "\r\n\r\n"
#: Payloads of at least this many bytes are stored once; later copies refer to the first.
SHARED_FROM_BYTES = 100
#: Rows per archive file and captures per index block.
RECORDS_PER_FILE = 4_000
CAPTURES_PER_BLOCK = 3_000

_RECORD = (
    "offset long, length long, record_type string, page_id long, url string, refers_to long, payload_digest string, "
    "payload_bytes long, block binary"
)


def write_archives(pages: DataFrame, path: str) -> None:
    """Writes one WARC record for each row of ``pages(page_id, url, html)`` below the new folder ``path``.

    The payload is the HTML in UTF-8, empty for null. Of records with equal payloads of at least
    ``SHARED_FROM_BYTES`` bytes, the one with the smallest page id is a response and the others are
    revisits of it, without a block; all shorter ones are responses. Line breaks in addresses are dropped.
    """
    rows = pages.select(
        "page_id",
        F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]", "").alias("url"),
        F.coalesce("html", F.lit("")).alias("html"),
    )
    rows = rows.withColumns({"digest": F.sha2("html", 256), "bytes": F.octet_length("html")})
    long = rows.where(F.col("bytes") >= SHARED_FROM_BYTES)
    copies = long.groupBy("digest").agg(F.min("page_id").alias("original"), F.count("*").alias("n")).where("n > 1")
    copies = saved(copies.select("digest", "original"))
    # Most payloads are unique, so only their digests and ids meet the copies; the texts stay where they are.
    repeated = long.select("digest", "page_id").join(sized_for_join(copies), "digest").where("page_id > original")
    repeated = saved(repeated.select("page_id", "digest", "original").distinct())
    rows = rows.join(sized_for_join(repeated), ["page_id", "digest"], "left")
    revisit = F.col("original").isNotNull()
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    header = F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">"))),
        line("WARC-Target-URI", F.col("url")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
        line("Payload-Length", F.col("bytes").cast("string")),
        F.when(revisit, line("WARC-Refers-To", F.concat(F.lit("<urn:page:"), F.col("original").cast("string"), F.lit(">")))).otherwise(""),
        line("Content-Type", F.lit("text/html")),
        line("Content-Length", F.when(revisit, "0").otherwise(F.col("bytes").cast("string"))),
        F.lit("\r\n"),
    )
    record = F.concat(header, F.when(revisit, "").otherwise(F.col("html")))
    writer = rows.select(record.alias("value")).write.option("lineSep", END)
    writer.option("maxRecordsPerFile", RECORDS_PER_FILE).text(path)


def _page(identifier: str) -> int | None:
    """The page id in ``<urn:page:ID>``, or None."""
    return int(identifier[10:-1]) if len(identifier) > 11 else None


def parse_records(data: bytes, start: int = 0) -> Iterator[dict]:
    """The records of an archive, or of a part of it that begins with a record at offset ``start``."""
    at = 0
    while at < len(data):
        head = data.index(END.encode(), at)
        lines = data[at:head].decode("utf-8").split("\r\n")[1:]
        fields = dict(line.split(": ", 1) for line in lines)
        block = data[head + 4 : head + 4 + int(fields["Content-Length"])]
        digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
        if fields["WARC-Type"] == "response" and hashlib.sha256(block).hexdigest() != digest:
            raise ValueError(f"damaged record at byte {start + at}")
        after = head + 4 + len(block) + 4
        yield {
            "offset": start + at,
            "length": after - at,
            "record_type": fields["WARC-Type"],
            "page_id": _page(fields["WARC-Record-ID"]),
            "url": fields["WARC-Target-URI"],
            "refers_to": _page(fields.get("WARC-Refers-To", "")),
            "payload_digest": digest,
            "payload_bytes": int(fields["Payload-Length"]),
            "block": block,
        }
        at = after


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the archives in the folder ``path``: its file, byte range, headers and block."""
    files = spark.read.format("binaryFile").load(path).where("length > 0").select("path", "content")
    names = [part.strip().split(" ")[0] for part in _RECORD.split(",")]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary()]

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def packed(path: str, rows: list[dict]) -> pa.RecordBatch:
            columns = [pa.array([r[n] for r in rows], k) for n, k in zip(names, kinds, strict=True)]
            return pa.RecordBatch.from_arrays([pa.array([path] * len(rows), pa.string()), *columns], ["path", *names])

        for batch in batches:
            for path, content in zip(*batch.columns, strict=True):
                rows = []
                for record in parse_records(content.as_py()):
                    rows.append(record)
                    if len(rows) == 500:
                        yield packed(path.as_py(), rows)
                        rows = []
                yield packed(path.as_py(), rows)

    return files.mapInArrow(parse, f"path string, {_RECORD}")


def capture_key(url: str) -> str:
    """Host names reversed, then port, path and query: ``http://www.a.org/b?c`` gives ``org,a,www)/b?c``.

    Captures of one site, and of its subdomains, are thereby neighbours. An address that cannot be parsed is
    its own key.
    """
    try:
        parts = urlsplit(url.strip())
        host, port = (parts.hostname or "").rstrip("."), f":{parts.port}" if parts.port else ""
    except ValueError:
        return url
    query = f"?{parts.query}" if parts.query else ""
    return f"{','.join(reversed(host.split('.')))}{port}){parts.path or '/'}{query}"


_CAPTURE = (
    "page_id long, url string, file string, offset long, length long, record_type string, refers_to long, "
    "payload_digest string, payload_bytes long"
)
_CAPTURE_FIELDS = [part.strip().split(" ")[0] for part in _CAPTURE.split(",")]


def write_index(records: DataFrame, path: str) -> None:
    """Indexes archive records below the new folder ``path``.

    ``blocks`` holds the captures as compressed JSON lines sorted by key; ``directory`` the first and last key of
    each block. Keys are ordered across the whole table, and one key's captures may span several blocks.
    """

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.to_pylist()
            keys = [capture_key(r["url"]) for r in rows]
            lines = [json.dumps([r[f] for f in _CAPTURE_FIELDS], ensure_ascii=False) for r in rows]
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.string()), pa.array(lines, pa.string())], ["key", "line"])

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def packed(rows: list[tuple[str, str]]) -> pa.RecordBatch:
            body = zlib.compress("\n".join(f"{line}\t{key}" for key, line in rows).encode())
            columns = [pa.array([v]) for v in (rows[0][0], rows[-1][0], body)]
            return pa.RecordBatch.from_arrays(columns, ["first_key", "last_key", "body"])

        rows: list[tuple[str, str]] = []
        for batch in batches:
            rows += zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True)
            while len(rows) >= CAPTURES_PER_BLOCK:
                yield packed(rows[:CAPTURES_PER_BLOCK])
                rows = rows[CAPTURES_PER_BLOCK:]
        if rows:
            yield packed(rows)

    captures = records.withColumnRenamed("path", "file").select(*_CAPTURE_FIELDS)
    # Saved, since a sort reads its input twice: to find the ranges, and to deal the rows to them.
    ordered = saved(captures.mapInArrow(keyed, "key string, line string")).orderBy("key", "line")
    packed = ordered.mapInArrow(blocks, "first_key string, last_key string, body binary")
    packed.withColumn("block_id", F.monotonically_increasing_id()).write.parquet(f"{path}/blocks")
    written = records.sparkSession.read.parquet(f"{path}/blocks")
    written.select("first_key", "last_key", "block_id").write.parquet(f"{path}/directory")


def _captures(body: bytes) -> list[tuple[str, dict]]:
    """Keys and captures of a block, in key order."""
    lines = [line.split("\t", 1) for line in zlib.decompress(body).decode().split("\n")]
    return [(key, dict(zip(_CAPTURE_FIELDS, json.loads(line), strict=True))) for line, key in lines]


def indexed_captures(spark: SparkSession, path: str) -> DataFrame:
    """All captures of an index, read from its blocks."""

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for body in batch.column(0):
                rows = [capture for _, capture in _captures(body.as_py())]
                columns = [pa.array([r[f] for r in rows], pa.string() if f in text else pa.int64()) for f in _CAPTURE_FIELDS]
                yield pa.RecordBatch.from_arrays(columns, _CAPTURE_FIELDS)

    text = {"url", "file", "record_type", "payload_digest"}
    return spark.read.parquet(f"{path}/blocks").select("body").mapInArrow(unpack, _CAPTURE)


class CaptureIndex:
    """Looks up addresses: the sparse directory is held in memory, everything else is read when needed."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        rows = spark.read.parquet(f"{path}/directory").orderBy("first_key", "last_key").collect()
        self.first, self.last = [r["first_key"] for r in rows], [r["last_key"] for r in rows]
        self.ids = [r["block_id"] for r in rows]

    def find(self, url: str) -> list[dict]:
        """The captures of an address, oldest page id first."""
        key = capture_key(url)
        low, high = bisect_left(self.last, key), bisect_right(self.first, key)
        if low >= high:
            return []
        blocks = self.spark.read.parquet(f"{self.path}/blocks").where(F.col("block_id").isin(self.ids[low:high]))
        found = []
        for row in blocks.select("body").collect():
            captures = _captures(bytes(row["body"]))
            start = bisect_left(captures, key, key=lambda c: c[0])
            found += [c for k, c in captures[start : bisect_right(captures, key, key=lambda c: c[0])]]
        return sorted(found, key=lambda c: (c["page_id"] is None, c["page_id"]))

    def payload(self, capture: dict) -> bytes:
        """The payload of a response, by a read of its byte range alone."""
        jvm = self.spark._jvm
        path = jvm.org.apache.hadoop.fs.Path(capture["file"])
        stream = path.getFileSystem(self.spark._jsc.hadoopConfiguration()).open(path)
        try:
            stream.seek(capture["offset"])
            data = bytes(jvm.org.apache.commons.io.IOUtils.toByteArray(stream, capture["length"]))
        finally:
            stream.close()
        return next(parse_records(data, capture["offset"]))["block"]
