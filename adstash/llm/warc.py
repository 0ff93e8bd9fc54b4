"""Web archives: captures written as WARC records and assembled again.

Each page becomes one transaction of three records: a response, and a request and a
metadata record that name it as concurrent.  Of pages with equal, long enough payloads
the one with the largest id is stored; the others become revisit records that refer to it.
Reading joins the three records through those identifiers into one nested row per capture.

Archives are gzip files of bounded record counts, written and read by Spark's own file
sources, so they can lie in any store that Spark reaches, and a lost executor's files are
written again.  A null payload is an empty one, a null address is left out.  Repeated rows
are captures of their own.  Other columns of the pages are not stored.  An empty table gives
an empty archive and no captures.
"""

from __future__ import annotations

import io
import zlib
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adstash.sources.workspace import Scratch, checkpoint_root

LINE = "\r\n"
#: Payloads under this many bytes are stored every time.
REVISIT_BYTES = 1000
RECORDS_PER_FILE = 6000
#: Stored payloads that others refer to are broadcast up to this number.
BROADCAST_PAYLOADS = 200_000
#: Bytes of payload that a reader gathers before it hands them on.
READ_BYTES = 8 << 20
HTTP = LINE.join(["HTTP/1.1 200 OK", "Content-Type: text/html; charset=utf-8", "", ""])

RECORD = (
    "type string, record_id string, concurrent_to string, refers_to string, target_uri string, "
    "date string, payload_digest string, fields map<string,string>, payload binary"
)


def _record(kind: str, record_id: Column, headers: dict[str, Column], content_type: str, block: Column) -> Column:
    """One record without the two line ends that close it; headers that are null are left out."""
    lines = [F.lit("WARC/1.0"), F.lit(f"WARC-Type: {kind}"), F.concat(F.lit("WARC-Record-ID: "), record_id)]
    lines += [F.concat(F.lit(f"{name}: "), value) for name, value in headers.items()]
    lines += [F.lit(f"Content-Type: {content_type}"), F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string"))]
    return F.concat(F.concat_ws(LINE, *lines), F.lit(LINE * 2), block)


def write_archives(
    pages: DataFrame, path: str, id_col: str = "page_id", uri: str = "url", payload: str = "html",
    date: str = "1970-01-01T00:00:00Z",
) -> None:
    """Write one capture per page as gzip WARC files in the new folder ``path``."""
    checkpoint_root(pages.sparkSession)
    address = F.regexp_replace(pages[uri], r"[\x00-\x20]", "%20")
    scratch = Scratch(pages.sparkSession)
    # Written once, so that records and the references to them see the same row numbers.
    pages = scratch.table(pages.select(
        pages[id_col].alias("id"), address.alias("uri"), F.monotonically_increasing_id().alias("row"),
        F.coalesce(pages[payload], F.lit("")).alias("payload"),
    ), "numbered-pages").withColumn("digest", F.sha1("payload")).withColumn("size", F.octet_length("payload"))
    capture = F.struct("id", "uri", "row")
    stored = (
        pages.where(F.col("size") >= REVISIT_BYTES)
        .groupBy("digest", "size")
        .agg(F.max(capture).alias("stored"), F.min(capture).alias("least"))
        .where("stored != least")
        .drop("least")
        .checkpoint()
    )
    if stored.count() <= BROADCAST_PAYLOADS:
        stored = F.broadcast(stored)
    pages = pages.join(stored, ["digest", "size"], "left")

    def record_id(kind: str, page: Column) -> Column:
        name = F.md5(F.concat_ws("\n", F.lit(kind), page["id"].cast("string"), page["uri"], page["row"].cast("string"), F.col("digest")))
        return F.regexp_replace(name, "(.{8})(.{4})(.{4})(.{4})(.{12})", "<urn:uuid:$1-$2-$3-$4-$5>")

    own = record_id("response", capture)
    revisits = F.col("stored").isNotNull() & (F.col("stored") != capture)
    common = {"WARC-Target-URI": F.col("uri"), "WARC-Date": F.lit(date)}
    digest = {"WARC-Payload-Digest": F.concat(F.lit("sha1:"), "digest")}
    profile = F.lit("http://netpreserve.org/warc/1.0/revisit/identical-payload-digest")
    refers = {"WARC-Profile": profile, "WARC-Refers-To": record_id("response", F.col("stored"))}
    http = "application/http; msgtype="
    fields = F.concat_ws(
        LINE,
        F.concat(F.lit("id: "), F.col("id").cast("string")),
        F.concat(F.lit("payloadLength: "), F.col("size").cast("string")),
        F.when(revisits, F.concat(F.lit("storedId: "), F.col("stored.id").cast("string"))),
    )
    records = F.array(
        F.when(revisits, _record("revisit", own, common | digest | refers, http + "response", F.lit(HTTP)))
        .otherwise(_record("response", own, common | digest, http + "response", F.concat(F.lit(HTTP), "payload"))),
        _record("request", record_id("request", capture), common | {"WARC-Concurrent-To": own}, http + "request",
                F.concat(F.lit("GET "), F.coalesce("uri", F.lit("/")), F.lit(" HTTP/1.1" + LINE * 2))),
        _record("metadata", record_id("metadata", capture), common | {"WARC-Concurrent-To": own},
                "application/warc-fields", fields),
    )
    pages.select(F.explode(records).alias("value")).write.option("lineSep", LINE * 2).option(
        "compression", "gzip"
    ).option("maxRecordsPerFile", RECORDS_PER_FILE).text(path)
    scratch.release()


class _Inflated(io.RawIOBase):
    """The plain content of gzip data, a piece at a time, over all its members."""

    def __init__(self, data: bytes):
        self.data, self.machine = data, zlib.decompressobj(31)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        while self.data:
            piece = self.machine.decompress(self.data, len(buffer))
            self.data = self.machine.unconsumed_tail
            if self.machine.eof:
                self.data, self.machine = self.machine.unused_data, zlib.decompressobj(31)
            if piece:
                buffer[: len(piece)] = piece
                return len(piece)
        piece = self.machine.decompress(b"", len(buffer))
        buffer[: len(piece)] = piece
        return len(piece)


def _header(stream: io.BufferedReader) -> dict[str, str]:
    """Named fields up to an empty line or the end; names in lower case."""
    named = {}
    while line := stream.readline().rstrip(b"\r\n"):
        name, _, value = line.decode("utf-8", "replace").partition(":")
        named[name.strip().lower()] = value.strip()
    return named


def parse_records(data: bytes) -> Iterator[tuple]:
    """The records of one gzip WARC file, in the order of ``RECORD``."""
    stream = io.BufferedReader(_Inflated(data), 1 << 16)
    while version := stream.readline():
        if not version.strip():
            continue
        if not version.startswith(b"WARC/"):
            raise ValueError(f"no WARC record starts with {version[:40]!r}")
        head = _header(stream)
        block = stream.read(int(head["content-length"]))
        kind, fields, payload = head["warc-type"], {}, None
        if kind == "metadata":
            fields = _header(io.BufferedReader(io.BytesIO(block)))
        elif kind == "response":
            payload = block.partition(b"\r\n\r\n")[2]
        get = lambda name: head.get(f"warc-{name}")
        yield (kind, get("record-id"), get("concurrent-to"), get("refers-to"), get("target-uri"), get("date"),
               get("payload-digest"), fields, payload)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the gzip WARC files in the folder ``path``."""
    names = [part.split()[0] for part in RECORD.split(", ")]

    def parse(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for data in batch["content"]:
                rows, size = [], 0
                for record in parse_records(data):
                    rows.append(record)
                    size += 500 + len(record[-1] or b"")
                    if size >= READ_BYTES:
                        yield pd.DataFrame(rows, columns=names)
                        rows, size = [], 0
                if rows:
                    yield pd.DataFrame(rows, columns=names)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path)
    return files.select("content").mapInPandas(parse, RECORD)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One nested row per capture: its response or revisit, its request and its metadata.

    ``response.payload_bytes`` and ``response.payload_sha1`` are measured on the stored
    payload and null for revisits.  A missing request or metadata record leaves a null.
    """
    concurrent = lambda kind, *columns: (
        records.where(F.col("type") == kind)
        .select(F.col("concurrent_to").alias("record_id"), F.struct("record_id", *columns).alias(kind))
        .dropDuplicates(["record_id"])
    )
    responses = (
        records.where(F.col("type").isin("response", "revisit"))
        .withColumn("payload_bytes", F.octet_length("payload").cast("long"))
        .withColumn("payload_sha1", F.sha1("payload"))
        .dropDuplicates(["record_id"])
    )
    return (
        responses.join(concurrent("request", "target_uri", "date"), "record_id", "left")
        .join(concurrent("metadata", "fields"), "record_id", "left")
        .select(
            "record_id",
            F.struct("type", "target_uri", "date", "refers_to", "payload_digest", "payload_bytes", "payload_sha1",
                     "payload").alias("response"),
            "request",
            "metadata",
        )
    )
