"""WARC archives of crawled pages, with repeated payloads stored once as revisit records."""

from __future__ import annotations

import hashlib
import struct
import zlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from obsflow.llm.frames import prepare, written

# Payloads under this size are stored again: a revisit record would save nothing.
MIN_REVISIT = 1000
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = ("page_id bigint, url string, record_id string, record_type string, payload_digest string, "
           "payload_bytes bigint, refers_to_record string, payload binary")
# Every gzip member has this comment in its header, by which Spark finds where records begin.
# Compressed text never shows up as it was written, so no payload can hold it.
COMMENT = "\x01\x02warc record\x02\x01\0"
GZIP = b"\x1f\x8b\x08\x10\0\0\0\0\0\xff" + COMMENT.encode()
EMPTY_MEMBER = b"\x1f\x8b\x08\0\0\0\0\0\0\xff\x03\0" + bytes(8)


def resolve_revisits(headers: DataFrame, min_revisit: int = MIN_REVISIT) -> DataFrame:
    """Add ``refers_to``: for a repeated payload, the largest page id with that digest; null
    for that page itself and for payloads under ``min_revisit`` bytes.

    Only headers are shuffled. Digests are counted with partial aggregates, and only those
    found more than once are joined back.
    """
    large = headers.where(F.col("payload_bytes") >= min_revisit)
    originals = large.groupBy("payload_digest").agg(
        F.max("page_id").alias("original"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    revisit = (F.col("payload_bytes") >= min_revisit) & ~F.col("page_id").eqNullSafe(F.col("original"))
    return headers.join(originals, "payload_digest", "left").withColumn(
        "refers_to", F.when(revisit, F.col("original"))).drop("original")


def _record_id(name: Column) -> Column:
    """A URN made from a record's name, the same in every run."""
    h = F.md5(name)
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *[F.substring(h, a, n) for a, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]), F.lit(">"))


def _page_name(page_id: Column) -> Column:
    return F.concat(F.lit("page:"), page_id.cast("string"))


def compress(record: bytes) -> bytes:
    """The record as a gzip member of its own; its last byte is always 0."""
    packer = zlib.compressobj(wbits=-15)
    member = GZIP + packer.compress(record) + packer.flush() + struct.pack("<II", zlib.crc32(record), len(record) & 0xFFFFFFFF)
    return member if member[-1] == 0 else member + EMPTY_MEMBER


def write_archives(pages: DataFrame, path: str, date: str, page_id: str = "page_id", url: str = "url",
                   html: str = "html", min_revisit: int = MIN_REVISIT) -> None:
    """Write one record for each page to WARC files, compressed with gzip, in the new folder ``path``.

    The payload is the page in UTF-8, nothing for a null page. Of pages with equal payloads
    the one with the largest id is stored as a response, the others as revisits of it, with
    headers of their own. ``date`` (ISO 8601, UTC) is the capture time of every record. Pages
    without an id get a record id made from address and payload. Repeated rows give repeated
    records. Each record is a gzip member, so readers can begin at any of them.
    """
    prepare(pages.sparkSession)
    source = pages.select(F.col(page_id).cast("bigint").alias("page_id"), F.col(url).cast("string").alias("url"),
                          F.coalesce(F.col(html).cast("string"), F.lit("")).alias("payload"))
    digest = F.sha1(F.col("payload").cast("binary"))
    headers = source.select("page_id", digest.alias("payload_digest"),
                            F.octet_length("payload").cast("bigint").alias("payload_bytes")).distinct()
    revisits = resolve_revisits(headers, min_revisit).where("refers_to is not null").select(
        F.col("page_id").alias("__page"), F.col("payload_digest").alias("__digest"), "refers_to")
    rows = source.withColumn("digest", digest)
    rows = rows.join(revisits, (F.col("digest") == F.col("__digest")) & F.col("page_id").eqNullSafe(F.col("__page")), "left")

    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    is_revisit = F.col("refers_to").isNotNull()
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.octet_length("payload").cast("string"), F.lit("\r\n\r\n"))
    block = F.when(is_revisit, http).otherwise(F.concat(http, F.col("payload")))
    # An address with white space or control characters would break the header.
    target = F.regexp_replace(F.coalesce("url", F.lit("")), "[\\s\\p{Cntrl}]", "%20")
    nameless = F.concat_ws(":", F.lit("content"), F.coalesce("url", F.lit("")), "digest")
    record = F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.when(is_revisit, F.lit("revisit")).otherwise(F.lit("response"))),
        line("WARC-Record-ID", _record_id(F.coalesce(_page_name(F.col("page_id")), nameless))),
        line("WARC-Date", F.lit(date)),
        line("WARC-Target-URI", target),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        F.coalesce(line("Page-ID", F.col("page_id").cast("string")), F.lit("")),
        F.when(is_revisit, F.concat(line("WARC-Profile", F.lit(PROFILE)),
                                    line("WARC-Refers-To", _record_id(_page_name(F.col("refers_to")))))).otherwise(F.lit("")),
        line("Content-Type", F.lit("application/http; msgtype=response")),
        line("Content-Length", F.octet_length(block).cast("string")),
        F.lit("\r\n"), block, F.lit("\r\n\r\n"))

    def members(batches):
        for batch in batches:
            # Spark writes the last byte, as a line end.
            yield pa.RecordBatch.from_arrays(
                [pa.array([compress(r)[:-1] for r in _bytes(batch.column(0))], pa.binary())], names=["value"])

    packed = rows.select(record.alias("value")).mapInArrow(members, "value binary")
    packed.select(F.col("value").cast("string")).write.option("lineSep", "\0").text(path)


def _bytes(column: pa.Array):
    """Values of a text or binary column, one at a time."""
    return (v.as_py() for v in column.cast(pa.binary()))


def parse(member: bytes):
    """Values of ``RECORDS`` from a compressed record without its gzip header; the payload is
    measured and hashed. None if it can't be decompressed or lacks WARC headers."""
    try:
        record = zlib.decompressobj(-15).decompress(member)
        head, _, block = record.partition(b"\r\n\r\n")
        fields = {}
        for line in head.decode("utf-8", "replace").split("\r\n")[1:]:
            name, _, value = line.partition(":")
            fields[name.lower()] = value.strip()
        payload = block[: int(fields["content-length"])].partition(b"\r\n\r\n")[2]
        page = fields.get("page-id")
        names = (page and int(page), fields["warc-target-uri"], fields["warc-record-id"], fields["warc-type"])
    except (zlib.error, KeyError, ValueError):
        return None
    if names[3] == "revisit":
        return *names, None, None, fields.get("warc-refers-to"), None
    return *names, hashlib.sha1(payload).hexdigest(), len(payload), None, payload


def read_archives(spark: SparkSession, path: str, with_payload: bool = False) -> DataFrame:
    """Every record of the WARC files that ``write_archives`` put in ``path``: ``page_id``, ``url``,
    ``record_type``, ``payload_digest`` (hexadecimal SHA-1), ``payload_bytes``, ``refers_to``, the
    page whose response a revisit stands for, and ``payload`` if asked for.

    Digest and size are taken from the payload as it is read. A revisit has those of the
    response it refers to, and nulls if that is gone. A record that can't be decompressed has
    the type ``damaged`` and nulls. Spark can divide a file between tasks at any record.
    """
    prepare(spark)
    fields = [f.split() for f in RECORDS.split(", ")]
    kinds = {"bigint": pa.int64(), "string": pa.string(), "binary": pa.binary()}

    def run(batches):
        for batch in batches:
            # What stands before a file's first comment is only the gzip header's beginning.
            rows = [parse(m) or (None, None, None, "damaged", *[None] * 4) for m in _bytes(batch.column(0)) if len(m) > 10]
            columns = list(zip(*rows)) or [[]] * len(fields)
            if not with_payload:
                columns[-1] = [None] * len(rows)
            yield pa.RecordBatch.from_arrays([pa.array(c, kinds[kind]) for c, (_, kind) in zip(columns, fields)],
                                             names=[name for name, _ in fields])

    stored = spark.read.option("lineSep", COMMENT).text(path).select(F.col("value").cast("binary"))
    records = written(stored.mapInArrow(run, RECORDS), "records")
    taken = ["payload_digest", "payload_bytes", "payload"]
    wanted = records.select(F.col("refers_to_record").alias("record_id")).where("record_id is not null").distinct()
    originals = records.where("record_type = 'response'").join(wanted, "record_id", "left_semi").dropDuplicates(["record_id"]).select(
        F.col("record_id").alias("refers_to_record"), F.col("page_id").alias("refers_to"), *[F.col(c).alias(f"__{c}") for c in taken])
    found = records.join(originals, "refers_to_record", "left").withColumns({c: F.coalesce(c, f"__{c}") for c in taken})
    columns = ["page_id", "url", "record_type", "payload_digest", "payload_bytes", "refers_to"]
    return found.select(*columns, *["payload"] * with_payload)
