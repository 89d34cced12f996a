"""Write web pages as WARC 1.1 archives, and read archives back even where they are damaged.

Archives are written by Spark's text writer: the end of a WARC record serves as
its line separator, so an archive needs no writer of its own and lands in any
store that Spark writes to.

The reader checks each record's version line, header, length, end and payload
digest.  Where a check fails it looks for the next place from which a whole
record, or a whole gzip member, can be read.  The bytes in between are reported
as a gap, and reading goes on behind it.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from base64 import b32encode
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.session import scratch_root

#: Equal payloads of at least this many bytes are stored once.
MIN_SHARED_BYTES = 100
#: Archives are cut so that they hold about this many bytes; one is read as a whole by one task.
ARCHIVE_BYTES = 32_000_000

LINE = "\r\n"
RECORD_END = LINE * 2
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP = "application/http;msgtype=response"
VERSION_LINE = re.compile(rb"WARC/1\.[01]\r?\n")
GZIP_MEMBER = b"\x1f\x8b\x08"
#: Compressed bytes handed to the decompressor at once.
STEP = 1 << 16

RECORDS = ("path string, offset bigint, length bigint, problem string, record_type string, record_id string, "
           "target_uri string, refers_to string, payload_digest string, payload_bytes bigint, payload binary")
ARROW_RECORDS = pa.schema([
    ("path", pa.string()), ("offset", pa.int64()), ("length", pa.int64()), ("problem", pa.string()),
    ("record_type", pa.string()), ("record_id", pa.string()), ("target_uri", pa.string()), ("refers_to", pa.string()),
    ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary())])


def _record_id(page: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page.cast("string"), F.lit("")), F.lit(">"))


def _fields(fields: dict[str, Column | str]) -> Column:
    """Header lines of the fields; those with a null value are left out."""
    return F.concat(*[F.coalesce(F.concat(F.lit(f"{name}: "), value if isinstance(value, Column) else F.lit(value),
                                          F.lit(LINE)), F.lit("")) for name, value in fields.items()])


def write_warc(pages: DataFrame, path: str, fetched: str, id_col: str = "page_id", url_col: str = "url",
               html_col: str = "html") -> None:
    """Write one record per page, fetched at the given time (``2024-05-01T00:00:00Z``), to archives under ``path``.

    Of pages with equal payloads of at least ``MIN_SHARED_BYTES``, the one with
    the smallest id is a response and the others are revisits of it, without
    the payload.  A null page has an empty payload.  A null id is never the
    smallest; where all ids are null, all are responses, as are rows that
    repeat the smallest id.  White space in a URL is written as ``%20``, and a
    null URL is left out.  Other columns are ignored.  An empty table gives
    an empty folder.
    """
    rows = pages.select(F.col(id_col).alias("page"), F.regexp_replace(url_col, r"\s", "%20").alias("url"),
                        F.coalesce(html_col, F.lit("")).alias("html"))
    sized = rows.withColumn("size", F.octet_length("html")).withColumn("digest", F.sha2(F.col("html").cast("binary"), 256))
    shared = (sized.where(F.col("size") >= MIN_SHARED_BYTES).groupBy(F.col("digest").alias("_digest"))
              .agg(F.min("page").alias("_first"), F.count("*").alias("_pages")).where("_pages > 1"))
    # Once written, its size is known: Spark then broadcasts it, or shuffles the pages if it is too large for that.
    shared_path = scratch_root(pages.sparkSession, "shared-payloads")
    shared.write.parquet(shared_path)
    shared = pages.sparkSession.read.parquet(shared_path)
    linked = sized.join(shared, F.col("digest") == F.col("_digest"), "left")
    again = F.coalesce(~F.col("page").eqNullSafe(F.col("_first")) & F.col("_first").isNotNull(), F.lit(False))
    http = F.concat(F.lit("HTTP/1.1 200 OK" + LINE),
                    _fields({"Content-Type": "text/html; charset=utf-8", "Content-Length": F.col("size").cast("string")}),
                    F.lit(LINE))
    block = F.concat("_http", F.when(F.col("_again"), "").otherwise(F.col("html")))
    head = F.concat(F.lit("WARC/1.1" + LINE), _fields({
        "WARC-Type": F.when(F.col("_again"), "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id(F.col("page")),
        "WARC-Date": fetched,
        "WARC-Target-URI": F.col("url"),
        "WARC-Payload-Digest": F.concat(F.lit("sha256:"), "digest"),
        "WARC-Profile": F.when(F.col("_again"), REVISIT_PROFILE),
        "WARC-Refers-To": F.when(F.col("_again"), _record_id(F.col("_first"))),
        "Content-Type": HTTP,
        "Content-Length": F.octet_length("_block").cast("string")}), F.lit(LINE))
    records = (linked.withColumn("_again", again).withColumn("_http", http).withColumn("_block", block)
               .select(F.concat(head, "_block").alias("value")))
    mean = rows.agg(F.avg(F.octet_length("html"))).first()[0] or 0
    (records.write.option("lineSep", RECORD_END).option("maxRecordsPerFile", max(1, int(ARCHIVE_BYTES / (mean + 600))))
     .text(path))


class Record(NamedTuple):
    """A record of an archive, or a gap if there is a problem; gaps have no fields."""

    offset: int
    length: int
    problem: str | None = None
    fields: dict[str, str] = {}
    payload: bytes = b""


def _headers(head: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in head.decode("utf-8", "replace").splitlines()[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def _digest_fits(digest: str, payload: bytes) -> bool:
    """Whether a payload has the written digest; digests of other algorithms are taken as they are."""
    algorithm, _, written = digest.partition(":")
    if algorithm.lower() not in ("sha1", "sha256"):
        return True
    found = hashlib.new(algorithm, payload)
    return written.lower() in (found.hexdigest(), b32encode(found.digest()).decode().lower())


def parse_record(data: bytes, start: int) -> Record | str:
    """The record that starts at a place, or what is wrong with it."""
    if not VERSION_LINE.match(data, start):
        return "no version line"
    head = data.find(b"\r\n\r\n", start)
    if head < 0:
        return "header without end"
    fields = _headers(data[start:head])
    if not fields.get("content-length", "").isdecimal():
        return "no content length"
    body, end = head + 4, head + 4 + int(fields["content-length"])
    if data[end:end + 4] != b"\r\n\r\n":
        return "no record end behind the content"
    payload = data[body:end]
    if fields.get("content-type", "").replace(" ", "").startswith("application/http"):
        http, _, payload = payload.partition(b"\r\n\r\n")
        fields["payload-length"] = _headers(http).get("content-length", "")
    if fields.get("warc-type") != "revisit":
        fields["payload-length"] = str(len(payload))
        if not _digest_fits(fields.get("warc-payload-digest", ""), payload):
            return "payload differs from its digest"
    return Record(start, end + 4 - start, None, fields, payload)


def read_plain(data: bytes) -> Iterator[Record]:
    """All whole records of an uncompressed archive, and the gaps between them."""
    at, gap, problem = 0, 0, ""
    while at < len(data):
        found = parse_record(data, at)
        if isinstance(found, Record):
            if gap < at:
                yield Record(gap, at - gap, problem)
            yield found
            at = gap = at + found.length
        else:
            problem = problem if gap < at else found
            version = VERSION_LINE.search(data, at + 1)
            at = version.start() if version else len(data)
    if gap < at:
        yield Record(gap, at - gap, problem)


def _inflate(data: bytes, start: int) -> tuple[bytes, int] | str:
    """The content of the gzip member that starts at a place, and its end, or what is wrong with it."""
    member, parts, at = zlib.decompressobj(31), [], start
    try:
        while not member.eof and at < len(data):
            parts.append(member.decompress(data[at:at + STEP]))
            at += STEP
    except zlib.error as error:
        return str(error)
    return (b"".join(parts), min(at, len(data)) - len(member.unused_data)) if member.eof else "member without end"


def read_gzip(data: bytes) -> Iterator[Record]:
    """Like :func:`read_plain` for a compressed archive; places are those of the members."""
    at, gap, problem = 0, 0, ""
    while at < len(data):
        found = _inflate(data, at)
        if isinstance(found, str):
            problem = problem if gap < at else found
            member = data.find(GZIP_MEMBER, at + 1)
            at = member if member >= 0 else len(data)
            continue
        if gap < at:
            yield Record(gap, at - gap, problem)
        for record in read_plain(found[0]):
            yield record._replace(offset=at, length=found[1] - at)
        at = gap = found[1]
    if gap < at:
        yield Record(gap, at - gap, problem)


def read_warc(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """Every whole record of the archives under ``path``, and every gap.

    A gap is a row with a ``problem`` and no record columns: the bytes from
    ``offset`` on, ``length`` in all, from which no record could be read.  In a
    compressed archive both are those of the gzip member.  ``payload_bytes`` of
    a revisit is the length that its HTTP header names.  Record parts that an
    archive doesn't name are null.  Empty archives have no rows.  If a damaged
    record's content itself holds a whole record, that one is read.  An
    archive must be smaller than 2 GB, Spark's limit for one value.
    """

    def rows(name: str, data: bytes) -> Iterator[tuple]:
        for r in (read_gzip if data.startswith(GZIP_MEMBER) else read_plain)(data):
            get = r.fields.get
            length = get("payload-length", "")
            yield (name, r.offset, r.length, r.problem, get("warc-type"), get("warc-record-id"), get("warc-target-uri"),
                   get("warc-refers-to"), get("warc-payload-digest"), int(length) if length.isdecimal() else None,
                   r.payload if with_payload and not r.problem else None)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, data in zip(batch.column("path"), batch.column("content"), strict=True):
                found = list(zip(*rows(name.as_py(), data.as_py()), strict=True))
                if found:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, f.type) for c, f in zip(found, ARROW_RECORDS, strict=True)], schema=ARROW_RECORDS)

    archives = spark.read.format("binaryFile").option("pathGlobFilter", "*[!_]*").load(path)
    return archives.where("length > 0").select("path", "content").mapInArrow(run, RECORDS)


def archived_pages(records: DataFrame) -> DataFrame:
    """Per page that :func:`write_warc` wrote: page_id, payload_bytes, payload_digest, record_type and refers_to."""

    def page(record_id: str) -> Column:
        return F.regexp_extract(record_id, r"^<urn:page:(-?\d+)>$", 1).try_cast("bigint")

    return records.where("problem IS NULL").select(
        page("record_id").alias("page_id"), "payload_bytes",
        F.regexp_replace("payload_digest", "^sha256:", "").alias("payload_digest"), "record_type",
        page("refers_to").alias("refers_to"))
