"""Web pages to WARC archives and back, in chunks.

A payload over the chunk size becomes several rows with a record identifier and
a chunk number. Each is written as a record of its own, as the WARC standard
has it for segmented records. So no task holds a whole oversized payload on the
way back: the reader passes over the chunks and updates a digest with each.

Spark's text source writes and reads the archives, on any storage it knows, and
commits only finished tasks. The version line that opens every record serves as
the separator. A payload that holds the version is cut inside it, wherever it stands, as
a line end may follow in the file.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltgrid.llm.common import NO_ID, map_arrow, new_folder

CHUNK_BYTES = 1_000_000
VERSION = "WARC/1.1\r\n"
_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def _base32(sha1_hex: Column) -> Column:
    """Base 32 text of a SHA-1 in hex: 8 letters from every 10 hex digits."""
    letters = []
    for group in range(4):
        value = F.conv(F.substring(sha1_hex, 10 * group + 1, 10), 16, 10).cast("bigint")
        letters += [F.substring(F.lit(_BASE32), (F.shiftright(value, 35 - 5 * i).bitwiseAND(F.lit(31)) + 1).cast("int"),
                                F.lit(1)) for i in range(8)]
    return F.concat(*letters)


def _record_id(page_id: Column, digest: Column) -> Column:
    """A name-based identifier of a page and its payload."""
    return F.concat(F.lit("<urn:sha1:"), digest, F.lit(":"), F.coalesce(page_id.cast("string"), F.lit("none")), F.lit(">"))


def _header(name: str, value: Column) -> Column:
    """``name: value`` and a line end, or nothing for a null."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit("\r\n")), F.lit(""))


def chunk_table(pages: DataFrame, revisit_bytes: int = 0, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Rows ``record_id``, ``chunk`` (from 1), ``chunks`` and ``data``, with each page's digest and record type.

    Of equal payloads of ``revisit_bytes`` or more, that with the smallest
    ``page_id`` is the response. Others revisit it and carry no data.
    """
    payload = F.coalesce(pages["html"], F.lit(""))
    read = pages.select(F.col("page_id").cast("bigint"), F.col("url").cast("string"), payload.alias("payload"),
                        F.sha1(payload.cast("binary")).alias("sha1"))
    first = (read.where(F.octet_length("payload") >= revisit_bytes).groupBy("sha1")
             .agg(F.min("page_id").alias("first_id"), F.count("*").alias("pages")).where("pages > 1").drop("pages"))
    typed = read.join(first, "sha1", "left").withColumn("digest", _base32(F.col("sha1")))
    typed = typed.withColumn("refers_to", F.when(F.col("first_id") != F.coalesce("page_id", F.lit(NO_ID)),
                                                 F.col("first_id")))
    typed = typed.withColumn("own", F.when(F.col("refers_to").isNull(), F.col("payload")).otherwise(""))
    typed = typed.withColumn("data", F.col("own").cast("binary"))
    # Chunks begin every chunk_bytes, and inside each version that the payload holds.
    size, data = F.octet_length("data"), F.col("own")
    regular = F.sequence(F.lit(0), F.greatest(size - 1, F.lit(0)), F.lit(chunk_bytes))
    cuts = F.aggregate(F.split(data, r"(?<=W)(?=ARC/1[.]1)"), F.array(F.lit(0)),
                       lambda ends, part: F.concat(ends, F.array(F.element_at(ends, -1) + F.octet_length(part))))
    cuts = F.filter(cuts, lambda end: end < size)
    starts = F.when(F.contains(data, F.lit(VERSION.strip())), F.array_sort(F.array_union(regular, cuts))).otherwise(regular)
    rows = typed.withColumn("starts", starts).select("*", F.posexplode("starts").alias("place", "start"))
    end = F.coalesce(F.get("starts", F.col("place") + 1), size)
    return rows.select(
        _record_id(F.col("page_id"), F.col("digest")).alias("record_id"), (F.col("place") + 1).alias("chunk"),
        F.size("starts").alias("chunks"), F.substring("data", F.col("start") + 1, end - F.col("start")).alias("data"),
        "page_id", "url", "digest", "refers_to", F.octet_length("payload").alias("payload_bytes"))


def write_archives(chunks: DataFrame, folder: str) -> None:
    """Writes each chunk as a WARC record to gzip files in ``folder``."""
    revisit, first = F.col("refers_to").isNotNull(), F.col("chunk") == 1
    segmented = F.col("chunks") > 1
    http = F.when(first, F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                                  F.col("payload_bytes").cast("string"), F.lit("\r\n\r\n"))).otherwise("")
    own_id = F.when(first, F.col("record_id")).otherwise(
        F.concat(F.expr("left(record_id, length(record_id) - 1)"), F.lit(":"), F.col("chunk").cast("string"), F.lit(">")))
    head = F.concat(
        _header("WARC-Type", F.when(revisit, "revisit").when(first, "response").otherwise("continuation")),
        _header("WARC-Record-ID", own_id),
        _header("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        _header("WARC-Target-URI", F.replace(F.regexp_replace("url", r"[\x00-\x20]", "%20"), F.lit(VERSION.strip()), F.lit("%57ARC/1.1"))),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        _header("WARC-Profile", F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        _header("WARC-Refers-To", F.when(revisit, _record_id(F.col("refers_to"), F.col("digest")))),
        _header("WARC-Segment-Number", F.when(segmented, F.col("chunk"))),
        _header("WARC-Segment-Origin-ID", F.when(~first, F.col("record_id"))),
        _header("WARC-Segment-Total-Length", F.when(segmented & (F.col("chunk") == F.col("chunks")), F.col("payload_bytes"))),
        _header("Content-Type", F.when(first, "application/http; msgtype=response")),
        _header("Page-ID", F.col("page_id")),
        _header("Page-Refers-To", F.col("refers_to")),
        _header("Page-Length", F.when(revisit, F.col("payload_bytes"))),
        _header("Content-Length", F.octet_length(http) + F.octet_length("data")), F.lit("\r\n"), http)
    # The writer adds the line end that completes the blank line after a record.
    record = F.concat(F.lit(VERSION).cast("binary"), head.cast("binary"), F.col("data"), F.lit("\r\n\r").cast("binary"))
    chunks.select(record.cast("string").alias("value")).write.option("lineSep", "\n").option(
        "compression", "gzip").text(folder)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Passes over the records in file order and digests each payload chunk by chunk."""
    names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]
    digest, length = hashlib.sha1(), 0
    for batch in batches:
        done = []
        for row in batch.column(0):
            record = row.as_buffer()
            view = memoryview(record)
            end = _blank_line(view)
            fields = dict(line.split(": ", 1) for line in bytes(view[:end]).decode().split("\r\n"))
            begin, kind = end + 4, fields["WARC-Type"]
            block = view[begin:begin + int(fields["Content-Length"])]
            if kind != "continuation":
                digest, length = hashlib.sha1(), 0
                block = block[_blank_line(block) + 4:]
            digest.update(block)
            length += len(block)
            if "WARC-Segment-Number" in fields and "WARC-Segment-Total-Length" not in fields:
                continue
            page, refers = fields.get("Page-ID"), fields.get("Page-Refers-To")
            found = fields["WARC-Payload-Digest"].removeprefix("sha1:")
            if kind != "revisit" and base64.b32encode(digest.digest()).decode() != found:
                raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
            done.append((page and int(page), int(fields.get("Page-Length", length)), found,
                         "revisit" if refers else "response", refers and int(refers)))
        columns = zip(*done) if done else [[]] * 5
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)


def _blank_line(data: memoryview, step: int = 2048) -> int:
    """Where the header's end begins; only the first bytes are looked at."""
    while (found := bytes(data[:step]).find(b"\r\n\r\n")) < 0:
        if step >= len(data):
            raise ValueError(f"damaged record without a blank line: {bytes(data[:100])}")
        step *= 2
    return found


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The pages of archives written by ``write_archives``: sizes, digests checked against the data, record types."""
    records = spark.read.option("lineSep", VERSION).text(folder).where("value <> ''")
    return map_arrow(records.select(F.col("value").cast("binary")), _digests,
                     "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint")


def archive_pages(pages: DataFrame, revisit_bytes: int = 0, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Writes ``page_id``, ``url`` and ``html`` to archives and returns what they hold, a row per page.

    A null page is an empty payload. Rows that repeat both ``page_id`` and payload
    are responses alike. A null ``page_id`` stays null, and other pages never
    refer to it. An empty table gives no rows, and other columns are ignored.
    """
    folder = new_folder(pages.sparkSession, "warc")
    write_archives(chunk_table(pages, revisit_bytes, chunk_bytes), folder)
    return read_archives(pages.sparkSession, folder)
