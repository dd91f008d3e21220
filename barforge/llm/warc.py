"""WARC archives of web pages: writing with revisit records, and a reader that salvages damaged files.

Pages with equal payloads are archived once: one page of each group becomes a
``response`` record and the others ``revisit`` records that name it.

The reader takes whole archive files, plain or with one gzip member per record.
Each record is checked: its version line, header lines, length and the end mark
after its content. Where a check fails it searches for the next place at which
a valid record begins, a gzip member or a version line, goes on from there, and
logs the bytes between as a quarantined gap.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barforge.session import new_scratch, staged

#: Payload bytes that one archive file holds, about. A file is read by one task.
FILE_BYTES = 16 * 2**20

#: Revisits that are sent to every task at most; more of them are joined by a shuffle of the pages.
BROADCAST_REVISITS = 100_000

#: Compressed bytes that are read at a time.
CHUNK = 1 << 16

END = b"\r\n\r\n"
VERSION = re.compile(rb"WARC/1\.[01]\r\n")
GZIP = b"\x1f\x8b\x08"

BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def base32_sha1(data: Column) -> Column:
    """SHA-1 of binary data in upper-case base 32: 4 digits from every 5 of its hexadecimal ones."""
    digest = F.sha1(data)
    groups = [F.lpad(F.conv(F.substring(digest, 5 * i + 1, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", BASE32)


def revisits(rows: DataFrame) -> DataFrame:
    """``digest``, ``page_id`` and ``newest`` for the pages whose payload a newer page has too.

    Only ids and digests are shuffled. While these rows are few they are sent
    to every task, so that the payloads themselves stay where they are read.
    """
    ids = staged(rows.select("digest", "page_id"), "digests")
    newest = ids.groupBy("digest").agg(F.max("page_id").alias("newest"), F.count(F.lit(1)).alias("n")).where("n > 1")
    older = staged(ids.join(newest.drop("n"), "digest").where("page_id < newest").distinct(), "revisits")
    return F.broadcast(older) if older.count() <= BROADCAST_REVISITS else older


def page_records(pages: DataFrame, min_bytes: int = 0, date: str | None = None) -> DataFrame:
    """One WARC record per page: ``record`` holds its bytes without the end mark.

    ``date`` is when the pages were taken, in UTC (``2024-03-31T00:00:00Z``), by default now.

    Of equal payloads of ``min_bytes`` or more, the page with the largest id
    is the response; rows that repeat its id are responses too. A null html is
    an empty payload, a null url an empty target. Pages without an id are
    responses of their own.
    """
    date = date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"), payload.alias("payload"))
    rows = rows.withColumns({"digest": base32_sha1(F.col("payload")), "bytes": F.octet_length("payload").cast("long")})
    rows = rows.join(revisits(rows.where(F.col("bytes") >= min_bytes)), ["digest", "page_id"], "left")
    revisit = F.col("newest").isNotNull()
    # A header line ends at a line break, so one inside a url is written percent-encoded.
    url = F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    header = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "),
        F.when(revisit, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: <urn:page:"),
        F.coalesce(F.col("page_id").cast("string"), F.lit("")),
        F.lit(f">\r\nWARC-Date: {date}\r\nWARC-Target-URI: "),
        url,
        F.lit("\r\nWARC-Payload-Digest: sha1:"),
        F.col("digest"),
        F.lit("\r\nPayload-Length: "),
        F.col("bytes").cast("string"),
        F.when(revisit, F.concat(F.lit("\r\nWARC-Refers-To: <urn:page:"), F.col("newest").cast("string"), F.lit(">"))).otherwise(""),
        F.lit("\r\nContent-Length: "),
        F.when(revisit, "0").otherwise(F.col("bytes").cast("string")),
        F.lit("\r\n\r\n"),
    )
    body = F.when(revisit, F.lit(b"")).otherwise(F.col("payload"))
    return rows.select(F.concat(header.cast("binary"), body).alias("record"))


def write_archives(pages: DataFrame, path: str, file_bytes: int = FILE_BYTES, min_bytes: int = 0) -> None:
    """Write the pages as WARC files of about ``file_bytes`` in a new folder."""
    total = pages.agg(F.count(F.lit(1)), F.sum(F.octet_length("html"))).first()
    mean = (total[1] or 0) / max(total[0], 1) + 400
    records = page_records(pages, min_bytes).select(F.col("record").cast("string").alias("value"))
    # The text writer puts the bytes out as they are; its line separator is the records' end mark.
    writer = records.write.option("lineSep", END.decode()).option("maxRecordsPerFile", max(1, int(file_bytes / mean)))
    writer.text(path)


def _record(data: bytes, at: int) -> tuple[dict[str, str], bytes, int] | None:
    """Header fields, content and end of the record at ``at``; None unless every check holds."""
    version = VERSION.match(data, at)
    stop = data.find(END, at)
    if not version or stop < 0:
        return None
    fields = {}
    for line in data[version.end() : stop].split(b"\r\n"):
        name, colon, value = line.partition(b":")
        if not colon:
            return None
        fields[name.decode("utf-8", "replace").strip().lower()] = value.decode("utf-8", "replace").strip()
    length = fields.get("content-length", "")
    if not re.fullmatch("[0-9]+", length):
        return None
    start = stop + len(END)
    end = start + int(length)
    if data[end : end + len(END)] != END:
        return None
    return fields, data[start:end], end + len(END)


def _member(data: bytes, at: int) -> tuple[bytes, int] | None:
    """Contents and end of the gzip member at ``at``; None if it is damaged or cut off."""
    unzip = zlib.decompressobj(31)
    plain = []
    try:
        while at < len(data) and not unzip.eof:
            plain.append(unzip.decompress(data[at : at + CHUNK]))
            at += CHUNK
    except zlib.error:
        return None
    return (b"".join(plain), min(at, len(data)) - len(unzip.unused_data)) if unzip.eof else None


def salvage(data: bytes) -> Iterator[tuple[int, int, dict[str, str] | None, bytes]]:
    """Records of an archive file as (start, end, fields, content); gaps have no fields."""
    at = gap = 0
    while at < len(data):
        found = []
        if data.startswith(GZIP, at):
            member = _member(data, at)
            if member:
                plain, end = member
                inner = list(salvage(plain))
                found = [(at, end, fields, content) for _, _, fields, content in inner if fields is not None]
        else:
            record = _record(data, at)
            if record:
                fields, content, end = record
                found = [(at, end, fields, content)]
        if found:
            if gap < at:
                yield gap, at, None, b""
            yield from found
            at = gap = end
            continue
        starts = [m.start() for m in [VERSION.search(data, at + 1)] if m]
        starts += [x for x in [data.find(GZIP, at + 1)] if x >= 0]
        at = min(starts, default=len(data))
    if gap < len(data):
        yield gap, len(data), None, b""


def read_archives(spark, path: str) -> DataFrame:
    """Records and gaps of all archive files under ``path``.

    Columns: ``file``, ``start`` and ``stop`` (bytes in that file), ``kind``
    (the record's type, or ``gap`` for quarantined bytes), ``fields`` (its
    header, names in lower case) and ``content``. An empty file gives no rows.
    """

    def parsed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = ["file", "start", "stop", "kind", "fields", "content"]
        for batch in batches:
            for file, data in zip(batch["path"], batch["content"], strict=True):
                rows, held = [], 0
                for start, stop, fields, content in salvage(data):
                    kind = "gap" if fields is None else fields.get("warc-type", "")
                    rows.append((file, start, stop, kind, fields or {}, content))
                    held += len(content)
                    if held >= FILE_BYTES // 4:
                        yield pd.DataFrame(rows, columns=columns)
                        rows, held = [], 0
                yield pd.DataFrame(rows, columns=columns)

    kind = "file string, start long, stop long, kind string, fields map<string,string>, content binary"
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    return files.select("path", "content").mapInPandas(parsed, kind)


def archive_pages(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Archive ``pages`` in the shared folder and list the records read back.

    One row per page: ``page_id``, ``payload_bytes`` and ``payload_digest`` of
    the full payload, ``record_type`` and ``refers_to``, the response that a
    revisit stands for. Contents are checked against the digest of their record.
    """
    path = new_scratch(pages.sparkSession, "warc")
    write_archives(pages, path, min_bytes=min_bytes)
    records = read_archives(pages.sparkSession, path).where("kind in ('response', 'revisit')")
    field = lambda name: F.element_at("fields", name)
    page = lambda name: F.regexp_extract(field(name), "<urn:page:(-?[0-9]+)>", 1).try_cast("long")
    digest = F.regexp_replace(field("warc-payload-digest"), "^sha1:", "")
    sound = (F.col("kind") == "revisit") | (base32_sha1(F.col("content")) == digest)
    return records.select(
        page("warc-record-id").alias("page_id"),
        field("payload-length").cast("long").alias("payload_bytes"),
        F.when(sound, digest).alias("payload_digest"),
        F.col("kind").alias("record_type"),
        page("warc-refers-to").alias("refers_to"),
    )
