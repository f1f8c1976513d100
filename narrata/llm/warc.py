"""Web archives (WARC 1.1): written by Spark, indexed, and read by byte ranges of chosen records."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pandas as pd
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from narrata.llm.storage import written

#: Payloads of at least this many bytes are stored once.
SHARED_BYTES = 1_000
#: Records of one archive file, which one task indexes.
FILE_RECORDS = 50_000
#: Records are read together within stretches of so many bytes, unless more than MOST_GAP lie between them.
RANGE_BYTES = 8_000_000
MOST_GAP = 64_000
READ_BYTES = 1 << 20

_END = "\r\n\r\n"
_RECORD_ID = "urn:page:"
INDEX = "path string, offset long, length long, type string, url string, record_id string, digest string"
RECORDS = INDEX + ", refers_to string, payload_length long, payload binary"


def _lines(*fields: tuple[str, Column | str]) -> Column:
    """Header lines; those whose value is null are left out."""
    lines = [F.concat(F.lit(f"{name}: "), F.lit(value) if isinstance(value, str) else value.cast("string")) for name, value in fields]
    return F.concat_ws("\r\n", *lines)


def _one_line(url: Column) -> Column:
    """White space and control characters can't stand in a header, so they are percent-encoded."""
    for code in [*range(0x21), 0x7F]:
        url = F.replace(url, F.lit(chr(code)), F.lit(f"%{code:02X}"))
    return url


def write_archives(pages: DataFrame, folder: str, file_records: int = FILE_RECORDS) -> None:
    """``pages(page_id, url, html)`` as archive files in the new folder ``folder``.

    Each row becomes a response record with ``html`` in UTF-8 as its payload.
    Of rows with equal payloads of SHARED_BYTES or more, that with the largest
    page_id does; the others become revisit records that refer to it and hold
    no payload. Null pages are empty. Repeated rows become records each, and a
    row without a page_id never stands for others with one. Other columns are
    ignored.

    A record ends with two line breaks, which is the separator that Spark's
    text writer puts after each row, so the files come from its committed writes.
    """
    html = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", html.alias("html"), F.octet_length(html).alias("size"), F.sha1(html.cast("binary")).alias("digest"))
    shared = rows.where(F.col("size") >= SHARED_BYTES).groupBy("digest").agg(F.max("page_id").alias("kept"), F.count(F.lit(1)).alias("n"))
    rows = rows.join(written(shared.where("n > 1 and kept is not null").select("digest", "kept")), "digest", "left")
    revisit = F.col("kept").isNotNull() & ~F.col("kept").eqNullSafe(F.col("page_id"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\n"), _lines(("Content-Type", "text/html; charset=utf-8"), ("Content-Length", F.col("size"))), F.lit(_END))
    block = F.when(revisit, http).otherwise(F.concat(http, "html"))
    now = F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    header = _lines(
        ("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        ("WARC-Record-ID", F.concat(F.lit(f"<{_RECORD_ID}"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">"))),
        ("WARC-Date", now),
        ("WARC-Target-URI", _one_line(F.col("url"))),
        ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        ("WARC-Refers-To", F.when(revisit, F.concat(F.lit(f"<{_RECORD_ID}"), F.col("kept").cast("string"), F.lit(">")))),
        ("WARC-Profile", F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", F.octet_length(block)),
    )
    records = rows.select(F.concat(F.lit("WARC/1.1\r\n"), header, F.lit(_END), block))
    records.write.option("lineSep", _END).option("maxRecordsPerFile", file_records).text(folder)


def _fields(head: bytes) -> dict[str, str]:
    """The header fields by lower-case name."""
    pairs = (line.split(b":", 1) for line in head.split(b"\r\n")[1:] if b":" in line)
    return {name.strip().lower().decode("latin-1"): value.strip().decode("utf-8", "replace") for name, value in pairs}


def _described(fields: dict[str, str]) -> tuple[str | None, ...]:
    """A record's type, URL, id and payload digest."""
    return fields.get("warc-type"), fields.get("warc-target-uri"), fields.get("warc-record-id"), fields.get("warc-payload-digest")


def plain_records(file: BinaryIO) -> Iterator[tuple[int, int, bytes]]:
    """Offset, length and header of every record in an uncompressed archive; blocks are skipped."""
    start, held = 0, b""
    while True:
        while _END.encode() not in held:
            more = file.read(READ_BYTES)
            if not more:
                return
            held += more
        head = held[: held.index(_END.encode())]
        length = len(head) + 4 + int(_fields(head).get("content-length", 0)) + 4
        yield start, length, head
        start += length
        if length <= len(held):
            held = held[length:]
        else:
            file.seek(start)
            held = b""


def packed_records(file: BinaryIO) -> Iterator[tuple[int, int, bytes]]:
    """The same for an archive whose records are compressed one by one, with places in the compressed file."""
    start, held = 0, file.read(READ_BYTES)
    while held:
        unpack, head, length = zlib.decompressobj(31), b"", 0
        while not unpack.eof and held:
            text = unpack.decompress(held)
            if _END.encode() not in head:
                head += text
            length += len(held) - len(unpack.unused_data)
            held = unpack.unused_data or file.read(READ_BYTES)
        yield start, length, head.split(_END.encode())[0]
        start += length


def index_archives(spark: SparkSession, folder: str) -> DataFrame:
    """``path, offset, length, type, url, record_id, digest`` of every record in the archives of ``folder``.

    Archives may be plain or compressed record by record, as told by their
    first bytes. Empty files have no records. A file is read by one task, which
    skips the records' blocks where they are plain. Files are read through
    pyarrow, so the folder must be in a store that it knows.
    """
    files = written(spark.read.format("binaryFile").load(folder).where("length > 0").select("path"))

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path in batch.path:
                store, name = fs.FileSystem.from_uri(path)
                with store.open_input_file(name) as file:
                    packed = file.read(2) == b"\x1f\x8b"
                    file.seek(0)
                    found = [(path, at, n, *_described(_fields(head))) for at, n, head in (packed_records if packed else plain_records)(file)]
                yield pd.DataFrame(found, columns=[f.split()[0] for f in INDEX.split(", ")])

    return files.repartition(max(1, files.count()), "path").mapInPandas(scan, INDEX)


def _record(path: str, offset: int, stored: bytes) -> tuple:
    record = zlib.decompress(stored, 31) if stored[:2] == b"\x1f\x8b" else stored
    head, _, rest = record.partition(_END.encode())
    fields = _fields(head)
    block = rest[: int(fields.get("content-length", 0))]
    payload, size = block, len(block)
    if fields.get("content-type", "").startswith("application/http"):
        http, _, payload = block.partition(_END.encode())
        size = len(payload)
        if fields.get("warc-type") == "revisit":
            size = int(_fields(http).get("content-length", 0))
    return path, offset, len(stored), *_described(fields), fields.get("warc-refers-to"), size, payload


def read_records(index: DataFrame) -> DataFrame:
    """The records of ``index``, with ``refers_to``, ``payload_length`` and ``payload``.

    ``index`` has rows of ``index_archives``, all or a selection. Records that
    lie close to each other are read with one request. The payload is what
    follows the header of an HTTP response; that of a revisit record is empty,
    and its ``payload_length`` is that of the record it refers to.
    """
    spark = index.sparkSession
    block = F.expr(f"offset div {RANGE_BYTES}L")
    order = Window.partitionBy("path", "block").orderBy("offset")
    gap = F.col("offset") - F.lag(F.col("offset") + F.col("length")).over(order)
    chosen = index.select("path", "offset", "length", block.alias("block")).withColumn("new", (F.coalesce(gap, F.lit(0)) > MOST_GAP).cast("int"))
    chosen = chosen.withColumn("part", F.sum("new").over(order))
    ranges = written(chosen.groupBy("path", "block", "part").agg(F.sort_array(F.collect_list(F.struct("offset", "length"))).alias("records")))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, records in zip(batch.path, batch.records):
                start, end = records[0]["offset"], records[-1]["offset"] + records[-1]["length"]
                store, name = fs.FileSystem.from_uri(path)
                with store.open_input_file(name) as file:
                    stored = file.read_at(end - start, start)
                places = [(r["offset"] - start, r["offset"] - start + r["length"]) for r in records]
                found = [_record(path, start + a, stored[a:b]) for a, b in places]
                yield pd.DataFrame(found, columns=[f.split()[0] for f in RECORDS.split(", ")])

    tasks = max(spark.sparkContext.defaultParallelism, ranges.count() // 8)
    return ranges.repartition(tasks, "path", "block", "part").mapInPandas(read, RECORDS)


def page_of(record_id: Column) -> Column:
    """The page_id in a record id that ``write_archives`` made; null if there is none."""
    return F.regexp_extract(record_id, rf"^<{_RECORD_ID}(-?\d+)>$", 1).try_cast("long")
