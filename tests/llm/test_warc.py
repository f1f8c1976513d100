"""Web archives: pages come back as they went in, and archives from elsewhere can be read."""

import gzip
import uuid

from pyspark.sql import functions as F

from narrata.llm import warc
from narrata.session import checkpoint_dir

LONG = "<p>größer\r\n\r\nWARC/1.1\r\n</p>" * 60


def new_folder(spark):
    return f"{checkpoint_dir(spark)}/test-{uuid.uuid4().hex}"


def test_pages_come_back_whole_and_equal_ones_are_stored_once(spark):
    rows = [(1, "http://a.example/x y\r\nz", LONG), (2, None, LONG), (9, "http://a.example/", LONG), (3, "u", None), (4, "u", ""), (5, "u", "same"), (6, "u", "same")]
    rows += [(7, "u", LONG + "!"), (7, "u", LONG + "!"), (None, "u", LONG)]
    folder = new_folder(spark)
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("kept", F.lit(1)).repartition(3), folder)
    index = warc.index_archives(spark, folder)
    got = warc.read_records(index).withColumn("page_id", warc.page_of(F.col("record_id"))).withColumn("of", warc.page_of(F.col("refers_to")))
    found = sorted(((r.page_id, r.type, r.of, r.payload_length, bytes(r.payload).decode()) for r in got.collect()), key=repr)
    size = len(LONG.encode())
    assert found == sorted(
        [(1, "revisit", 9, size, ""), (2, "revisit", 9, size, ""), (9, "response", None, size, LONG), (None, "revisit", 9, size, "")]
        + [(3, "response", None, 0, ""), (4, "response", None, 0, ""), (5, "response", None, 4, "same"), (6, "response", None, 4, "same")]
        + [(7, "response", None, size + 1, LONG + "!")] * 2,
        key=repr,
    )
    urls = {warc_row.url for warc_row in index.collect()}
    assert "http://a.example/x%20y%0D%0Az" in urls and None in urls


def test_a_selection_is_read_across_gaps(spark):
    rows = [(i, f"u{i}", f"{i} " * (20_000 if i % 10 == 1 else 3)) for i in range(100)]
    folder = new_folder(spark)
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), folder, file_records=40)
    chosen = warc.index_archives(spark, folder).where("url in ('u3', 'u4', 'u11', 'u96')")
    got = {r.url: bytes(r.payload).decode() for r in warc.read_records(chosen).collect()}
    assert got == {f"u{i}": rows[i][2] for i in (3, 4, 11, 96)}


def test_archives_compressed_record_by_record(spark):
    def record(kind, block, more=""):
        head = f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:uuid:{kind}>\r\n{more}Content-Length: {len(block)}\r\n\r\n"
        return gzip.compress(head.encode() + block + b"\r\n\r\n")

    page = b"HTTP/1.1 200 OK\r\nServer: x\r\n\r\n" + b"<html>" * 300_000  # longer than one read
    archive = record("warcinfo", b"software: test\r\n") + record("response", page, "Content-Type: application/http; msgtype=response\r\n") + record("metadata", b"")
    folder = new_folder(spark)
    # Spark's text writer puts the bytes into a file as they are.
    value = archive[:-1].decode("latin-1")
    spark.createDataFrame([(value,)], "value string").select(F.encode("value", "ISO-8859-1").cast("string")).write.option(
        "lineSep", chr(archive[-1])
    ).option("encoding", "ISO-8859-1").text(folder)
    got = {r.type: bytes(r.payload) for r in warc.read_records(warc.index_archives(spark, folder)).collect()}
    assert got == {"warcinfo": b"software: test\r\n", "response": b"<html>" * 300_000, "metadata": b""}


def test_no_pages(spark):
    folder = new_folder(spark)
    warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), folder)
    assert warc.read_records(warc.index_archives(spark, folder)).count() == 0
