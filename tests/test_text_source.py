"""Raw text files read with lineage give the same records as their lines."""

import os
import tempfile

from narrata.operators.assemble import assemble_records
from narrata.sources.inputs import read_text_lines

from .test_assemble import R1, R2, R3, brute_force, wrapped


def test_text_files_split_into_many_splits_assemble_like_whole_files(spark):
    folder = tempfile.mkdtemp(prefix="landing-text-")
    files = {
        "a.txt": wrapped(" ".join([R1, R2] * 40), 61),
        "b.txt": ["Heading made up for the test"] + wrapped(" ".join([R2, R1] * 25 + [R3]), 45),
    }
    for name, lines in files.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
            fh.write("\r\n".join(lines) + "\n")
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    try:
        lines = read_text_lines(spark, folder)
        assert spark.read.text(folder).rdd.getNumPartitions() > 4
        got = [tuple(r) for r in assemble_records(lines, block_lines=5, fanout=2).orderBy("order_key").collect()]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    rows = []
    for name, text_lines in files.items():
        path = "file://" + os.path.join(folder, name)
        rows += [(path, i, line + "\r") for i, line in enumerate(text_lines)]
    want = brute_force(rows)
    def local(path):
        return "/" + path.split(":", 1)[-1].lstrip("/")

    assert [(local(p), r) for _, p, r in got] == [(local(p), r) for _, p, r in want]
    assert [k for k, _, _ in got] == list(range(len(want)))


def test_all_tables_are_rebuilt_from_a_folder_of_text_files(spark):
    from narrata import grammar as g
    from narrata.plans import jobs
    from narrata.plans.silver import build_silver

    folder = tempfile.mkdtemp(prefix="landing-text-")
    os.mkdir(os.path.join(folder, "later"))
    lines = ["", *wrapped(" ".join([R1, R2, R3] * 30), 40)]
    text = {
        "lf.txt": "\n".join(lines),
        "later/crlf.txt": "\r\n".join(lines) + "\r\n",
        "cr.txt": "﻿" + "\r".join(lines),  # with a byte order mark
        "empty.txt": "",
        "blank.txt": " \n\n",
    }
    for name, content in text.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as fh:
            fh.write(content)
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1500")
    try:
        silver = jobs.text_folder_refresh(spark, folder)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)

    one_file = spark.createDataFrame([("x", i, v) for i, v in enumerate(lines)], "file_path string, line_seq long, value string")
    columns = [c for c in silver.columns if c not in ("order_key", "record_created_at")]
    want = sorted(map(repr, build_silver(one_file).silver.select(*columns).collect()))
    assert want and sorted(map(repr, silver.select(*columns).collect())) == sorted(want * 3)
    assert silver.select("order_key").distinct().count() == silver.count()
    assert spark.table(g.FACT_TABLE).count() == silver.count()

    bronze = spark.table(g.BRONZE_TABLE)
    sizes = {r.file_name: r.file_size for r in bronze.select("file_name", "file_size").distinct().collect()}
    assert sizes == {os.path.basename(n): len(c.encode()) for n, c in text.items() if c}
    assert bronze.where("block_length > 1500 or block_start >= file_size or file_mtime is null or ingestion_ts is null").isEmpty()
