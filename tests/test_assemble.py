"""Record assembly: brute-force equality on made-up layouts, and layout invariance."""

import re

import pytest

from narrata.operators.assemble import assemble_records, line_blocks

# Made-up narratives for the test, with the dirt real files carry.
R1 = "1. On March 3, 2021, a customer from Leeds, United Kingdom placed an order for a red Orvane K7. It cleared inventory verification and payment confirmation before dispatch via rail. The shipment departed on March 9, 2021 with a delay of 4 days. The buyer gave a rating of 3 out of 5. The file closed after final release."
R2 = "2. On April 1, 2022, a customer from Osaka, Japan placed an order for a Blue Torvik T9. Before dispatch via truck. the unit went through a yard audit. The shipment departed on April 3, 2022. The file closed after final release."
R3 = "3. On May 5, 2020, a customer from Pune, India placed an order for a green Quiro Z1 with no terminator at the end"


def brute_force(rows):
    """Whole-file reference: join, normalize, cut, trim, drop empties, strip number."""
    files = {}
    for path, seq, value in set(rows):
        if value:
            files.setdefault(path, {})[seq] = value
    out = []
    for path in sorted(files, key=lambda p: p.encode("utf-8")):
        text = " ".join(files[path][s] for s in sorted(files[path]))
        text = re.sub(r"[ \t\n\x0b\f\r]+", " ", text)
        pieces = re.split(r"(?<=final release\.) ", text)
        for piece in pieces:
            piece = piece.strip(" ")
            if piece:
                out.append((path, re.sub(r"^\s*\d+\.\s*", "", piece, count=1)))
    return [(i, p, r) for i, (p, r) in enumerate(out)]


def wrapped(text, width):
    words, lines, cur = text.split(" "), [], ""
    for w in words:
        if cur and len(cur) + 1 + len(w) > width:
            lines.append(cur)
            cur = w
        else:
            cur = f"{cur} {w}" if cur else w
    lines.append(cur)
    return lines


def layouts():
    heading = "Order export, made up for the test"
    glued = R1 + R2  # terminator followed by no space: no cut
    one_per_line = [heading, R1, R2, R3]
    shared = [heading, R1 + "  " + R2 + "\t" + R1, R3]
    wrap = [heading] + wrapped(R1 + " " + R2, 37) + ["", "   ", "\t"] + wrapped(R2 + " " + R3, 23)
    crlf = [line + "\r" for line in wrapped(R1 + " " + R2 + " " + R1, 50)]
    terminator_split = [R1[:-9], "release.", R2[:-14] + " final", "release.", glued]
    return {
        "one_per_line": one_per_line,
        "shared": shared,
        "wrap": wrap,
        "crlf": crlf,
        "terminator_split": terminator_split,
    }


def to_rows(files):
    rows = []
    for name, lines in files.items():
        for i, line in enumerate(lines):
            rows.append((f"/landing/{name}.txt", i * 3, line))  # gaps in line_seq
    return rows


@pytest.mark.parametrize("block_lines", [1, 2, 3, 1024])
def test_matches_brute_force_for_any_block_size(spark, block_lines):
    rows = to_rows(layouts())
    rows += rows[:7]  # exact repeats of some lines
    rows.append(("/landing/empty.txt", 0, ""))
    df = spark.createDataFrame(rows, "file_path string, line_seq bigint, value string")
    got = assemble_records(df, block_lines=block_lines, fanout=2).orderBy("order_key").collect()
    assert [tuple(r) for r in got] == brute_force(rows)


def test_file_without_terminator_is_one_record(spark):
    rows = [("/f.txt", i, w) for i, w in enumerate(["no", "terminator", "here"])]
    df = spark.createDataFrame(rows, "file_path string, line_seq bigint, value string")
    got = assemble_records(df, block_lines=1, fanout=2).collect()
    assert [tuple(r) for r in got] == [(0, "/f.txt", "no terminator here")]


def test_real_lines_do_not_depend_on_layout(spark, data_dir):
    lines = spark.read.parquet(f"{data_dir}/sf0.001/narrative_lines.parquet")
    base = assemble_records(lines).orderBy("order_key").collect()
    small = assemble_records(lines.repartition(5), block_lines=7, fanout=3).orderBy("order_key").collect()
    assert base == small
    assert [r["order_key"] for r in base] == list(range(len(base)))


def test_lines_are_shuffled_by_file_and_block_never_to_one_partition(spark, data_dir):
    lines = spark.read.parquet(f"{data_dir}/sf0.001/narrative_lines.parquet")
    plan = line_blocks(lines, 1024, "final release.")._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"hashpartitioning\(file_path#\d+, block#\d+L", plan), plan
    assert "SinglePartition" not in plan


def test_keyed_join_of_file_offsets_gives_same_keys(spark):
    rows = to_rows(layouts())
    df = spark.createDataFrame(rows, "file_path string, line_seq bigint, value string")
    got = assemble_records(df, block_lines=2, fanout=2, broadcast_files_below=0).orderBy("order_key").collect()
    assert [tuple(r) for r in got] == brute_force(rows)


def test_every_text_column_is_read_once_after_it_is_stored(spark):
    lines = spark.createDataFrame([("a", i, v) for i, v in enumerate(wrapped(" ".join([R1, R2] * 30), 50))], "file_path string, line_seq bigint, value string")
    plan = assemble_records(lines, block_lines=5)._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert sum(bool(re.search(r"\binterior#", s)) for s in scans) == 1, scans
    assert not any("carry#" in s or "head#" in s for s in scans), scans  # read when the seams were stored
