"""Rebuild order records from physical lines, in parallel.

The records of a file are the pieces of its text (lines joined in order with
one space, whitespace runs collapsed) cut after every terminator that is
followed by a space. Joining a whole file into one value would put the biggest
file -- possibly a third of the corpus -- into one task, so the work is split:

1. **Blocks.** Lines are grouped by ``(file_path, line_seq div block_lines)``.
   Each block's lines are joined in order, normalized and split at the
   terminator. Pieces strictly between two cuts of a block are whole records.
2. **Seams.** A block's text before its first cut (its *head*) and after its
   last cut (its *carry*; the whole block if it has no cut) are fragments of
   records that cross block borders. The carry of a block, the carries of the
   cut-less blocks after it, and the head of the next block with a cut form a
   *seam*. The next cut block is found with a bucketed following-min scan, so
   no window holds more than ``fanout`` rows; the number of bucket levels is
   chosen from the block count.
3. **Stitch.** Each seam's fragments are joined in order, normalized and split
   again, which finds terminators that straddle a block border.
4. **Keys.** Every group of records (a block's interior, a seam) gets a sort
   key inside its file; ``order_key`` is the record's zero-based position in
   ``(file_path, sort key, index)`` order: a bucketed prefix sum of group sizes
   inside each file, plus the records of the files before it, with files
   ranked by a distributed sort of their paths. The block table is stored by
   column: steps that count, find cuts or number groups read only its small
   columns, and each text column is read once.

The output never depends on line wrapping, block size or partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from narrata.functions.text import (
    non_empty_trimmed,
    normalize_whitespace,
    split_at_terminator,
    strip_leading_number,
)
from narrata.grammar import RECORD_TERMINATOR
from narrata.operators.scan import exclusive_scan, levels_needed, ordered_index
from narrata.session import reliable_checkpoint, stored_columns

# Sort key of the seam after a file's last cut block (beyond any block id).
_LAST_SEAM = 1 << 61

ASSEMBLED_SCHEMA = StructType(
    [
        StructField("order_key", LongType(), False),
        StructField("file_path", StringType(), True),
        StructField("record", StringType(), True),
    ]
)


def _join_in_order(items, text_field: str):
    """Join the ``text_field`` of structs in ascending order of their first field."""
    return F.array_join(F.transform(F.sort_array(items), lambda x: x[text_field]), " ")


def line_blocks(lines: DataFrame, block_lines: int, terminator: str) -> DataFrame:
    """One row per (file, block) with the block's pieces split at the terminator.

    ``lines`` has ``file_path, line_seq, value``. Lines with ``''`` or NULL value
    are dropped and exact repeats of a line collapse in the aggregation itself
    (``collect_set`` hashes, also map-side), so this also accepts
    undeduplicated input without an extra shuffle.
    """
    kept = lines.where(F.col("value") != "").select(
        "file_path",
        F.expr(f"line_seq div {int(block_lines)}").alias("block"),
        F.struct("line_seq", "value").alias("line"),
    )
    grouped = kept.groupBy("file_path", "block").agg(F.collect_set("line").alias("lines"))
    text = _join_in_order(F.col("lines"), "value")
    pieces = split_at_terminator(normalize_whitespace(text), terminator)
    blocks = grouped.select("file_path", "block", pieces.alias("pieces"))
    n = F.size("pieces")
    cut = blocks.select(
        "file_path",
        "block",
        (n > 1).alias("has_cut"),
        F.when(n > 1, F.col("pieces")[0]).alias("head"),
        F.element_at("pieces", -1).alias("carry"),
        non_empty_trimmed(F.filter("pieces", lambda x, i: (i > 0) & (i < n - 1))).alias("interior"),
    )
    return cut.withColumn("n_interior", F.size("interior"))


def record_offsets(sizes: DataFrame, n_blocks: int, fanout: int, broadcast_files_below: int) -> DataFrame:
    """Global offset of each record group from ``file_path, sort_key, n``.

    The offset is the group's position inside its file (a per-file scan) plus
    the records of all files before it in path order. Beyond ``fanout`` files,
    files are ranked by a distributed sort and their totals scanned by that
    rank, so no step holds more than ``fanout`` rows in a window. The file offsets are broadcast only
    when the file count is below ``broadcast_files_below``; beyond that they
    are joined by key (AQE splits the partition of a hot file).
    """
    in_file = exclusive_scan(
        sizes, ["file_path"], ["sort_key"], "n", "in_file", agg="sum", fanout=fanout,
        depth=levels_needed(2 * n_blocks + 1, fanout),
    )
    totals = sizes.groupBy("file_path").agg(F.sum("n").alias("total"))
    # Every file has a block, so few blocks means few files: no count needed.
    n_files = n_blocks if n_blocks <= fanout else totals.count()
    if n_files <= fanout:
        # Few files: one window over them is within the bound already.
        file_offsets = exclusive_scan(totals, [], ["file_path"], "total", "file_offset", agg="sum", depth=0)
    else:
        ranked = ordered_index(totals, "file_path", "file_rank", rows=n_files)
        file_offsets = exclusive_scan(
            ranked, [], ["file_rank"], "total", "file_offset", agg="sum", fanout=fanout,
            depth=levels_needed(n_files, fanout),
        )
    file_offsets = file_offsets.select("file_path", "file_offset")
    if n_files < broadcast_files_below:
        file_offsets = F.broadcast(file_offsets)
    return in_file.join(file_offsets, "file_path").select(
        "file_path", "sort_key", (F.col("file_offset") + F.col("in_file")).alias("offset")
    )


def assemble_records(
    lines: DataFrame,
    terminator: str = RECORD_TERMINATOR,
    block_lines: int = 1024,
    fanout: int = 1024,
    broadcast_files_below: int = 200_000,
) -> DataFrame:
    """Records of ``lines`` (``file_path, line_seq, value``) as
    ``order_key, file_path, record``.

    Per file, never across files: lines in ``line_seq`` order are joined with one
    space, whitespace runs become one space, the text is cut after every
    ``terminator`` followed by a space (the terminator stays, the space goes),
    pieces are trimmed, empty ones dropped, and one leading record number is
    removed. ``order_key`` is the zero-based position of the record when all are
    ordered by ``file_path`` and then position in file.
    """
    blocks = stored_columns(line_blocks(lines, block_lines, terminator))
    # Counting the stored blocks reads no column; it bounds the scans below
    # (a file has at most all blocks), so they use only as many bucket levels
    # as the data needs.
    n_blocks = blocks.count()
    per_file_depth = levels_needed(n_blocks, fanout)

    # Which seam each carry belongs to: the next block with a cut, if any.
    cut_ids = blocks.select(
        "file_path", "block", F.when(F.col("has_cut"), F.col("block")).alias("cut_block")
    )
    next_cut = exclusive_scan(
        cut_ids, ["file_path"], ["block"], "cut_block", "next_cut", agg="min",
        following=True, fanout=fanout, depth=per_file_depth,
    ).select("file_path", "block", F.coalesce("next_cut", F.lit(_LAST_SEAM)).alias("seam"))

    carries = blocks.join(next_cut, ["file_path", "block"]).select(
        "file_path", "seam", "block", F.col("carry").alias("text")
    )
    heads = blocks.where("has_cut").select(
        "file_path", F.col("block").alias("seam"), "block", F.col("head").alias("text")
    )
    fragments = carries.unionByName(heads)

    # Within a seam the carries come before the head of the seam's own block.
    seam_text = _join_in_order(F.collect_list(F.struct("block", "text")), "text")
    seams = fragments.groupBy("file_path", "seam").agg(seam_text.alias("text")).select(
        "file_path",
        (F.col("seam") * 2).alias("sort_key"),
        non_empty_trimmed(split_at_terminator(normalize_whitespace(F.col("text")), terminator)).alias(
            "records"
        ),
    )
    # Seams feed both the offsets and the records: compute them once (small).
    seams = reliable_checkpoint(seams)

    interiors = blocks.select(
        "file_path", "block", (F.col("block") * 2 + 1).alias("sort_key"), "interior", "n_interior"
    )

    sizes = interiors.select("file_path", "sort_key", F.col("n_interior").alias("n")).unionByName(
        seams.select("file_path", "sort_key", F.size("records").alias("n"))
    ).where("n > 0")
    offsets = record_offsets(sizes, n_blocks, fanout, broadcast_files_below)

    interior_offsets = offsets.where(F.col("sort_key") % 2 == 1).select(
        "file_path", F.expr("(sort_key - 1) div 2").alias("block"), "offset"
    )
    interior_records = interiors.join(interior_offsets, ["file_path", "block"]).select(
        "file_path", "offset", F.posexplode("interior").alias("pos", "piece")
    )
    seam_records = seams.join(offsets, ["file_path", "sort_key"]).select(
        "file_path", "offset", F.posexplode("records").alias("pos", "piece")
    )
    return interior_records.unionByName(seam_records).select(
        (F.col("offset") + F.col("pos")).alias("order_key"),
        "file_path",
        strip_leading_number(F.col("piece")).alias("record"),
    )
