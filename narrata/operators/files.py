"""File-level views of the landed lines: lineage per file and redeliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from narrata.session import reliable_checkpoint

from narrata.operators.clean import is_valid


def file_lineage_summary(lines: DataFrame, extracted: DataFrame) -> DataFrame:
    """Per landed file: line rows, distinct lines, empty lines, records, valid
    orders, first modification time and last ingestion time.

    Lines are first reduced per ``(file_path, line_seq)`` and then per file, so
    a file with a third of all lines is still aggregated in parallel. Record
    counts come from the extracted records, whose validity is silver's.
    """
    per_line = lines.groupBy("file_path", "line_seq").agg(
        F.count(F.lit(1)).alias("rows"),
        F.max((F.col("value") == "").cast("int")).alias("empty"),
        F.min("file_name").alias("file_name"),
        F.min("file_mtime").alias("first_mtime"),
        F.max("ingested_at").alias("last_ingested_at"),
    )
    per_file = per_line.groupBy("file_path").agg(
        F.min("file_name").alias("file_name"),
        F.sum("rows").cast("long").alias("line_rows"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("empty").cast("long").alias("empty_lines"),
        F.min("first_mtime").alias("first_mtime"),
        F.max("last_ingested_at").alias("last_ingested_at"),
    )
    records = extracted.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(is_valid(), 1)).alias("valid_orders"),
    )
    return per_file.join(records, "file_path", "left").select(
        "file_path",
        "file_name",
        "line_rows",
        "lines",
        "empty_lines",
        F.coalesce("records", F.lit(0)).cast("long").alias("records"),
        F.coalesce("valid_orders", F.lit(0)).cast("long").alias("valid_orders"),
        "first_mtime",
        "last_ingested_at",
    )


def redelivered_files(lines: DataFrame) -> DataFrame:
    """File names delivered under two or more paths, with whether all copies
    hold the same ``(line_seq, value)`` set.

    Exact: each distinct pair is counted over the paths holding it; the sets
    are equal exactly when every pair is held by every path of the name.
    """
    paths = lines.groupBy("file_name", "file_path").agg(
        F.min("file_mtime").alias("first_mtime"), F.max("file_mtime").alias("last_mtime")
    )
    names = paths.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.min("first_mtime").alias("first_mtime"),
        F.max("last_mtime").alias("last_mtime"),
    ).where(F.col("deliveries") >= 2)
    pairs = (
        lines.select("file_name", "file_path", "line_seq", "value")
        .join(names.select("file_name"), "file_name", "left_semi")
        .distinct()
        .groupBy("file_name", "line_seq", "value")
        .agg(F.count(F.lit(1)).alias("holders"))
        .groupBy("file_name")
        .agg(F.min("holders").alias("min_holders"))
    )
    return names.join(pairs, "file_name", "left").select(
        "file_name",
        "deliveries",
        "first_mtime",
        "last_mtime",
        (F.coalesce(F.col("min_holders"), F.col("deliveries")) == F.col("deliveries")).alias(
            "same_content"
        ),
    )


def redeliveries(lines: DataFrame) -> DataFrame:
    """``file_path, file_name, original_path`` of every file that was landed again unchanged.

    Files are copies if they have the same name and the same lines at the same
    places. The original is the one modified first, the smaller path of equals;
    repeated rows of a line don't matter. Files are grouped by a digest of
    their lines that doesn't depend on order, which takes no sort and no text
    through a shuffle; then the copies' lines are compared with the original's.
    """
    hashes = [F.xxhash64(F.lit(seed), "line_seq", "value") for seed in (1, 2)]
    once = lines.groupBy("file_path", "file_name", "line_seq").agg(F.min("file_mtime").alias("mtime"), *(F.min(h).alias(f"h{i}") for i, h in enumerate(hashes)))
    digests = once.groupBy("file_path", "file_name").agg(
        F.min("mtime").alias("mtime"), F.count(F.lit(1)).alias("n"), F.bit_xor("h0").alias("h0"), F.bit_xor("h1").alias("h1")
    )
    same = ["file_name", "n", "h0", "h1"]
    first = F.min(F.struct("mtime", F.col("file_path").cast("binary").alias("place"), "file_path"))
    originals = digests.groupBy(*same).agg(first["file_path"].alias("original_path"), F.count(F.lit(1)).alias("files")).where("files > 1")
    copies = digests.join(originals, same).where("file_path <> original_path").select("file_path", "file_name", "original_path", "n")
    copies = reliable_checkpoint(copies)

    text = lines.select("file_path", "line_seq", "value").distinct()
    copied = text.join(copies.select("file_path", "original_path"), "file_path")
    original = text.join(copies.select(F.col("original_path").alias("file_path")).distinct(), "file_path", "left_semi")
    equal = copied.alias("c").join(original.alias("o"), F.expr("c.original_path = o.file_path and c.line_seq = o.line_seq and c.value = o.value"))
    confirmed = equal.groupBy("c.file_path").agg(F.count(F.lit(1)).alias("n"))
    return copies.join(confirmed, ["file_path", "n"], "left_semi").drop("n")
