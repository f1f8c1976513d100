"""Bronze lines: landed lines with file lineage, deduplicated, empties dropped."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BRONZE_COLUMNS = ("value", "source_file", "file_name", "line_seq", "ingestion_ts")


def bronze_lines(
    lines: DataFrame, load_time: Column | None = None, lineage: Sequence[str] = (), repeats: bool = True
) -> DataFrame:
    """One row per distinct ``(file_path, line_seq)`` whose value is not ``''``.

    Text is kept byte for byte (whitespace-only lines stay). ``source_file`` is
    the file path and ``ingestion_ts`` one load time for the whole run. Repeats
    of a line are copies, so ``dropDuplicates`` on the key keeps any of them;
    its partial aggregation drops most copies before the shuffle; lines without
    ``repeats`` aren't shuffled. ``lineage`` names more columns to keep.
    """
    stamp = load_time if load_time is not None else F.current_timestamp()
    kept = lines.where(F.col("value") != "")
    if repeats:
        kept = kept.dropDuplicates(["file_path", "line_seq"])
    return kept.select(
        "value",
        F.col("file_path").alias("source_file"),
        "file_name",
        "line_seq",
        stamp.alias("ingestion_ts"),
        *lineage,
    )


def lines_of_bronze(bronze: DataFrame) -> DataFrame:
    """Bronze rows in the shape record assembly reads."""
    return bronze.select(F.col("source_file").alias("file_path"), "line_seq", "value")
