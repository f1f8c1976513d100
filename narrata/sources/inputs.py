"""Reading landed inputs: the line table, other Parquet inputs, or raw text files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_input(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """An input table stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def narrative_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Landed lines: ``file_path, file_name, line_seq, value, file_mtime, ingested_at``."""
    return read_input(spark, folder, "narrative_lines")


#: What a text scan also tells of each line's file and block.
FILE_LINEAGE = ("file_mtime", "file_size", "block_start", "block_length")


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Text files under ``path``, also in folders below it, as landed lines: one row per physical line.

    Gives the columns of the line table, and size, block start and block length
    of the file part a line was read from. Lines end at LF, CR LF or CR; a byte
    order mark isn't text. ``line_seq`` is the block's start plus the line's
    index inside the block: at most one line starts per byte, so it is unique
    and ascending within a file (with gaps), which is all record assembly
    needs. The index comes from a window per block, so no window is larger
    than one input split.
    """
    raw = spark.read.option("recursiveFileLookup", "true").text(path).select(
        "value",
        "_metadata.file_path",
        "_metadata.file_name",
        F.col("_metadata.file_modification_time").alias("file_mtime"),
        "_metadata.file_size",
        F.col("_metadata.file_block_start").alias("block_start"),
        F.col("_metadata.file_block_length").alias("block_length"),
        F.monotonically_increasing_id().alias("scan_seq"),
    )
    w = Window.partitionBy("file_path", "block_start").orderBy("scan_seq")
    return raw.select(
        "file_path",
        "file_name",
        (F.col("block_start") + F.row_number().over(w) - 1).alias("line_seq"),
        "value",
        F.current_timestamp().alias("ingested_at"),
        *FILE_LINEAGE,
    )
