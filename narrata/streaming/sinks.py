"""Stream checkpoints and target tables for Structured Streaming jobs.

A stream's progress and its output belong together: the output folder is named
after the checkpoint. A new process, whose catalog may know no tables, finds
both again and resumes.
"""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from narrata.session import checkpoint_dir
from narrata.sources.catalog import folders_in, holds_files, point_table, same_folder, schema_ddl, table_folder


def _table_location(spark: SparkSession, table: str) -> str | None:
    if not spark.catalog.tableExists(table):
        return None
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'").collect()
    return rows[0]["data_type"] if rows else None


def output_folder(spark: SparkSession, table: str, checkpoint: str) -> str:
    """Where the stream with this checkpoint keeps the files of ``table``."""
    return f"{table_folder(spark, table)}-{os.path.basename(checkpoint.rstrip('/'))}"


def stream_checkpoint(spark: SparkSession, name: str, source: str, table: str) -> str:
    """Durable progress folder of stream ``name`` from ``source`` into ``table``.

    It lies under the folder that spark.checkpoint.dir names, and is keyed by
    the source, the target table and the warehouse. When the output is gone
    while progress remains, or another job has replaced the table, a new
    generation of the folder is used, so the stream starts over instead of
    resuming into the wrong table.
    """
    warehouse = spark.conf.get("spark.sql.warehouse.dir", "")
    tag = hashlib.sha256(f"{source}|{table}|{warehouse}".encode("utf-8")).hexdigest()[:12]
    root = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir(spark)
    base = os.path.join(root, "streams", f"{name}-{tag}")

    def usable(location: str) -> bool:
        output, shown = output_folder(spark, table, location), _table_location(spark, table)
        ours = shown is None or same_folder(spark, shown, output) or same_folder(spark, os.path.dirname(shown), output)
        return ours and holds_files(spark, output)

    location, generation = base, 0
    while has_progress(spark, location) and not usable(location):
        generation += 1
        location = f"{base}-{generation}"
    return location


def has_progress(spark: SparkSession, location: str) -> bool:
    """Whether a stream checkpoint already recorded a committed batch."""
    return holds_files(spark, os.path.join(location, "commits"))


def ensure_table(spark: SparkSession, table: str, schema: str, checkpoint: str, partition: str | None = None) -> None:
    """Show the output of the stream with this checkpoint as ``table``, empty if it is new.

    ``partition`` names a partition column (see ``overwrite_partition``).
    """
    output, shown = output_folder(spark, table, checkpoint), _table_location(spark, table)
    if shown is None or not same_folder(spark, shown, output):
        point_table(spark, table, output, schema, partition=partition)


def replace_output(batch: DataFrame, table: str, checkpoint: str, batch_id: int) -> None:
    """Keep ``batch`` as the newest version of ``table``; a repeated batch replaces its own."""
    output = output_folder(batch.sparkSession, table, checkpoint)
    batch.write.mode("overwrite").parquet(f"{output}/batch-{batch_id:012d}")
    show_newest(batch.sparkSession, table, checkpoint, schema_ddl(batch))


def show_newest(spark: SparkSession, table: str, checkpoint: str, schema: str) -> None:
    """Point ``table`` at its newest version, as a new process must before reading it."""
    output = output_folder(spark, table, checkpoint)
    versions = [v for v in folders_in(spark, output) if holds_files(spark, f"{output}/{v}/_SUCCESS")]
    point_table(spark, table, f"{output}/{versions[-1]}" if versions else f"{output}/none", schema)


def overwrite_partition(df: DataFrame, table: str, column: str, value: int) -> None:
    """Replace partition ``column = value`` of ``table`` with ``df`` (other
    partitions untouched), so rewriting a replayed batch is idempotent."""
    spark = df.sparkSession
    view = f"__partition_{uuid.uuid4().hex}"
    cols = [c for c in spark.table(table).columns if c != column]
    df.select(*cols).createOrReplaceTempView(view)
    try:
        select = ", ".join(f"`{c}`" for c in cols)
        spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION ({column} = {int(value)}) SELECT {select} FROM {view}")
    finally:
        spark.catalog.dropTempView(view)
