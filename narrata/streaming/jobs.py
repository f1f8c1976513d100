"""Streaming jobs: continuous ingest, counts, parsing and reply screening.

Each stream reads an input folder's Parquet files as a file stream (files are
taken in arrival order) and records progress in a checkpoint under the
session's ``spark.checkpoint.dir``:

* Repeats are removed with a stateful ``dropDuplicates`` on the natural key, so
  a row re-delivered in any later batch is dropped, and per-batch work is
  proportional to the batch (the seen keys live in the state store; on a
  cluster use the RocksDB state store provider).
* Row outputs go to a catalog table through the file sink (``toTable``), which
  commits each micro-batch exactly once, also across a stop and restart.
* Counts are streaming aggregations in complete mode, written whole to a small
  table each batch (idempotent); distinct counts are a second, batch-side
  aggregation of that table.

The ``(spark, folder)`` functions run a stream until all present input is
consumed (``availableNow``) and return the result; run again after more files
land, a stream resumes where it stopped.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from narrata import grammar as g
from narrata.operators import questions as q
from narrata.operators.bronze import bronze_lines, lines_of_bronze
from narrata.operators.clean import SILVER_COLUMNS
from narrata.plans.silver import build_silver
from narrata.session import reliable_checkpoint
from narrata.sources.catalog import create_layers, schema_ddl
from narrata.sources.inputs import read_input
from narrata.streaming.sinks import ensure_table, overwrite_partition, replace_output, show_newest, stream_checkpoint

LINES_PER_HOUR_FILE_TABLE = f"{g.BRONZE_DB}.lines_per_hour_file"
QUESTIONS_PER_WINDOW_SESSION_TABLE = f"{g.GOLD_DB}.questions_per_window_session"
VERDICTS_TABLE = f"{g.GOLD_DB}.reply_verdicts"

BRONZE_SCHEMA = "value STRING, source_file STRING, file_name STRING, line_seq BIGINT, ingestion_ts TIMESTAMP"
SILVER_SCHEMA = (
    "record STRING, order_date DATE, city STRING, country STRING, vehicle_color STRING, "
    "vehicle_brand STRING, vehicle_model STRING, transport_mode STRING, shipment_date DATE, "
    "delay_days INT, rating INT, max_rating INT, inventory_verified BOOLEAN, payment_confirmed BOOLEAN, "
    "delivery_duration_days INT, is_late_delivery BOOLEAN, order_key BIGINT, record_created_at TIMESTAMP"
)


def input_stream(spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """Input table ``name`` of ``folder`` as a file stream, oldest files first.

    ``<folder>/<name>.parquet`` may be one file or a folder of landed files.
    """
    path = os.path.join(folder, f"{name}.parquet")
    schema = spark.read.option("recursiveFileLookup", "true").parquet(path).schema
    if os.path.isdir(path):
        source, pattern = path, "*.parquet"
    else:
        source, pattern = folder, f"{name}.parquet"
    reader = (
        spark.readStream.schema(schema)
        .option("latestFirst", "false")
        .option("pathGlobFilter", pattern)
        .option("recursiveFileLookup", "true")
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def _finish(query, name: str) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream {name} failed: {query.exception()}")


def _result(spark: SparkSession, table: str) -> DataFrame:
    """The stream's target table, with this session's file listing refreshed
    (the stream rewrote its files)."""
    spark.catalog.refreshTable(table)
    return spark.table(table)


def append_until_consumed(stream: DataFrame, table: str, checkpoint: str, name: str) -> None:
    """Append a row stream to ``table`` exactly once per micro-batch, until consumed."""
    query = (
        stream.writeStream.queryName(name)
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .toTable(table)
    )
    _finish(query, name)


def replace_until_consumed(aggregate: DataFrame, table: str, checkpoint: str, name: str) -> None:
    """Keep ``table`` equal to a streaming aggregate (complete mode), until consumed."""

    def write(batch: DataFrame, batch_id: int) -> None:
        replace_output(batch, table, checkpoint, batch_id)

    query = (
        aggregate.writeStream.queryName(name)
        .outputMode("complete")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    _finish(query, name)
    show_newest(aggregate.sparkSession, table, checkpoint, schema_ddl(aggregate))


# --- bronze ------------------------------------------------------------------


def bronze_rows(lines: DataFrame) -> DataFrame:
    """Streaming bronze rows: one per ``(file_path, line_seq)`` ever seen, value
    not ``''``; ``ingestion_ts`` is the micro-batch time."""
    kept = lines.where(F.col("value") != "").dropDuplicates(["file_path", "line_seq"])
    return kept.select(
        "value",
        F.col("file_path").alias("source_file"),
        "file_name",
        "line_seq",
        F.current_timestamp().alias("ingestion_ts"),
    )


def bronze_stream(spark: SparkSession, lines: DataFrame, checkpoint: str) -> None:
    """Ingest a stream of landed lines into bronze until consumed.

    A new checkpoint starts a new bronze table; an existing one resumes.
    """
    create_layers(spark)
    ensure_table(spark, g.BRONZE_TABLE, BRONZE_SCHEMA, checkpoint)
    append_until_consumed(bronze_rows(lines), g.BRONZE_TABLE, checkpoint, "bronze_stream_ingest")


def bronze_stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Landed lines streamed into the bronze table; returns the table."""
    create_layers(spark)
    checkpoint = stream_checkpoint(spark, "bronze", folder, g.BRONZE_TABLE)
    bronze_stream(spark, input_stream(spark, folder, "narrative_lines"), checkpoint)
    return _result(spark, g.BRONZE_TABLE)


# --- lines per hour ----------------------------------------------------------


def lines_per_hour_file(lines: DataFrame) -> DataFrame:
    """Streaming distinct lines per (UTC ingestion hour, file)."""
    distinct = lines.dropDuplicates(["file_path", "line_seq"])
    return distinct.groupBy(F.window("ingested_at", "1 hour").start.alias("window_start"), "file_path").agg(
        F.count(F.lit(1)).alias("lines")
    )


def lines_per_hour(per_file: DataFrame) -> DataFrame:
    """Lines and distinct files per hour from the per-(hour, file) counts."""
    return per_file.groupBy("window_start").agg(
        F.sum("lines").cast("long").alias("lines"), F.count(F.lit(1)).alias("files")
    )


def lines_ingested_per_hour_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Streaming count of landed lines and files per hour of ingestion time."""
    create_layers(spark)
    checkpoint = stream_checkpoint(spark, "lines_per_hour", folder, LINES_PER_HOUR_FILE_TABLE)
    stream = lines_per_hour_file(input_stream(spark, folder, "narrative_lines"))
    replace_until_consumed(stream, LINES_PER_HOUR_FILE_TABLE, checkpoint, "lines_per_hour")
    return lines_per_hour(_result(spark, LINES_PER_HOUR_FILE_TABLE))


# --- questions per window ----------------------------------------------------


def questions_per_window_session(questions: DataFrame) -> DataFrame:
    """Streaming question counts per (15-minute window, channel, session)."""
    distinct = questions.dropDuplicates(["question_id"])
    return distinct.groupBy(
        F.window("asked_at", "15 minutes").start.alias("window_start"), "channel", "session_id"
    ).agg(F.count(F.lit(1)).alias("questions"))


def questions_per_window(per_session: DataFrame) -> DataFrame:
    return per_session.groupBy("window_start", "channel").agg(
        F.sum("questions").cast("long").alias("questions"), F.count(F.lit(1)).alias("sessions")
    )


def question_volume_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Streaming count of questions and sessions per 15-minute window and channel."""
    create_layers(spark)
    checkpoint = stream_checkpoint(spark, "question_volume", folder, QUESTIONS_PER_WINDOW_SESSION_TABLE)
    stream = questions_per_window_session(input_stream(spark, folder, "chat_questions"))
    replace_until_consumed(stream, QUESTIONS_PER_WINDOW_SESSION_TABLE, checkpoint, "question_volume")
    return questions_per_window(_result(spark, QUESTIONS_PER_WINDOW_SESSION_TABLE))


# --- reply screening ---------------------------------------------------------


def screened_replies(replies: DataFrame, targets: DataFrame) -> DataFrame:
    """Streaming verdicts, one per reply ever seen (stream-static broadcast join)."""
    return q.screen_sql(q.extract_sql(q.extract_completion(replies)), targets)


def reply_screening_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Model replies screened as they arrive; one appended verdict per reply."""
    create_layers(spark)
    targets = read_input(spark, folder, "prompt_targets")
    checkpoint = stream_checkpoint(spark, "reply_screening", folder, VERDICTS_TABLE)
    ensure_table(spark, VERDICTS_TABLE, "reply_id BIGINT, question_id BIGINT, sql STRING, status STRING", checkpoint)
    stream = screened_replies(input_stream(spark, folder, "model_replies"), targets)
    append_until_consumed(stream, VERDICTS_TABLE, checkpoint, "reply_screening")
    return _result(spark, VERDICTS_TABLE)


# --- silver ------------------------------------------------------------------


@dataclass(frozen=True)
class IncrementalTables:
    """Tables of one incremental silver job.

    ``lines``: every line seen, by batch. ``records``: silver rows with the
    file they come from, by the batch that parsed the file. ``files``: which
    files each batch parsed. A file's rows count only for its latest batch.
    """

    lines: str
    records: str
    files: str

    @staticmethod
    def named(name: str) -> IncrementalTables:
        return IncrementalTables(*(f"{g.SILVER_DB}.{name}_{part}" for part in ("lines", "records", "files")))

    def ensure(self, spark: SparkSession, checkpoint: str) -> None:
        columns = {
            self.lines: "file_path STRING, line_seq BIGINT, value STRING",
            self.records: SILVER_SCHEMA + ", file_path STRING",
            self.files: "file_path STRING",
        }
        for table, schema in columns.items():
            ensure_table(spark, table, schema + ", batch_id BIGINT", checkpoint, "batch_id")

    def current(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """Silver rows as of the latest batch, or the latest below ``before``."""
        files, records = spark.table(self.files), spark.table(self.records)
        if before is not None:
            files, records = files.where(F.col("batch_id") < before), records.where(F.col("batch_id") < before)
        latest = files.groupBy("file_path").agg(F.max("batch_id").alias("batch_id"))
        return records.join(latest, ["file_path", "batch_id"], "left_semi")


def _numbered(records: DataFrame) -> DataFrame:
    """``copy``: tells equal records of one file apart, in key order."""
    return records.withColumn("copy", F.row_number().over(Window.partitionBy("file_path", "record").orderBy("order_key")))


def parse_new_lines(spark: SparkSession, lines: DataFrame, tables: IncrementalTables, batch_id: int) -> None:
    """Bring silver up to date with ``lines(file_path, line_seq, value)`` as batch ``batch_id``.

    Lines seen before are left out. Every file that has new lines is parsed
    again as a whole, with its earlier lines. Records that were there keep
    their key and load time; new ones are numbered after all earlier keys. A
    batch writes only its own partitions, so it can be repeated.
    """
    seen = spark.table(tables.lines).where(F.col("batch_id") < batch_id).drop("batch_id")
    new = reliable_checkpoint(lines.dropDuplicates(["file_path", "line_seq"]).join(seen, ["file_path", "line_seq"], "left_anti"))
    touched = reliable_checkpoint(new.select("file_path").distinct())
    whole = seen.join(touched, "file_path", "left_semi").unionByName(new)
    parts = build_silver(whole)
    silver = parts.silver.join(parts.extracted.select("order_key", "file_path"), "order_key")

    earlier = tables.current(spark, before=batch_id)
    start = spark.table(tables.records).where(F.col("batch_id") < batch_id).agg(F.max("order_key")).first()[0]
    known = _numbered(earlier.join(touched, "file_path", "left_semi")).select(
        "file_path", "record", "copy", F.col("order_key").alias("old_key"), F.col("record_created_at").alias("old_time")
    )
    kept = _numbered(silver).join(known, ["file_path", "record", "copy"], "left")
    kept = kept.withColumn("order_key", F.coalesce("old_key", F.col("order_key") + F.lit(0 if start is None else start + 1)))
    kept = kept.withColumn("record_created_at", F.coalesce("old_time", "record_created_at"))
    # All are derived from tables that they are written to: materialize first.
    overwrite_partition(reliable_checkpoint(kept.select(*silver.columns)), tables.records, "batch_id", batch_id)
    overwrite_partition(new, tables.lines, "batch_id", batch_id)
    overwrite_partition(touched, tables.files, "batch_id", batch_id)


def _silver_columns(records: DataFrame) -> DataFrame:
    return records.select(*SILVER_COLUMNS)


def silver_incremental_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Parse only files with lines not yet in the incremental silver tables; keep old rows and keys."""
    create_layers(spark)
    tables = IncrementalTables.named("incremental")
    tables.ensure(spark, "batches")
    last = spark.table(tables.files).agg(F.max("batch_id")).first()[0]
    lines = lines_of_bronze(bronze_lines(read_input(spark, folder, "narrative_lines")))
    parse_new_lines(spark, lines, tables, 0 if last is None else last + 1)
    return _silver_columns(tables.current(spark))


def silver_stream_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Lines streamed in; each micro-batch parses the files that it adds lines to."""
    create_layers(spark)
    tables = IncrementalTables.named("stream")
    checkpoint = stream_checkpoint(spark, "silver_stream", folder, tables.lines)
    tables.ensure(spark, checkpoint)

    def parse_batch(batch: DataFrame, batch_id: int) -> None:
        parse_new_lines(spark, lines_of_bronze(bronze_lines(batch)), tables, batch_id)

    query = (
        input_stream(spark, folder, "narrative_lines")
        .writeStream.queryName("silver_stream")
        .foreachBatch(parse_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    _finish(query, "silver_stream")
    for table in (tables.lines, tables.records, tables.files):
        spark.catalog.refreshTable(table)
    return _silver_columns(tables.current(spark))
