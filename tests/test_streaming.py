"""Streams over input split into several landed files: same result as batch,
also after a stop and restart, and with re-delivered rows."""

import os
import re
import subprocess
import sys
import tempfile

import pytest
from pyspark.sql import functions as F

from narrata import grammar as g
from narrata.operators.bronze import bronze_lines
from narrata.streaming import jobs as sj
from narrata.streaming.sinks import stream_checkpoint


def land_in_parts(spark, source, name, parts):
    """Copy input table ``name`` as ``parts`` files, plus a re-delivery of the first part."""
    folder = tempfile.mkdtemp(prefix="landing-")
    out = os.path.join(folder, f"{name}.parquet")
    os.makedirs(out)
    df = spark.read.parquet(f"{source}/{name}.parquet").withColumn("__p", F.abs(F.hash(F.monotonically_increasing_id())) % parts)
    for i in range(parts):
        df.where(F.col("__p") == i).drop("__p").coalesce(1).write.parquet(os.path.join(out, f"part{i}"))
    return folder, df.drop("__p")


def test_bronze_stream_resumes_and_matches_batch(spark, data_dir):
    src = f"{data_dir}/sf0.001"
    folder, _ = land_in_parts(spark, src, "narrative_lines", 3)
    checkpoint = stream_checkpoint(spark, "bronze-test", folder, g.BRONZE_TABLE)
    # One file per micro-batch; the second run resumes from the checkpoint.
    sj.bronze_stream(spark, sj.input_stream(spark, folder, "narrative_lines", files_per_batch=1), checkpoint)
    first = spark.table(g.BRONZE_TABLE).count()
    # A re-delivered file arrives later: nothing is added twice.
    again = os.path.join(folder, "narrative_lines.parquet", "part9")
    spark.read.parquet(os.path.join(folder, "narrative_lines.parquet", "part0")).write.parquet(again)
    sj.bronze_stream(spark, sj.input_stream(spark, folder, "narrative_lines", files_per_batch=1), checkpoint)
    got = spark.table(g.BRONZE_TABLE).drop("ingestion_ts")
    want = bronze_lines(spark.read.parquet(f"{src}/narrative_lines.parquet")).drop("ingestion_ts")
    got_rows, want_rows = sorted(got.collect()), sorted(want.collect())
    assert len(got_rows) == first == len(want_rows)
    assert got_rows == want_rows


def test_reply_screening_stream_equals_batch_screen(spark, data_dir):
    from narrata.plans import jobs

    src = f"{data_dir}/sf0.001"
    folder, _ = land_in_parts(spark, src, "model_replies", 2)
    spark.read.parquet(f"{src}/prompt_targets.parquet").write.parquet(os.path.join(folder, "prompt_targets.parquet"))
    got = sj.reply_screening_stream(spark, folder)
    want = jobs.screen_sql(spark, src)
    assert sorted(got.collect()) == sorted(want.collect())


def test_lines_per_hour_counts_distinct_lines(spark, data_dir):
    src = f"{data_dir}/sf0.001"
    folder, lines = land_in_parts(spark, src, "narrative_lines", 2)
    got = {r.window_start: (r.lines, r.files) for r in sj.lines_ingested_per_hour_stream(spark, folder).collect()}
    keyed = lines.select(F.window("ingested_at", "1 hour").start.alias("w"), "file_path", "line_seq").distinct()
    want = {
        r.w: (r.lines, r.files)
        for r in keyed.groupBy("w").agg(F.count("*").alias("lines"), F.countDistinct("file_path").alias("files")).collect()
    }
    assert got == want


def test_question_volume_stream_equals_batch_counts(spark, data_dir):
    src = f"{data_dir}/sf0.001"
    folder, questions = land_in_parts(spark, src, "chat_questions", 3)
    got = {(r.window_start, r.channel): (r.questions, r.sessions) for r in sj.question_volume_stream(spark, folder).collect()}
    w = F.window("asked_at", "15 minutes").start.alias("w")
    want = {
        (r.w, r.channel): (r.q, r.s)
        for r in questions.groupBy(w, "channel").agg(F.count("*").alias("q"), F.countDistinct("session_id").alias("s")).collect()
    }
    assert got == want


def test_incremental_silver_keeps_rows_and_keys(spark, data_dir):
    from narrata.plans.silver import build_silver

    src = f"{data_dir}/sf0.001"
    all_lines = spark.read.parquet(f"{src}/narrative_lines.parquet")
    tables = sj.IncrementalTables.named("trial")
    tables.ensure(spark, "trial")
    # Half of every file's lines come first, the others later.
    columns = "file_path", "line_seq", "value"
    sj.parse_new_lines(spark, all_lines.where("line_seq % 2 = 0").select(*columns), tables, 0)
    halves = {r.order_key: (r.file_path, r.record) for r in tables.current(spark).collect()}
    sj.parse_new_lines(spark, all_lines.select(*columns), tables, 1)
    rows = tables.current(spark).collect()
    whole = {r.order_key: (r.file_path, r.record) for r in rows}
    assert len(whole) == len(rows)
    assert sorted(r for _, r in whole.values()) == sorted(r.record for r in build_silver(all_lines).silver.collect())
    # A key never changes its meaning, and unchanged records keep theirs.
    assert all(whole[k] == v for k, v in halves.items() if k in whole)
    assert {v for v in halves.values() if v in set(whole.values())} == {v for k, v in halves.items() if k in whole}
    sj.parse_new_lines(spark, all_lines.select(*columns), tables, 2)
    assert {r.order_key for r in tables.current(spark).collect()} == set(whole)


NEW_PROCESS = """
import sys
from pyspark.sql import SparkSession
from narrata.streaming import jobs
root, folder, job = sys.argv[1:]
spark = (SparkSession.builder.master("local[4]").config("spark.ui.enabled", "false")
    .config("spark.sql.shuffle.partitions", "4").config("spark.sql.warehouse.dir", root + "/warehouse")
    .config("spark.checkpoint.dir", root + "/checkpoints").getOrCreate())
rows = getattr(jobs, job)(spark, folder)
print("ROWS", rows.count(), sum(r[0] for r in rows.selectExpr("lines" if "lines" in rows.columns else "1").collect()))
"""


@pytest.mark.parametrize("job", ["bronze_stream_ingest", "lines_ingested_per_hour_stream"])
def test_streams_resume_in_a_new_process(spark, data_dir, job):
    lines = spark.read.parquet(f"{data_dir}/sf0.001/narrative_lines.parquet").where("value <> ''").dropDuplicates(["file_path", "line_seq"])
    root, landing = tempfile.mkdtemp(prefix="resume-"), tempfile.mkdtemp(prefix="landing-resume-")
    parts = [lines.where(f"pmod(hash(line_seq), 2) = {i}") for i in (0, 1)]

    def run():
        out = subprocess.run([sys.executable, "-c", NEW_PROCESS, root, landing, job], capture_output=True, text=True, timeout=300)
        return [int(n) for n in re.search(r"ROWS (\d+) (\d+)", out.stdout).groups()]

    parts[0].coalesce(1).write.parquet(f"{landing}/narrative_lines.parquet/first")
    assert run()[1] == parts[0].count()
    # The first file is archived, another one lands.
    os.rename(f"{landing}/narrative_lines.parquet/first", f"{root}/archived")
    parts[1].coalesce(1).write.parquet(f"{landing}/narrative_lines.parquet/second")
    assert run()[1] == lines.count()
    assert run()[1] == lines.count()


def test_silver_stream_parse_matches_batch_records(spark, data_dir):
    from narrata.plans.silver import build_silver

    src = f"{data_dir}/sf0.001"
    lines = spark.read.parquet(f"{src}/narrative_lines.parquet")
    folder = tempfile.mkdtemp(prefix="landing-files-")
    paths = sorted(r.file_path for r in lines.select("file_path").distinct().collect())
    for i, chunk in enumerate([paths[:3], paths[3:7], paths[7:]]):
        lines.where(F.col("file_path").isin(chunk)).coalesce(1).write.parquet(f"{folder}/narrative_lines.parquet/part{i}")
    rows = sj.silver_stream_parse(spark, folder).collect()
    assert len({r.order_key for r in rows}) == len(rows)
    assert sorted(r.record for r in rows) == sorted(r.record for r in build_silver(lines).silver.collect())


def test_stream_starts_over_when_its_table_is_gone(spark, data_dir):
    from narrata.plans import jobs

    src = f"{data_dir}/sf0.001"
    folder, _ = land_in_parts(spark, src, "model_replies", 2)
    spark.read.parquet(f"{src}/prompt_targets.parquet").write.parquet(os.path.join(folder, "prompt_targets.parquet"))
    first = sorted(sj.reply_screening_stream(spark, folder).collect())
    spark.sql(f"DROP TABLE {sj.VERDICTS_TABLE}")
    again = sorted(sj.reply_screening_stream(spark, folder).collect())
    assert first == again == sorted(jobs.screen_sql(spark, src).collect())


def test_bronze_stream_after_a_batch_refresh_of_its_table(spark, data_dir):
    from narrata.plans import refresh

    src = f"{data_dir}/sf0.001"
    folder, lines = land_in_parts(spark, src, "narrative_lines", 2)
    sj.bronze_stream_ingest(spark, folder)
    refresh.refresh_bronze(spark, lines)  # a batch job replaces the table
    # Then a new file lands: its lines under a new path.
    late = lines.withColumn("file_path", F.concat(F.col("file_path"), F.lit(".late")))
    late.coalesce(1).write.parquet(os.path.join(folder, "narrative_lines.parquet", "part_late"))
    got = sorted(sj.bronze_stream_ingest(spark, folder).drop("ingestion_ts").collect())
    want = sorted(bronze_lines(lines.unionByName(late)).drop("ingestion_ts").collect())
    assert len(got) == len(want) and got == want
