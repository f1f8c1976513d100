"""Files that were landed again count once."""

from collections import defaultdict
from datetime import datetime

from pyspark.sql import functions as F

from narrata import grammar as g
from narrata.operators import metrics
from narrata.operators.files import redeliveries
from narrata.plans import refresh
from narrata.plans.silver import build_silver

from .compare import normalized


def copies_by_hand(rows):
    files = defaultdict(lambda: (set(), set()))
    for path, name, seq, value, mtime in rows:
        files[path, name][0].add((seq, value))
        files[path, name][1].add(mtime)
    groups = defaultdict(list)
    for (path, name), (lines, times) in files.items():
        groups[name, frozenset(lines)].append((min(times), path.encode(), path))
    return {(path, name, min(same)[2]) for (name, _), same in groups.items() for _, _, path in same if path != min(same)[2]}


def test_copies_have_the_same_name_and_lines(spark):
    def file(path, lines, day, name="f.txt"):
        return [(path, name, i, v, datetime(2024, 1, day)) for i, v in enumerate(lines) if v is not None]

    rows = file("b", ["x", "", "y"], 2) + file("a", ["x", "", "y"], 3) + file("B", ["x", "", "y"], 2)
    rows += file("other text", ["x", "", "Y"], 4) + file("other order", ["y", "", "x"], 4) + file("no empty line", ["x", None, "y"], 4)
    rows += file("other name", ["x", "", "y"], 4, "g.txt") + file("alone", ["z"], 1, "h.txt") + rows[:2]
    lines = spark.createDataFrame(rows, "file_path string, file_name string, line_seq long, value string, file_mtime timestamp")
    want = {("b", "f.txt", "B"), ("a", "f.txt", "B")}
    assert copies_by_hand(rows) == want == set(map(tuple, redeliveries(lines).collect()))


def test_orders_keep_their_keys_and_gold_counts_them_once(spark, data_dir):
    landed = spark.read.parquet(f"{data_dir}/sf0.001/narrative_lines.parquet").select("file_path", "file_name", "line_seq", "value", "file_mtime")
    # One file more, landed again a day later.
    path = landed.agg(F.min("file_path")).first()[0]
    again = landed.where(F.col("file_path") == path).withColumn("file_path", F.lit("/again/x")).withColumn("file_mtime", F.expr("file_mtime + interval 1 day"))
    lines = landed.union(again)
    copies = copies_by_hand(map(tuple, lines.collect()))
    assert "/again/x" in {c[0] for c in copies}

    parts = build_silver(lines)
    dropped = parts.extracted.where(F.col("file_path").isin([c[0] for c in copies])).select("order_key")
    columns = [c for c in parts.silver.columns if c != "record_created_at"]
    want = parts.silver.select(columns).join(dropped, "order_key", "left_anti").select(columns).orderBy("order_key").collect()
    refresh.refresh_without_redeliveries(spark, lines)
    silver = spark.table(g.SILVER_TABLE)
    assert silver.select(columns).orderBy("order_key").collect() == want and len(want) < parts.silver.count()
    assert set(map(tuple, spark.table(g.REDELIVERED_TABLE).collect())) == copies
    assert normalized(spark.table(g.KPI_TABLE).toPandas()) == normalized(metrics.order_summary_kpis(silver).toPandas())
