"""A file holding most of the lines is still assembled by many tasks."""

from pyspark.sql import functions as F

from narrata.operators.assemble import assemble_records, line_blocks

from .test_assemble import R1, R2, brute_force


def test_hot_file_blocks_spread_over_partitions(spark):
    # Made-up corpus: one hot file with 90% of the lines, many small ones.
    hot = [("/landing/bulk.txt", i, (R1 if i % 2 else R2)) for i in range(9000)]
    small = [(f"/landing/f{j:03d}.txt", i, R1) for j in range(100) for i in range(10)]
    rows = hot + small
    lines = spark.createDataFrame(rows, "file_path string, line_seq bigint, value string").repartition(16)
    # At this size AQE would merge all shuffle partitions into one; the point
    # here is how blocks are keyed, so keep the shuffle's own partitions.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        blocks = line_blocks(lines, 64, "final release.").select("file_path", F.spark_partition_id().alias("pid"))
        hot_parts = blocks.where(F.col("file_path") == "/landing/bulk.txt").select("pid").distinct().count()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert hot_parts >= 4
    got = [tuple(r) for r in assemble_records(lines, block_lines=64, fanout=4).orderBy("order_key").collect()]
    assert got == brute_force(rows)
