"""Exact search against brute force, with ties, repeated rows and unusable vectors."""

import math
import random

from pyspark.sql import functions as F

from narrata.llm import vectors

SCHEMA = "vec_id long, embedding array<float>, score string, rank string"


def brute_force(rows, k, scale, is_query):
    whole = {i: [math.floor(scale * x) for x in v] for i, v in rows if v and all(x is not None and math.isfinite(x) for x in v)}
    out = {}
    for q in filter(is_query, whole):
        scored = [(-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q and len(v) == len(whole[q])]
        out[q] = [(i, -s) for s, i in sorted(scored)[:k]]
    return out


def search(spark, rows, k=4):
    table = spark.createDataFrame([(i, v, "clash", "clash") for i, v in rows], SCHEMA)
    found = {}
    for r in vectors.top_k(table, F.col("vec_id") % 5 == 0, k=k, scale=64).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    return found


def test_equals_brute_force(spark):
    rng = random.Random(3)
    rows = [(i, [rng.choice([-1.5, -0.25, 0.0, 0.5, 2.0]) for _ in range(4)]) for i in range(700)]
    rows += [(1000 + i, [0.5, 0.5, 0.5, 0.5]) for i in range(300)]  # many ties
    assert search(spark, rows) == brute_force(rows, 4, 64, lambda i: i % 5 == 0)


def test_unusable_vectors_take_no_part(spark):
    rows = [(0, [1.0, 2.0]), (1, None), (2, [1.0, None]), (3, [float("nan"), 1.0]), (4, [float("inf"), 1.0]), (5, [1.0, 0.0]), (6, [3.0, 3.0, 3.0])]
    assert search(spark, rows) == {0: [(5, 64 * 64)], 5: [(0, 64 * 64)]}


def test_empty_table(spark):
    assert search(spark, []) == {}


def test_repeated_rows(spark):
    """A repeated query gets its ranks once; repeated candidates count each."""
    rows = [(0, [1.0]), (0, [1.0]), (0, [0.5]), (1, [4.0]), (2, [3.0]), (2, [3.0]), (3, [2.0]), (4, [1.0])]
    # Query 0 asks with 0.5, the smallest of its vectors.
    assert search(spark, rows) == {0: [(1, 32 * 256), (2, 32 * 192), (2, 32 * 192), (3, 32 * 128)]}


def test_many_blocks_of_queries_and_shards(spark, monkeypatch):
    monkeypatch.setattr(vectors, "QUERY_BLOCK", 7)
    monkeypatch.setattr(vectors, "SHARD_ROWS", 30)
    rng = random.Random(4)
    rows = [(i, [rng.choice([-1.5, 0.0, 0.5, 2.0]) for _ in range(rng.choice([2, 3]))]) for i in range(400)]
    assert search(spark, rows) == brute_force(rows, 4, 64, lambda i: i % 5 == 0)
