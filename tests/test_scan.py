"""The bucketed running aggregates equal a plain running aggregate."""

import random

import pytest

from narrata.operators.scan import exclusive_scan


@pytest.mark.parametrize("fanout,depth", [(2, 1), (3, 2), (1024, 2), (4, 0)])
def test_running_sum_and_following_min(spark, fanout, depth):
    rnd = random.Random(7)
    rows = []
    for key in ("a", "b", "c"):
        pos = 0
        for _ in range(rnd.randint(1, 40)):
            pos += rnd.randint(1, 5)
            rows.append((key, pos, rnd.choice([None, rnd.randint(0, 9)])))
    df = spark.createDataFrame(rows, "k string, p bigint, v bigint")
    sums = exclusive_scan(df, ["k"], ["p"], "v", "s", "sum", fanout=fanout, depth=depth)
    mins = exclusive_scan(df, ["k"], ["p"], "v", "m", "min", following=True, fanout=fanout, depth=depth)
    got_s = {(r.k, r.p): r.s for r in sums.collect()}
    got_m = {(r.k, r.p): r.m for r in mins.collect()}
    for k, p, _ in rows:
        before = [v for kk, pp, v in rows if kk == k and pp < p and v is not None]
        after = [v for kk, pp, v in rows if kk == k and pp > p and v is not None]
        assert got_s[(k, p)] == sum(before)
        assert got_m[(k, p)] == (min(after) if after else None)


def test_global_prefix_over_two_order_columns(spark):
    rows = [(f, g, n) for f in ("x", "y") for g, n in ((1, 2), (3, 1), (4, 5))]
    df = spark.createDataFrame(rows, "f string, g bigint, n bigint")
    out = exclusive_scan(df, [], ["f", "g"], "n", "o", "sum", fanout=2, depth=2)
    got = sorted((r.f, r.g, r.o) for r in out.collect())
    assert got == [("x", 1, 0), ("x", 3, 2), ("x", 4, 3), ("y", 1, 8), ("y", 3, 10), ("y", 4, 11)]


def test_ordered_index_is_binary_order_position(spark):
    from narrata.operators.scan import ordered_index

    names = [f"/landing/{c}{i:03d}.txt" for c in "bZaé" for i in range(50)]
    random.Random(3).shuffle(names)
    df = spark.createDataFrame([(n,) for n in names], "p string").repartition(7)
    got = {r.p: r.i for r in ordered_index(df, "p", "i", rows_per_partition=16).collect()}
    want = {n: i for i, n in enumerate(sorted(names, key=lambda s: s.encode("utf-8")))}
    assert got == want
