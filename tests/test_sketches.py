"""Approximate queries meet their error bounds, checked against brute force."""

import math

import pytest
from pyspark.sql import functions as F

from narrata.operators import metrics, questions
from narrata.plans.silver import build_silver


@pytest.fixture(scope="module")
def silver_rows(spark, data_dir):
    lines = spark.read.parquet(f"{data_dir}/sf0.01/narrative_lines.parquet")
    silver = build_silver(lines).silver
    return silver, silver.toPandas()


def rank_ok(values, got, p, tol=0.01):
    """``got`` is a value whose rank range comes within tol*n of rank ceil(p*n)."""
    values = sorted(values)
    n = len(values)
    target = math.ceil(p * n)
    lo = sum(1 for v in values if v < got) + 1
    hi = sum(1 for v in values if v <= got)
    return hi >= lo and lo - tol * n <= target <= hi + tol * n


def test_delay_quantiles(silver_rows):
    silver, pdf = silver_rows
    out = metrics.delay_quantiles_by_brand(silver).collect()
    known = pdf[pdf.delay_days.notna()]
    assert {r.vehicle_brand for r in out} == set(known.vehicle_brand)
    for r in out:
        vals = [int(v) for v in known[known.vehicle_brand == r.vehicle_brand].delay_days]
        assert r.known_delays == len(vals)
        assert rank_ok(vals, r.p50, 0.5) and rank_ok(vals, r.p90, 0.9)


def test_distinct_vehicles(silver_rows):
    silver, pdf = silver_rows
    out = {r.country: r.distinct_vehicles for r in metrics.approx_distinct_vehicles_by_country(silver).collect()}
    exact = pdf.groupby("country").apply(
        lambda g: len(set(zip(g.vehicle_brand, g.vehicle_model, g.vehicle_color))), include_groups=False
    )
    assert set(out) == set(exact.index)
    for country, n in exact.items():
        assert out[country] == n if n < 100 else abs(out[country] - n) <= 0.05 * n


def test_top_models(silver_rows):
    silver, pdf = silver_rows
    n = len(pdf)
    out = {(r.vehicle_brand, r.vehicle_model): r.est_orders for r in metrics.approx_top_models(silver).collect()}
    counts = pdf.groupby(["vehicle_brand", "vehicle_model"]).size()
    for pair, f in counts.items():
        if f >= 0.01 * n:
            assert pair in out and abs(out[pair] - f) <= 0.001 * n
        if f < 0.009 * n:
            assert pair not in out


def test_reply_latency(spark, data_dir):
    replies = spark.read.parquet(f"{data_dir}/sf0.01/model_replies.parquet")
    out = questions.reply_latency_quantiles(replies).collect()
    ok = (
        replies.dropDuplicates(["reply_id"])
        .where((F.col("http_status") == 200) & F.col("received_at").isNotNull())
        .select(
            questions.utc_date("requested_at").alias("day"),
            ((F.unix_micros("received_at") - F.unix_micros("requested_at")) / 1000.0).alias("ms"),
        )
        .toPandas()
    )
    assert {r.day for r in out} == set(ok.day)
    for r in out:
        vals = list(ok[ok.day == r.day].ms)
        assert r.replies == len(vals)
        assert rank_ok(vals, r.p50_ms, 0.5) and rank_ok(vals, r.p95_ms, 0.95)


def test_distinct_vehicles_sketch_path_within_bound(spark):
    # Made-up orders: one large country (5,000 distinct vehicles, repeated) and one small.
    big = spark.range(20000).select(
        F.lit("BIGLAND").alias("country"),
        F.concat(F.lit("B"), (F.col("id") % 50).cast("string")).alias("vehicle_brand"),
        F.concat(F.lit("M"), (F.col("id") % 100).cast("string")).alias("vehicle_model"),
        F.lit("Red").alias("vehicle_color"),
    )
    small = spark.createDataFrame([("TINY", "B1", "M1", "Red"), ("TINY", "B1", "M1", "Blue")], big.schema)
    out = {r.country: r.distinct_vehicles for r in metrics.approx_distinct_vehicles_by_country(big.unionByName(small)).collect()}
    exact_big = big.select("vehicle_brand", "vehicle_model").distinct().count()
    assert exact_big == 100 and out["TINY"] == 2
    many = spark.range(200000).select(
        F.lit("HUGE").alias("country"),
        (F.col("id") % 5000).cast("string").alias("vehicle_brand"),
        F.lit("M").alias("vehicle_model"),
        F.lit("Red").alias("vehicle_color"),
    )
    got = metrics.approx_distinct_vehicles_by_country(many).collect()[0].distinct_vehicles
    assert abs(got - 5000) <= 0.05 * 5000


def test_rollup_and_models_of_no_orders(spark):
    none = spark.createDataFrame([], "country string, city string, delay_days int, vehicle_brand string, vehicle_model string")
    assert [tuple(r) for r in metrics.delay_rollup_country_city(none).collect()] == [("all", None, None, 0, None)]
    assert metrics.approx_top_models(none).count() == 0
