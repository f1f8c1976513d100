"""Star schema and gold tables kept up to date over several batches of lines."""

import uuid

import pytest
from pyspark.sql import functions as F

from narrata.operators import metrics, star
from narrata.plans import live
from narrata.plans.silver import build_silver

from .compare import normalized

SCHEMA = "file_path string, file_name string, line_seq long, value string"


def order(city, brand, day):
    """A made-up record."""
    return (
        f"1. On March {day}, 2021, a customer from {city}, Norway placed an order for a red {brand} K7. It cleared inventory verification "
        f"before dispatch via rail. The shipment departed on March 9, 2021 with a delay of {day} days. The file closed after final release."
    )


def landed(spark, *rows):
    return spark.createDataFrame([(f, f, n, text) for f, n, text in rows], SCHEMA)


def members(spark, tables):
    return {name: {tuple(r[:-1]): r[-1] for r in spark.table(tables.table(name)).select(*natural, key).collect()} for name, (natural, key) in live.DIMENSIONS.items()}


def shown(spark, tables):
    names = ["dim_date", *live.DIMENSIONS, "fact_orders", "order_summary_kpis", "brand_performance"]
    return {name: normalized(spark.table(tables.table(name)).toPandas()) for name in names}


def test_keys_keep_their_meaning_and_failures_show_nothing(spark, monkeypatch):
    tables = live.LiveStar.of(f"made up {uuid.uuid4()}")
    one = [("a", 1, order("Oslo", "Orvane", 3)), ("a", 2, order("Moss", "Brill", 4)), ("b", 1, order("Oslo", "Orvane", 5))]
    tables.add_lines(spark, landed(spark, *one))
    first = members(spark, tables)
    before = shown(spark, tables)

    # A new file, a line more for an old one, and a line that was there.
    two = [("c", 1, order("Bergen", "Aster", 6)), ("a", 3, order("Alta", "Orvane", 7)), one[0]]
    write = metrics.brand_performance
    monkeypatch.setattr(metrics, "brand_performance", lambda orders: write(orders).withColumn("x", F.raise_error(F.lit("made to fail"))))
    with pytest.raises(Exception, match="made to fail"):
        tables.add_lines(spark, landed(spark, *two))
    assert shown(spark, tables) == before
    monkeypatch.undo()
    tables.add_lines(spark, landed(spark, *two))

    second = members(spark, tables)
    for name, keys in first.items():
        assert keys.items() <= second[name].items()
        assert len(set(second[name].values())) == len(second[name])
    assert ("Bergen", "NORWAY") in second["dim_location"] and ("Bergen", "NORWAY") not in first["dim_location"]

    silver = build_silver(landed(spark, *one, *two[:2])).silver
    orders = tables.orders(spark)
    assert normalized(orders.toPandas()) == normalized(silver.select(*orders.columns).toPandas())
    assert normalized(spark.table(tables.table("order_summary_kpis")).toPandas()) == normalized(metrics.order_summary_kpis(silver).toPandas())
    assert normalized(spark.table(tables.table("brand_performance")).toPandas()) == normalized(metrics.brand_performance(silver).toPandas())
    assert set(star.FACT_COLUMNS) < set(spark.table(tables.table("fact_orders")).columns)


def test_batches_hold_every_line_once(spark):
    lines = spark.range(100).select("id", F.timestamp_seconds(F.col("id") % 7).alias("ingested_at"))
    for batches in (1, 2, 3, 20):
        parts = [p.collect() for p in live.landed_until(lines, batches)]
        assert sorted(r.id for p in parts for r in p) == list(range(100))
    assert [p.count() for p in live.landed_until(lines.limit(0), 2)] == [0]
