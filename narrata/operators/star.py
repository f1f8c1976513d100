"""Star schema over silver orders: four dimensions and the order fact.

Surrogate keys depend only on the input: members are spread over a fixed
number of hash buckets, numbered in natural-key order inside each bucket, and
each bucket is offset by the sizes of the buckets before it. Every step is
distributed; the only single-partition step is the scan over ``buckets`` bucket
sizes, a table whose size is bounded by that parameter (and so safe to
broadcast). Keys are dense ``0..n-1`` and stable across reruns on equal input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DATE_KEYED = ("order_date", "shipment_date")


def date_key(col: Column) -> Column:
    """A date as the integer yyyymmdd (2021-03-09 -> 20210309)."""
    return (F.year(col) * 10000 + F.month(col) * 100 + F.dayofmonth(col)).cast("int")


def surrogate_keys(
    members: DataFrame, natural: Sequence[str], key: str, buckets: int = 256
) -> DataFrame:
    """Add a dense, reproducible bigint ``key`` to distinct ``members``."""
    natural = list(natural)
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in natural]), F.lit(buckets))
    ranked = members.withColumn("__bucket", bucket).withColumn(
        "__rank", F.row_number().over(Window.partitionBy("__bucket").orderBy(*natural)) - 1
    )
    sizes = ranked.groupBy("__bucket").agg(F.count(F.lit(1)).alias("__n"))
    before = Window.orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("__bucket", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset"))
    return ranked.join(F.broadcast(offsets), "__bucket").select(
        *natural, (F.col("__offset") + F.col("__rank")).cast("long").alias(key)
    )


def dim_date(silver: DataFrame) -> DataFrame:
    """Observed order and shipment dates (one scan), with key and calendar parts."""
    dates = silver.select(F.explode(F.array(*[F.col(c) for c in DATE_KEYED])).alias("date"))
    dates = dates.where(F.col("date").isNotNull()).distinct()
    d = F.col("date")
    return dates.select(
        d,
        date_key(d).alias("date_key"),
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        F.quarter(d).alias("quarter"),
        F.dayofmonth(d).alias("day"),
    )


def dimension(silver: DataFrame, natural: Sequence[str], key: str) -> DataFrame:
    """Distinct members of ``natural`` (compared exactly, '' included) with keys."""
    return surrogate_keys(silver.select(*natural).distinct(), natural, key)


LOCATION = (("city", "country"), "location_key")
VEHICLE = (("vehicle_brand", "vehicle_model", "vehicle_color"), "vehicle_key")
TRANSPORT = (("transport_mode",), "transport_key")


def dim_location(silver: DataFrame) -> DataFrame:
    return dimension(silver, *LOCATION)


def dim_vehicle(silver: DataFrame) -> DataFrame:
    return dimension(silver, *VEHICLE)


def dim_transport(silver: DataFrame) -> DataFrame:
    return dimension(silver, *TRANSPORT)


FACT_COLUMNS = (
    "order_key", "order_date_key", "shipment_date_key", "location_key", "vehicle_key",
    "transport_key", "delay_days", "rating", "delivery_duration_days", "is_late_delivery",
    "inventory_verified", "payment_confirmed",
)


def fact_orders(
    silver: DataFrame, location: DataFrame, vehicle: DataFrame, transport: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """One fact row per silver row with date keys, dimension keys and the columns ``keep``.

    Left equi-joins on the natural keys; the dimensions are aggregates of
    silver, so AQE turns these into broadcast joins when they are small and
    keeps shuffle joins when they are not. The date dimension is not joined:
    its key is computed from the date.
    """
    out = (
        silver.join(location, list(LOCATION[0]), "left")
        .join(vehicle, list(VEHICLE[0]), "left")
        .join(transport, list(TRANSPORT[0]), "left")
    )
    return out.select(
        "order_key",
        date_key(F.col("order_date")).alias("order_date_key"),
        date_key(F.col("shipment_date")).alias("shipment_date_key"),
        *FACT_COLUMNS[3:],
        *keep,
    )


def star_integrity_checks(
    silver: DataFrame,
    dates: DataFrame,
    location: DataFrame,
    vehicle: DataFrame,
    transport: DataFrame,
    fact: DataFrame,
) -> DataFrame:
    """Eight checks, all 0 for a correct build: row counts, key uniqueness,
    foreign keys that are NULL or missing from their dimension."""

    def dup(dim: DataFrame, key: str) -> DataFrame:
        counted = dim.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
        return counted.agg(F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).alias("v"))

    def orphans(key: str, dim: DataFrame) -> DataFrame:
        keys = dim.select(key).distinct()
        missing = fact.select(key).join(keys, key, "left_anti")
        return missing.agg(F.count(F.lit(1)).alias("v"))

    date_keys = dates.select(F.col("date_key")).distinct()
    bad_dates = (
        fact.select("order_key", F.col("order_date_key").alias("date_key"))
        .join(date_keys, "date_key", "left_anti")
        .select("order_key")
        .unionByName(
            fact.select("order_key", F.col("shipment_date_key").alias("date_key"))
            .join(date_keys, "date_key", "left_anti")
            .select("order_key")
        )
        .agg(F.countDistinct("order_key").alias("v"))
    )
    counts = (
        fact.select(F.lit(1).alias("side"))
        .unionByName(silver.select(F.lit(-1).alias("side")))
        .agg(F.abs(F.coalesce(F.sum("side"), F.lit(0))).alias("v"))
    )

    checks = [
        ("fact_row_count_diff", counts),
        ("duplicate_location_key", dup(location, "location_key")),
        ("duplicate_vehicle_key", dup(vehicle, "vehicle_key")),
        ("duplicate_transport_key", dup(transport, "transport_key")),
        ("orphan_location_key", orphans("location_key", location)),
        ("orphan_vehicle_key", orphans("vehicle_key", vehicle)),
        ("orphan_transport_key", orphans("transport_key", transport)),
        ("orphan_date_key", bad_dates),
    ]
    parts = [df.select(F.lit(name).alias("check_name"), F.col("v").cast("long").alias("violations")) for name, df in checks]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
