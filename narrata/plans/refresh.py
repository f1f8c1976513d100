"""Table refreshes: bronze, silver (with quarantine), star schema and gold.

Each refresh replaces its tables as a unit (see ``overwrite_tables``): all new
versions are written first and swapped in only when every write succeeded, so
a failed run leaves the previous tables and can be rerun from the start.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from narrata import grammar as g
from narrata.operators import metrics, star
from narrata.operators.bronze import bronze_lines, lines_of_bronze
from narrata.operators.clean import clean_orders, rejected_orders
from narrata.operators.files import redeliveries
from narrata.plans.silver import build_silver
from narrata.sources.catalog import NewVersions, create_layers, overwrite_table, overwrite_tables
from narrata.sources.inputs import FILE_LINEAGE, read_text_lines


def _row_counts(spark: SparkSession, counts: dict[str, int]) -> DataFrame:
    return spark.createDataFrame(
        [(name, int(n)) for name, n in counts.items()], "table_name string, row_count bigint"
    )


def refresh_bronze(spark: SparkSession, lines: DataFrame, fmt: str = "parquet") -> dict[str, int]:
    """Replace the bronze table with the distinct non-empty landed lines."""
    create_layers(spark)
    return {g.BRONZE_TABLE: overwrite_table(bronze_lines(lines), g.BRONZE_TABLE, fmt)}


def refresh_silver(spark: SparkSession, bronze: DataFrame, fmt: str = "parquet") -> dict[str, int]:
    """Parse bronze lines and replace the silver table and its quarantine."""
    create_layers(spark)
    parts = build_silver(lines_of_bronze(bronze))
    # Silver and quarantine are two writes of one extraction: keep it for both.
    extracted = parts.extracted.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        stamp = F.current_timestamp()
        return overwrite_tables(
            {g.SILVER_TABLE: clean_orders(extracted, stamp), g.REJECTED_TABLE: rejected_orders(extracted)}, fmt
        )
    finally:
        extracted.unpersist()


def refresh_without_redeliveries(spark: SparkSession, lines: DataFrame, fmt: str = "parquet") -> dict[str, int]:
    """Replace the silver and gold tables, leaving out files that were landed again unchanged.

    Those files are listed in ``REDELIVERED_TABLE``. The orders that stay have
    the keys that they have in a refresh with all files.
    """
    create_layers(spark)
    with NewVersions(spark, fmt) as new:
        copies = new.write(g.REDELIVERED_TABLE, redeliveries(lines))
        kept = build_silver(lines).extracted.join(copies, "file_path", "left_anti")
        silver = new.write(g.SILVER_TABLE, clean_orders(kept, F.current_timestamp()))
        for name, df in gold_tables(silver).items():
            new.write(name, df)
    return new.rows


def star_tables(silver: DataFrame) -> dict[str, DataFrame]:
    """The four dimensions and the fact, all from the same silver input."""
    location = star.dim_location(silver)
    vehicle = star.dim_vehicle(silver)
    transport = star.dim_transport(silver)
    return {
        g.DIM_DATE_TABLE: star.dim_date(silver),
        g.DIM_LOCATION_TABLE: location,
        g.DIM_VEHICLE_TABLE: vehicle,
        g.DIM_TRANSPORT_TABLE: transport,
        g.FACT_TABLE: star.fact_orders(silver, location, vehicle, transport),
    }


def refresh_star(spark: SparkSession, silver: DataFrame, fmt: str = "parquet") -> dict[str, int]:
    """Replace the four dimensions and the fact as one unit.

    The fact takes its keys from the new dimensions as written. No table is
    shown before all five are, so a failed refresh leaves the old ones, which
    fit each other.
    """
    create_layers(spark)
    with NewVersions(spark, fmt) as new:
        new.write(g.DIM_DATE_TABLE, star.dim_date(silver))
        location = new.write(g.DIM_LOCATION_TABLE, star.dim_location(silver))
        vehicle = new.write(g.DIM_VEHICLE_TABLE, star.dim_vehicle(silver))
        transport = new.write(g.DIM_TRANSPORT_TABLE, star.dim_transport(silver))
        new.write(g.FACT_TABLE, star.fact_orders(silver, location, vehicle, transport))
    return new.rows


def gold_tables(silver: DataFrame) -> dict[str, DataFrame]:
    return {
        g.KPI_TABLE: metrics.order_summary_kpis(silver),
        g.BRAND_TABLE: metrics.brand_performance(silver),
    }


def refresh_gold(spark: SparkSession, silver: DataFrame, fmt: str = "parquet") -> dict[str, int]:
    """Replace both gold KPI tables."""
    create_layers(spark)
    return overwrite_tables(gold_tables(silver), fmt)


def refresh_all(spark: SparkSession, lines: DataFrame, fmt: str = "parquet") -> DataFrame:
    """Bronze, silver, star and gold in order; one row per written table.

    Each layer reads the table the previous one wrote, so a rerun on the same
    input rebuilds the same tables (load-time columns aside).
    """
    return _row_counts(spark, refresh_bronze(spark, lines, fmt) | _refresh_from_bronze(spark, fmt))


def refresh_from_text(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The same from the text files under ``path``.

    Bronze then also has each line's file size, block start and length, and the
    file's modification time.
    """
    create_layers(spark)
    bronze = bronze_lines(read_text_lines(spark, path), lineage=FILE_LINEAGE, repeats=False)
    counts = {g.BRONZE_TABLE: overwrite_table(bronze, g.BRONZE_TABLE, fmt)}
    return _row_counts(spark, counts | _refresh_from_bronze(spark, fmt))


def _refresh_from_bronze(spark: SparkSession, fmt: str) -> dict[str, int]:
    counts = refresh_silver(spark, spark.table(g.BRONZE_TABLE), fmt)
    silver = spark.table(g.SILVER_TABLE)
    return counts | refresh_star(spark, silver, fmt) | refresh_gold(spark, silver, fmt)


def table_counts(spark: SparkSession, counts: dict[str, int]) -> DataFrame:
    """``table_name, row_count`` rows for a refresh's result."""
    return _row_counts(spark, counts)
