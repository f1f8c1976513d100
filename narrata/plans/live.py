"""A star schema and gold tables that grow with newly landed lines.

The silver rows are kept batch by batch (``IncrementalTables``), and the fact
table has a partition for each batch. An update parses the files with new
lines, gives keys to dimension members not seen before, and writes only the
fact partitions whose orders changed.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from narrata.operators import metrics, star
from narrata.operators.bronze import bronze_lines, lines_of_bronze
from narrata.session import reliable_checkpoint
from narrata.sources.catalog import NewVersions, create_layers, make_folder, partition_folders, point_partition, point_table, schema_ddl, table_folder
from narrata.sources.inputs import narrative_lines
from narrata.streaming.jobs import IncrementalTables, parse_new_lines
from narrata.streaming.sinks import ensure_table, overwrite_partition

#: Dimensions by table name: natural columns and surrogate key.
DIMENSIONS = {"dim_location": star.LOCATION, "dim_vehicle": star.VEHICLE, "dim_transport": star.TRANSPORT}


@dataclass(frozen=True)
class LiveStar:
    """The tables that one history of landed lines keeps up to date, all in database ``db``.

    ``dim_*``, ``fact_orders``, ``order_summary_kpis`` and ``brand_performance``
    are for readers. The ``known_*`` tables hold every dimension member ever
    seen, by the batch that brought it; nothing is ever taken out of them, so a
    key keeps its meaning for good.
    """

    db: str
    history: IncrementalTables

    @staticmethod
    def of(source: str) -> LiveStar:
        """The tables for the lines that land in ``source``."""
        tag = hashlib.sha256(source.encode()).hexdigest()[:8]
        return LiveStar(f"orders_live_{tag}", IncrementalTables.named(f"live_{tag}"))

    def table(self, name: str) -> str:
        return f"{self.db}.{name}"

    def add_lines(self, spark: SparkSession, lines: DataFrame) -> None:
        """Take in landed lines as the next batch and bring all tables up to date.

        If it fails, readers still see all tables as before, and the next call
        makes up for it, with or without new lines.
        """
        create_layers(spark)
        create_layers(spark, [self.db])
        self.history.ensure(spark, "batches")
        last = spark.table(self.history.files).agg(F.max("batch_id")).first()[0]
        parse_new_lines(spark, lines_of_bronze(bronze_lines(lines)), self.history, 0 if last is None else last + 1)
        self.update(spark)

    def update(self, spark: SparkSession) -> None:
        """Bring the star schema and the gold tables in line with the silver rows."""
        fact = self.table("fact_orders")
        changed, newest = self._changed_batches(spark, fact)
        if not changed:
            return
        orders = self.history.current(spark)
        new = reliable_checkpoint(orders.where(F.col("batch_id").isin(changed)).drop("record"))
        known = {name: self._with_new_members(spark, new, name, *columns, newest) for name, columns in DIMENSIONS.items()}
        dates = self._with_new_dates(spark, new, newest)

        # Every dimension only grows, so the old fact fits the new ones too.
        with NewVersions(spark) as versions:
            versions.write(self.table("dim_date"), dates)
            dims = [versions.write(self.table(name), members) for name, members in known.items()]
            facts = star.fact_orders(new, *dims, keep=["batch_id"])
            folder = f"{table_folder(spark, fact)}-parts/{newest:012d}-{uuid.uuid4().hex[:8]}"
            facts.write.partitionBy("batch_id").parquet(folder)
            versions.write(self.table("order_summary_kpis"), metrics.order_summary_kpis(orders))
            versions.write(self.table("brand_performance"), metrics.brand_performance(orders))
        if not spark.catalog.tableExists(fact):
            point_table(spark, fact, f"{table_folder(spark, fact)}-parts/none", schema_ddl(facts), partition="batch_id")
        for batch in changed:
            part = f"{folder}/batch_id={batch}"
            make_folder(spark, part)  # a batch may have no valid orders left
            point_partition(spark, fact, "batch_id", batch, part)

    def _changed_batches(self, spark: SparkSession, fact: str) -> tuple[list[int], int]:
        """Batches whose fact partition is missing or older than a later parse of their files; the newest batch."""
        files = spark.table(self.history.files)
        latest = files.groupBy("file_path").agg(F.max("batch_id").alias("latest"))
        rows = files.join(latest, "file_path").groupBy("batch_id").agg(F.max("latest").alias("latest")).collect()
        # A partition's folder begins with the newest batch of its time.
        shown = {int(b): int(re.search(r"-parts/(\d+)-", path)[1]) for b, path in partition_folders(spark, fact).items()}
        return sorted(r.batch_id for r in rows if shown.get(r.batch_id, -1) < r.latest), max((r.batch_id for r in rows), default=-1)

    def _known(self, spark: SparkSession, name: str, schema: str, newest: int) -> tuple[str, DataFrame]:
        table = self.table(f"known_{name}")
        ensure_table(spark, table, f"{schema}, batch_id BIGINT", "batches", "batch_id")
        return table, spark.table(table).where(F.col("batch_id") < newest).drop("batch_id")

    def _with_new_members(self, spark: SparkSession, orders: DataFrame, name: str, natural: Iterable[str], key: str, newest: int) -> DataFrame:
        natural = list(natural)
        table, known = self._known(spark, name, ", ".join(f"{c} STRING" for c in natural) + f", {key} BIGINT", newest)
        unseen = orders.select(*natural).distinct().join(known, natural, "left_anti")
        after = known.agg(F.coalesce(F.max(key) + 1, F.lit(0))).first()[0]
        keyed = star.surrogate_keys(unseen, natural, key).withColumn(key, F.col(key) + after)
        overwrite_partition(reliable_checkpoint(keyed), table, "batch_id", newest)
        return spark.table(table).drop("batch_id")

    def _with_new_dates(self, spark: SparkSession, orders: DataFrame, newest: int) -> DataFrame:
        dates = star.dim_date(orders)
        table, known = self._known(spark, "dim_date", schema_ddl(dates), newest)
        overwrite_partition(reliable_checkpoint(dates.join(known, "date", "left_anti")), table, "batch_id", newest)
        return spark.table(table).drop("batch_id")

    def orders(self, spark: SparkSession) -> DataFrame:
        """One row per fact row, with what its keys stand for."""
        dates = spark.table(self.table("dim_date"))
        out = spark.table(self.table("fact_orders"))
        for column in star.DATE_KEYED:
            out = out.join(dates.select(F.col("date").alias(column), F.col("date_key").alias(f"{column}_key")), f"{column}_key")
        for name, (_, key) in DIMENSIONS.items():
            out = out.join(spark.table(self.table(name)), key)
        return out.select(
            *star.DATE_KEYED, *(c for natural, _ in DIMENSIONS.values() for c in natural),
            "delay_days", "rating", "delivery_duration_days", "is_late_delivery", "inventory_verified", "payment_confirmed",
        )


def landed_until(lines: DataFrame, batches: int) -> list[DataFrame]:
    """``lines`` in ``batches`` parts by the time they were ingested, earliest first."""
    at = F.unix_micros("ingested_at")
    shares = [i / batches for i in range(1, batches)]
    times = (lines.agg(F.percentile_approx(at, shares, 1000)).first()[0] or []) if shares else []
    edges = [None, *sorted(set(times)), None]
    parts = []
    for low, high in zip(edges, edges[1:]):
        part = lines if low is None else lines.where(at > low)
        parts.append(part if high is None else part.where(at <= high))
    return parts


def star_incremental_refresh(spark: SparkSession, folder: str, batches: int = 2) -> DataFrame:
    """Star schema and gold tables brought up to date batch by batch; returns the orders read back through their keys.

    Lines come in the order in which they were ingested. Lines taken in by an
    earlier run are left out, so a later run only adds what has landed since.
    """
    live = LiveStar.of(folder)
    for lines in landed_until(narrative_lines(spark, folder), batches):
        live.add_lines(spark, lines)
    return live.orders(spark)
