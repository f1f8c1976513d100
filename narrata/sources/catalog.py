"""Catalog sinks: layer namespaces and tables published as fixed versions.

Every write of a table goes to a folder of its own, and the catalog entry is
then pointed at it. Earlier versions stay, so a DataFrame built from one can
still be read after the table was replaced; removing old versions is up to
whoever knows that nothing reads them.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from narrata.grammar import BRONZE_DB, GOLD_DB, SILVER_DB

LAYERS = (BRONZE_DB, SILVER_DB, GOLD_DB)


def create_layers(spark: SparkSession, layers: Iterable[str] = LAYERS) -> list[str]:
    """Create the bronze, silver and gold namespaces when absent."""
    names = list(layers)
    for db in names:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {db}")
    return names


def overwrite_table(df: DataFrame, name: str, fmt: str = "parquet") -> int:
    """Replace table ``name`` with ``df``; returns the rows written."""
    return overwrite_tables({name: df}, fmt)[name]


def overwrite_tables(tables: Mapping[str, DataFrame], fmt: str = "parquet") -> dict[str, int]:
    """Replace several tables together (see ``NewVersions``); returns rows written per table."""
    if not tables:
        return {}
    with NewVersions(next(iter(tables.values())).sparkSession, fmt) as new:
        for name, df in tables.items():
            new.write(name, df)
    return new.rows


class NewVersions:
    """New versions of several tables, shown together once all of them are written.

    Used as a context. Catalog entries change at its end only, so when anything
    in it fails, all tables stay as they were, what was written is removed, and
    the run can simply be repeated. Pointing the entries takes no data work;
    they change one after another, in the order of writing, and if one can't
    change, those before it are changed back.
    """

    def __init__(self, spark: SparkSession, fmt: str = "parquet"):
        self.spark, self.fmt, self.run = spark, fmt, uuid.uuid4().hex[:12]
        self.rows: dict[str, int] = {}
        self._paths: dict[str, str] = {}
        self._schemas: dict[str, str] = {}

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write the new version of ``name`` and return it, as tables written later may build on it."""
        self._paths[name] = f"{table_folder(self.spark, name)}-versions/{self.run}"
        self.rows[name] = write_counted(df, self._paths[name], self.fmt)
        self._schemas[name] = schema_ddl(df)
        return self.spark.read.format(self.fmt).schema(df.schema).load(self._paths[name])

    def __enter__(self) -> NewVersions:
        return self

    def __exit__(self, failure: type[BaseException] | None, *_: object) -> None:
        if failure is None:
            try:
                self._show()
                return
            except Exception:
                self._discard()
                raise
        self._discard()

    def _show(self) -> None:
        earlier: list[tuple[str, TableFiles | None]] = []
        try:
            for name, path in self._paths.items():
                earlier.append((name, table_files(self.spark, name)))
                point_table(self.spark, name, path, self._schemas[name], self.fmt)
        except Exception:
            for name, files in reversed(earlier):
                if files is None:
                    self.spark.sql(f"DROP TABLE IF EXISTS {name}")
                else:
                    point_table(self.spark, name, files.location, files.schema, files.fmt, files.partition)
            raise

    def _discard(self) -> None:
        for path in self._paths.values():
            _remove(self.spark, path)


@dataclass(frozen=True)
class TableFiles:
    """Where a table's files are and how to read them."""

    location: str
    schema: str
    fmt: str
    partition: str | None


def table_files(spark: SparkSession, name: str) -> TableFiles | None:
    """What the catalog says of table ``name``, None if there is none."""
    if not spark.catalog.tableExists(name):
        return None
    said = {r[0]: r[1] for r in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name in ('Location', 'Provider')").collect()}
    partition = [c.name for c in spark.catalog.listColumns(name) if c.isPartition]
    return TableFiles(said["Location"], schema_ddl(spark.table(name)), said["Provider"].lower(), partition[0] if partition else None)


def write_counted(df: DataFrame, path: str, fmt: str = "parquet") -> int:
    """Write ``df`` to the new folder ``path`` and return the rows written.

    The count is an observed metric of the write itself, so no second scan.
    """
    obs = Observation(f"rows_{uuid.uuid4().hex}")
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.format(fmt).save(path)
    return int(obs.get["rows"])


def point_table(
    spark: SparkSession, name: str, path: str, schema: str, fmt: str = "parquet", partition: str | None = None
) -> None:
    """Make ``name`` the table of the files in ``path``; files of an earlier version stay."""
    now = table_files(spark, name)
    if now and (now.schema, now.fmt, now.partition, partition) == (schema, fmt.lower(), None, None):
        # One catalog call, so that readers always find the table.
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
        spark.catalog.refreshTable(name)
        return
    parts = f" PARTITIONED BY ({partition})" if partition else ""
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"CREATE TABLE {name} ({schema}) USING {fmt}{parts} LOCATION '{path}'")
    if partition and holds_files(spark, path):
        spark.sql(f"MSCK REPAIR TABLE {name}")


def partition_folders(spark: SparkSession, name: str) -> dict[str, str]:
    """The folder of each partition of ``name`` by its value; none if there is no such table."""
    if not spark.catalog.tableExists(name):
        return {}
    folders = {}
    for (spec,) in spark.sql(f"SHOW PARTITIONS {name}").collect():
        column, value = spec.split("=", 1)
        said = spark.sql(f"DESCRIBE TABLE EXTENDED {name} PARTITION ({column} = '{value}')").where("col_name = 'Location'")
        folders[value] = said.first()[1]
    return folders


def point_partition(spark: SparkSession, name: str, column: str, value: int, path: str) -> None:
    """Make the files in ``path`` the partition ``column = value`` of ``name``, in one catalog call."""
    spec = f"PARTITION ({column} = {int(value)})"
    if spark.sql(f"SHOW PARTITIONS {name} {spec}").isEmpty():
        spark.sql(f"ALTER TABLE {name} ADD {spec} LOCATION '{path}'")
    else:
        spark.sql(f"ALTER TABLE {name} {spec} SET LOCATION '{path}'")
    spark.catalog.refreshTable(name)


def make_folder(spark: SparkSession, location: str) -> None:
    fs, path = _path(spark, location)
    fs.mkdirs(path)


def fresh_table(spark: SparkSession, name: str, schema: str, partition: str | None = None) -> None:
    """An empty table ``name``, replacing any earlier one."""
    path = f"{table_folder(spark, name)}-versions/{uuid.uuid4().hex[:12]}"
    point_table(spark, name, path, schema, partition=partition)


def table_folder(spark: SparkSession, name: str) -> str:
    """The folder where the catalog would put table ``name``; versions lie beside it."""
    db, table = name.split(".", 1)
    rows = spark.sql(f"DESCRIBE DATABASE EXTENDED {db}").collect()
    root = next(r[1] for r in rows if r[0].lower() == "location")
    return root.rstrip("/") + "/" + table.lower()


def _path(spark: SparkSession, location: str):
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def holds_files(spark: SparkSession, location: str) -> bool:
    fs, path = _path(spark, location)
    return fs.exists(path) and len(fs.listStatus(path)) > 0


def same_folder(spark: SparkSession, one: str, other: str) -> bool:
    """Whether two locations are one folder, however they name the file system."""
    (fs, a), (_, b) = _path(spark, one), _path(spark, other)
    return fs.makeQualified(a).equals(fs.makeQualified(b))


def folders_in(spark: SparkSession, location: str) -> list[str]:
    """Names of the folders in ``location``, sorted."""
    fs, path = _path(spark, location)
    return sorted(s.getPath().getName() for s in fs.listStatus(path) if s.isDirectory()) if fs.exists(path) else []


def _remove(spark: SparkSession, location: str) -> None:
    """Delete a version that this run has begun and that no table shows."""
    fs, path = _path(spark, location)
    fs.delete(path, True)


def schema_ddl(df: DataFrame) -> str:
    """Column list of ``df`` as DDL (``name type, ...``)."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
