"""Warehouse sinks and the gated full-refresh load of the star schema."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from permitlake.functions.calendar import key_year
from permitlake.operators.bids import PIPELINE
from permitlake.operators.quality import star_constraint_report
from permitlake.schemas import CAR_TABLE, CATEGORY_TABLE, DATE_TABLE, FACT_TABLE, STAR_TABLES
from permitlake.session import concurrently, materialize, warehouse_root


class StarCheckError(RuntimeError):
    """The star failed a key, parent or not-null check; nothing was written."""


class Warehouse:
    """Tables stored as Parquet folders under one root (a shared file system or object store)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def replace(self, table: str, df: DataFrame) -> None:
        """Replaces the table's rows; columns are stored by name."""
        df.write.mode("overwrite").parquet(self.path(table))

    def read(self, table: str) -> DataFrame:
        return self.spark.read.parquet(self.path(table))

    def append(self, table: str, df: DataFrame) -> None:
        """Appends rows; Parquet keeps columns by name."""
        df.write.mode("append").parquet(self.path(table))

    def row_count(self, table: str) -> DataFrame:
        """(table_name, row_count) counted back from the stored table."""
        return self.read(table).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(table).alias("table_name"), F.col("row_count").cast("long"))


class CatalogWarehouse(Warehouse):
    """Tables in a database of the session catalog (``USING parquet``), created when absent."""

    def __init__(self, spark: SparkSession, database: str, location: str | None = None):
        super().__init__(spark, database)
        self.database = database
        where = f" LOCATION '{location}'" if location else ""
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}{where}")

    def path(self, table: str) -> str:
        return f"{self.database}.{table}"

    def create(self, table: str, schema) -> None:
        """Drops the table if it exists and creates it without rows.

        Its files go to a new folder under the session's warehouse root, so leftovers of another
        session's table of that name never count; files of the dropped table stay where they are.
        """
        self.spark.sql(f"DROP TABLE IF EXISTS {self.path(table)}")
        folder = f"{warehouse_root(self.spark)}/{self.database}/{table}-{uuid.uuid4().hex}"
        self.spark.catalog.createTable(self.path(table), folder, "parquet", schema)

    def replace(self, table: str, df: DataFrame) -> None:
        df.write.mode("overwrite").format("parquet").saveAsTable(self.path(table))

    def append(self, table: str, df: DataFrame) -> None:
        """Appends rows, matching columns by name."""
        df.write.mode("append").format("parquet").saveAsTable(self.path(table))

    def read(self, table: str) -> DataFrame:
        return self.spark.table(self.path(table))


class JdbcWarehouse(Warehouse):
    """Tables in a relational database reached over JDBC."""

    def __init__(self, spark: SparkSession, url: str, properties: dict[str, str] | None = None,
                 batch_size: int = 10000, write_partitions: int = 8):
        super().__init__(spark, url)
        self.url = url
        self.properties = dict(properties or {})
        self.batch_size = batch_size
        self.write_partitions = write_partitions

    def path(self, table: str) -> str:
        return table

    def replace(self, table: str, df: DataFrame) -> None:
        # repartition, not coalesce: only the number of database connections is limited, not the
        # parallelism of the work that produces the rows.
        (df.repartition(self.write_partitions).write.mode("overwrite")
         .option("batchsize", self.batch_size)
         .jdbc(self.url, table, properties=self.properties))

    def read(self, table: str) -> DataFrame:
        return self.spark.read.jdbc(self.url, table, properties=self.properties)

    def row_count(self, table: str) -> DataFrame:
        counted = (self.spark.read.format("jdbc").option("url", self.url)
                   .option("query", f"SELECT COUNT(*) AS row_count FROM {table}")
                   .options(**self.properties).load())
        return counted.select(F.lit(table).alias("table_name"),
                              F.col("row_count").cast("long").alias("row_count"))


def check_star(star: dict[str, DataFrame], profile: str = PIPELINE) -> list[tuple]:
    """Runs the constraint report and returns the failing (table, check, violations) rows."""
    report = star_constraint_report(star, profile).collect()  # eleven rows
    return [tuple(r) for r in report if r["violations"] != 0]


def require_clean_star(star: dict[str, DataFrame], profile: str = PIPELINE) -> None:
    """Raises ``StarCheckError`` when the star fails a check."""
    failures = check_star(star, profile)
    if failures:
        raise StarCheckError(f"star checks failed, nothing written: {failures}")


def load_star(star: dict[str, DataFrame], warehouse: Warehouse, profile: str = PIPELINE,
              stage: bool = True) -> DataFrame:
    """Checks the star, then replaces the four tables: the dimensions (side by side), then the fact.

    With ``stage`` each table is saved first so the checks and the write read the same rows
    without recomputing them; pass ``stage=False`` when the tables are already saved or cheap and
    deterministic (as ``etl.build_star`` makes them). When a check fails nothing is written and
    ``StarCheckError`` is raised. Loading twice leaves the same tables as loading once.
    Returns (table_name, row_count) counted back from the warehouse.
    """
    if stage:
        saved = dict(zip(STAR_TABLES, concurrently(
            *[lambda name=name: materialize(star[name]) for name in STAR_TABLES])))
    else:
        saved = {name: star[name] for name in STAR_TABLES}
    require_clean_star(saved, profile)
    dimensions = [name for name in STAR_TABLES if name != FACT_TABLE]
    concurrently(*[lambda name=name: warehouse.replace(name, saved[name]) for name in dimensions])
    warehouse.replace(FACT_TABLE, saved[FACT_TABLE])
    return reduce(DataFrame.unionByName, [warehouse.row_count(name) for name in STAR_TABLES])


def backfill_star(star: dict[str, DataFrame], database: str, profile: str = PIPELINE) -> DataFrame:
    """Sets up ``database`` from nothing and appends the star's history to it, oldest year first.

    ``star`` holds saved or cheap tables (as ``etl.build_star`` makes them). Its checks run before any
    change; a failure raises ``StarCheckError``. The database is created if absent, its four tables are
    dropped and created; the categories and cars are loaded whole, then each year's months and their
    fact rows, parents first. Running it again leaves the same tables.

    Returns a row for each year: date_rows and fact_rows, by which its append made the tables grow, and
    total_fact_rows, what the fact table then held. All are counted back from the tables.
    """
    require_clean_star(star, profile)
    spark = star[FACT_TABLE].sparkSession
    wh = CatalogWarehouse(spark, database)
    for name in STAR_TABLES:
        wh.create(name, star[name].schema)
    wh.append(CATEGORY_TABLE, star[CATEGORY_TABLE])
    wh.append(CAR_TABLE, star[CAR_TABLE])
    grown, held = [], (0, 0)
    for (year,) in star[DATE_TABLE].select("year").distinct().orderBy("year").collect():
        wh.append(DATE_TABLE, star[DATE_TABLE].where(F.col("year") == year))
        wh.append(FACT_TABLE, star[FACT_TABLE].where(key_year("date_id") == year))
        now = wh.read(DATE_TABLE).count(), wh.read(FACT_TABLE).count()
        grown.append((year, now[0] - held[0], now[1] - held[1], now[1]))
        held = now
    return spark.createDataFrame(grown, "year int, date_rows long, fact_rows long, total_fact_rows long")
