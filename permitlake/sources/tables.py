"""Readers for the landed input tables."""

from __future__ import annotations

from pyspark.errors import PySparkNotImplementedError
from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def spread(df: DataFrame) -> DataFrame:
    """Spreads a scan that yields fewer partitions than the cluster has cores (one large file
    stored as a single row group) across all cores; a scan over many files is left alone."""
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        partitions = df.rdd.getNumPartitions()
    except PySparkNotImplementedError:  # a session without a local context (Spark Connect)
        return df
    return df.repartition(cores) if partitions < cores else df


def read_table(spark: SparkSession, folder: str, name: str, spread_scan: bool = False) -> DataFrame:
    """One landed Parquet table of ``folder``; with ``spread_scan`` a coarse scan is spread over
    the cores (worth it before heavy per-row work such as JSON parsing)."""
    df = spark.read.parquet(table_path(folder, name))
    return spread(df) if spread_scan else df


def stream_table(spark: SparkSession, folder: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A landed table read as a stream: files named like the table in ``folder``, and part files in
    folders so named, are picked up as they arrive, with the schema of the files already landed."""
    pattern = f"{folder.rstrip('/')}/{name}*.parquet"
    reader = spark.readStream.schema(spark.read.parquet(pattern).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(pattern)
