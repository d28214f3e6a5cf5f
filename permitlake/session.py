"""Where a job keeps its checkpoints and warehouse tables, taken from the Spark session."""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import PySparkNotImplementedError
from pyspark.sql import SparkSession

WAREHOUSE_CONF = "permitlake.warehouse.dir"


def warehouse_root(spark: SparkSession) -> str:
    """Root folder of the warehouse: ``permitlake.warehouse.dir`` if set, else a folder under
    ``spark.sql.warehouse.dir``."""
    root = spark.conf.get(WAREHOUSE_CONF, None)
    if root:
        return root.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/permitlake"


def checkpoint_dir(spark: SparkSession) -> str:
    """The folder where saved intermediate results go.

    The folder the cluster names (``spark.checkpoint.dir``, or one already set on the context);
    only when none is named, a folder under the warehouse root.
    """
    named = spark.conf.get("spark.checkpoint.dir", None)
    if named:
        return named
    try:
        current = spark.sparkContext.getCheckpointDir()
    except PySparkNotImplementedError:  # a session without a local context (Spark Connect)
        current = None
    return current or warehouse_root(spark) + "/_checkpoints"


def materialize(df):
    """Saves ``df`` once as Parquet under the session's checkpoint folder and returns a reader of
    the saved rows.

    Cuts the lineage: later uses read the saved files (which survive lost executors) instead of
    recomputing the plan, and get column pruning and filter push-down on them. Unlike
    ``checkpoint()``, the plan is computed only once.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/stage-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.parquet(path)


def small_batches(spark: SparkSession) -> None:
    """Whole documents go to the Python workers a thousand at a time: the default of ten thousand takes
    hundreds of MB for each task, twice, on either side."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")


def concurrently(*steps):
    """Runs independent Spark actions from separate threads and returns their results in order.

    Spark schedules jobs from different threads side by side, so small jobs that each leave cores
    idle finish together instead of one after another. An exception in any step is raised here.
    """
    if len(steps) == 1:
        return [steps[0]()]
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        futures = [pool.submit(step) for step in steps]
        return [f.result() for f in futures]
