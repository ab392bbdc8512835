"""Session construction and the shared working folder.

Tables written by the feed jobs, checkpoints and export folders live under the folder the cluster
names in ``spark.checkpoint.dir``. A local session without that setting gets a fresh folder of its
own, so tests and single-machine runs work out of the box; a cluster session without it is an error,
because a machine-local folder is not visible to the executors.
"""

from __future__ import annotations

import sys
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(
    master: str = "local[*]",
    shuffle_partitions: int = 8,
    app_name: str = "cuadrante",
    extra: dict[str, str] | None = None,
    driver_memory: str | None = None,
) -> SparkSession:
    """A session configured the way the feed jobs expect: AQE on, UI off, UTC clock."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )
    if driver_memory:
        builder = builder.config("spark.driver.memory", driver_memory)
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    shared_root(spark)
    return spark


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables, set on the context if needed."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get(CHECKPOINT_CONF, None) or spark.conf.get(CHECKPOINT_CONF, None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at a folder every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
    return sc.getCheckpointDir()


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared root, for one table or one export run."""
    return f"{shared_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df, name: str = "stage"):
    """Write ``df`` as a Parquet table in the shared folder and continue from the written table.

    Used where a result feeds several branches of a plan (an aggregate and the join back to it), so
    the work before it runs once, filters on derived columns become scan filters, and a lost
    executor re-reads the written table instead of re-running the lineage. Unlike ``checkpoint``,
    this computes the input once.
    """
    spark = df.sparkSession
    path = fresh_folder(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


def ship_with_tasks(module_name: str) -> None:
    """Send a module's functions to the executors by value with each task that uses them.

    Modules whose functions run inside ``mapInArrow`` or ``applyInPandas`` call this, so the tasks
    work on executors where the package is not installed (it is then serialized with the task).
    """
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[module_name])
