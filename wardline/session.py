"""Session helpers: building a session and finding the shared checkpoint folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession
from pyspark.sql import functions as F


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "wardline",
                  driver_memory: str = "8g") -> SparkSession:
    """A session with the settings the jobs are written for (AQE on, UTC, UI off)."""
    return (
        SparkSession.builder.master(master)
        .config("spark.driver.memory", driver_memory)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    It is the cluster's ``spark.checkpoint.dir`` when set. Only a local-mode
    session without that setting gets a fresh folder of its own, because a
    machine-local folder is not visible to executors on a cluster.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        root = configured
    else:
        current = sc.getCheckpointDir()
        if current:
            root = current
        elif sc.master.startswith("local"):
            root = tempfile.mkdtemp(prefix="wardline-ckpt-")
        else:
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return configured or sc.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique path under the checkpoint root for one run's output."""
    root = checkpoint_root(spark)
    return os.path.join(root, f"{name}-{uuid.uuid4().hex[:12]}")


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the session's Python workers, once per context.

    Jobs that run NumPy code inside tasks need ``wardline`` on the workers. On
    a cluster it is installed there or passed with ``--py-files``; a local
    session started from another folder gets a zip of the package added with
    ``addPyFile``.
    """
    import importlib.util
    import zipfile

    sc = spark.sparkContext
    if getattr(sc, "_wardline_shipped", False):
        return
    if sc.master.startswith("local"):
        pkg = os.path.dirname(os.path.abspath(__file__))
        spec = importlib.util.find_spec("wardline")
        if spec is not None and spec.origin:
            folder = tempfile.mkdtemp(prefix="wardline-code-")
            archive = os.path.join(folder, "wardline.zip")
            with zipfile.ZipFile(archive, "w") as z:
                for base, _, files in os.walk(pkg):
                    for f in files:
                        if f.endswith((".py", ".sql")):
                            full = os.path.join(base, f)
                            z.write(full, os.path.relpath(full, os.path.dirname(pkg)))
            sc.addPyFile(archive)
    sc._wardline_shipped = True


def cut_lineage(df):
    """The DataFrame written to the shared checkpoint folder and read back, with a short plan.

    Used where a plan would otherwise grow with every step (iterative jobs and
    multi-stage estimators); a lost executor then recomputes from the
    checkpoint, not from the source tables.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(table, name: str, **options):
    """The table written under the shared checkpoint folder and read again, so that later steps read only the columns they need.

    ``options`` are further ones of the parquet writer.
    """
    path = scratch_path(table.sparkSession, name)
    table.write.options(compression="zstd", **options).parquet(path)
    return table.sparkSession.read.parquet(path)


def numbered(table, column: str):
    """The table with a number for each row in ``column``, stored once.

    The numbers depend on how Spark splits the input among tasks, which follows the
    cores at hand. Steps that come back to a row must therefore all read this copy.
    """
    return stored(table.withColumn(column, F.monotonically_increasing_id()), "numbered")
