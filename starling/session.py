"""Session helpers: the shared work folder and a local session for scripts.

Jobs that cut lineage or write intermediate tables put them under the folder
the cluster names in ``spark.checkpoint.dir``, which every executor can reach.
Only a local session without that setting gets a fresh folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set from ``spark.checkpoint.dir`` if needed.

    A local-mode session with no setting gets a new temporary folder; on a
    cluster the setting is required, since a machine-local folder would not be
    visible to the executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="starling-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def work_location(spark: SparkSession, label: str) -> str:
    """A new, unique folder path under the checkpoint folder for one run's tables."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to the shared work folder and read back: computed once, the
    same however often it is read, and safe from the loss of executors. Compressed by
    column, it takes a small part of a checkpoint's room."""
    path = work_location(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def local_session(cores: int = 8, shuffle_partitions: int | None = None) -> SparkSession:
    """A local session with adaptive execution on and the web UI off."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("starling")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by a local session's Python workers.

    Pandas functions run in Python worker processes, which import this
    package. On a cluster it is installed on the executors (or passed with
    ``--py-files``); a local session, whose workers may start in another
    folder, gets a zip of it written to its checkpoint folder, once.
    """
    import os
    import zipfile

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED or not sc.master.startswith("local"):
        return
    pkg = os.path.dirname(os.path.abspath(__file__))
    folder = checkpoint_dir(spark)
    local = folder[len("file:"):] if folder.startswith("file:") else folder
    path = os.path.join(local, f"starling-{uuid.uuid4().hex[:8]}.zip")
    with zipfile.ZipFile(path, "w") as zf:
        for d, _, files in os.walk(pkg):
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(d, f)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg)))
    sc.addPyFile(path)
    _SHIPPED.add(app)
