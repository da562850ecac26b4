"""Session helpers: a local session for development and the shared work folder.

Jobs that write intermediate tables (history, state, stored score views) put
them under the folder the cluster names in ``spark.checkpoint.dir``. That
folder is shared by every executor, so the written tables survive the loss of
any executor. Only on a ``local`` master, where no such folder was configured,
do we create one ourselves.
"""

from __future__ import annotations

import os
import tempfile
import threading
import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def local_session(cores: int = 8, shuffle_partitions: int = 8, app_name: str = "scoreline") -> SparkSession:
    """A local session with the settings the jobs assume (UTC, AQE, no UI)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .config("spark.sql.streaming.schemaInference", "false")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Read from ``spark.checkpoint.dir``; when it is unset and the master is
    local, a folder is created and registered so later calls agree.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; jobs need a folder shared by all executors"
            )
        root = tempfile.mkdtemp(prefix="scoreline-")
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint root."""
    root = checkpoint_root(spark)
    path = f"{root.rstrip('/')}/runs/{job}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.replace("file:", ""), exist_ok=True)
    return path


# Open scratch scopes of the current thread (a foreachBatch call runs its
# hooks in one thread; copies made on other threads are simply kept).
_LOCAL = threading.local()


def _scopes() -> list[list[str]]:
    if not hasattr(_LOCAL, "scopes"):
        _LOCAL.scopes = []
    return _LOCAL.scopes


def materialize(df: DataFrame, **options: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and continue from the copy.

    Used where a plan is read twice (a count and a join back); without it the
    whole upstream plan would run twice. The copy is reliable: losing an
    executor does not lose it. Inside ``scratch_scope`` the copy is removed
    when the scope ends. ``options`` are those of the Parquet writer.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark).rstrip('/')}/materialized/{uuid.uuid4().hex}"
    df.write.options(**options).parquet(path)
    scopes = _scopes()
    if scopes:
        scopes[-1].append(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_scope(spark: SparkSession):
    """Remove, on exit, the copies ``materialize`` made inside the scope.

    For work whose results are fully written before the scope ends (one
    streaming micro-batch); nothing read lazily from those copies may escape.
    """
    made: list[str] = []
    _scopes().append(made)
    try:
        yield
    finally:
        _scopes().remove(made)
        from scoreline.sinks.files import remove_own_folder

        for path in made:
            remove_own_folder(spark, path)


def ensure_utc(spark: SparkSession) -> None:
    """All times in this package are UTC; pin the session zone."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
