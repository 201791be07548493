"""Spark session, the shared folder for intermediate data, and lineage cuts."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

_session_dirs: dict[str, str] = {}


def build_session(app_name: str = "fleetlens", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session with adaptive execution and skew-join handling switched on.

    On a cluster the master and the shuffle partition count come from the
    submit configuration; tests pass ``local[*]`` and a small count.
    """
    b = (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
    )
    if master:
        b = b.master(master)
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return b.getOrCreate()


def _file_system(spark: SparkSession, path: str):
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def shared_dir(spark: SparkSession, *parts: str) -> str:
    """A fresh path below the folder that the driver and all executors share.

    The folder is the session's ``spark.checkpoint.dir``. Without that setting
    a local session gets one below the system temporary folder; a cluster
    session is refused, since each of its machines would write to its own disk.
    Everything below goes when the application ends.
    """
    app = spark.sparkContext.applicationId
    if app not in _session_dirs:
        base = spark.conf.get(CHECKPOINT_CONF, None)
        if not base:
            if not spark.sparkContext.master.startswith("local[") and spark.sparkContext.master != "local":
                raise ValueError(f"set {CHECKPOINT_CONF} to a folder that the driver and all executors share")
            base = tempfile.mkdtemp(prefix="fleetlens-")
            spark.conf.set(CHECKPOINT_CONF, base)
        own = f"{base.rstrip('/')}/fleetlens-{uuid.uuid4().hex}"
        fs, p = _file_system(spark, own)
        fs.mkdirs(p)
        fs.deleteOnExit(p)
        _session_dirs[app] = own
    return "/".join([_session_dirs[app], *parts, uuid.uuid4().hex])


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the file system that holds it (local, HDFS or
    an object store), asked through Hadoop's file system API."""
    fs, p = _file_system(spark, path)
    return fs.exists(p)


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of what a folder holds; none if it doesn't exist."""
    fs, p = _file_system(spark, path)
    return [s.getPath().getName() for s in fs.listStatus(p)] if fs.exists(p) else []


def cut_lineage(df: DataFrame, replaces: DataFrame | None = None) -> DataFrame:
    """Write ``df`` as a Parquet table below the shared folder and return a plan
    that reads it back. Loops that build on their previous step (levels of a
    tree, rounds of a graph search) call this per step, so the plan stays flat
    and no step is recomputed; the files survive the loss of an executor,
    unlike a cache, and the scan gives the optimizer the table's real size.

    ``replaces`` is an earlier result of this function that nothing will read
    any more; its files are deleted once the new table is written."""
    spark = df.sparkSession
    path = shared_dir(spark, "steps")
    df.write.parquet(path)
    old = getattr(replaces, "_step_path", None)
    if old:
        fs, p = _file_system(spark, old)
        fs.delete(p, True)
    out = spark.read.schema(df.schema).parquet(path)
    out._step_path = path
    return out
