"""Session helpers: a configured SparkSession and the shared work folder.

Jobs that store tables put them under the cluster's shared checkpoint
folder (``spark.checkpoint.dir``). Only a local-mode session without that
setting gets a private scratch folder, so laptop runs and tests work
without configuration; a cluster session must name a shared folder.
"""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession

WORK_DIR_KEY = "skupulse.work.dir"
# Raised whenever a stored table or a stream's state changes its columns, so
# that a newer library never reads what an older one stored.
STORE_LAYOUT = 3
EXPORT_TABLES = ("invoice_lines", "admin_codes", "price_bands")


def build_session(master: str | None = "local[*]", app_name: str = "skupulse",
                  shuffle_partitions: int | None = None, **conf: str) -> SparkSession:
    """A session tuned for the analysis: AQE on, UTC session time, no UI.

    ``master=None`` leaves the master to ``spark-submit``. Shuffle
    partitions are set only when given; otherwise the cluster's setting
    stands and adaptive execution coalesces small partitions, so the same
    code sizes its shuffles for a laptop or for thousands of executors.
    """
    builder = SparkSession.builder
    if master:
        builder = builder.master(master)
    builder = (
        builder.appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for stored tables and stream checkpoints.

    Reads ``spark.checkpoint.dir`` from the session. A local session
    without it gets a fresh scratch folder, registered as its checkpoint
    folder for the rest of the session.
    """
    conf = spark.sparkContext.getConf()
    configured = conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    chosen = spark.conf.get(WORK_DIR_KEY, None)
    if chosen:
        return chosen
    if not _is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder every executor can reach; "
            "stored tables and checkpoints are written there")
    chosen = tempfile.mkdtemp(prefix="skupulse-")
    spark.sparkContext.setCheckpointDir(chosen + "/rdd-checkpoints")
    spark.conf.set(WORK_DIR_KEY, chosen)
    return chosen


def export_version(spark: SparkSession, source_folder: str) -> str:
    """Names, sizes and change times of the export's files, one per line."""
    path_class = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    root = path_class(source_folder)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = []
    for table in fs.listStatus(root) if fs.exists(root) else []:
        if table.getPath().getName().split(".")[0] in EXPORT_TABLES:
            found += [f"{table.getPath().getName()}/{f.getPath().getName()} {f.getLen()} "
                      f"{f.getModificationTime()}" for f in fs.listStatus(table.getPath())]
    return "\n".join(sorted(found))


def store_root(spark: SparkSession, source_folder: str, job: str = "", settings: object = None,
               any_version: bool = False) -> str:
    """Where tables derived from ``source_folder`` are stored.

    The folder name hashes the source path, the version of its files and the
    ``settings`` of the analysis: two inputs or two analysis years never share
    tables, reruns on the same export use the same tables, and a changed export
    starts with none. ``any_version`` leaves the files' version out, for what must
    outlive a change.
    """
    version = "" if any_version else export_version(spark, source_folder)
    source = f"{STORE_LAYOUT}\n{source_folder.rstrip('/')}\n{version}"
    if settings is not None:
        source += f"\n{settings!r}"
    digest = hashlib.sha1(source.encode()).hexdigest()[:12]
    root = f"{shared_dir(spark)}/skupulse/{digest}"
    return f"{root}/{job}" if job else root
