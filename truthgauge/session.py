"""Session helpers: the settings every job in this package relies on."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Settings the reports assume: UTC timestamps, adaptive execution for runtime
# re-planning (partition coalescing, skew-join splitting) and ANSI arithmetic.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",  # once no frame uses them
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str = "local[*]", app: str = "truthgauge",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the package defaults.

    On a cluster, leave ``master`` to spark-submit and size
    ``shuffle_partitions`` to the data (about 128-256 MB per partition).
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession, fallback: str | None = None) -> str:
    """Return the shared checkpoint folder named by ``spark.checkpoint.dir``.

    A cluster names a shared folder there; that setting is always respected.
    Only when it is unset a folder is chosen: ``fallback``, or for a local-mode
    session a fresh temporary folder on this machine. A cluster session without
    the setting is an error, since executors cannot share a local folder.
    """
    current = spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        current = spark.sparkContext.getCheckpointDir()
    if current:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(current)
        return current
    if fallback is None and not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder shared by all executors")
    path = fallback or tempfile.mkdtemp(prefix="truthgauge-ckpt-")
    spark.conf.set("spark.checkpoint.dir", path)
    spark.sparkContext.setCheckpointDir(path)
    return path


def store_dir(spark: SparkSession) -> str:
    """Folder for tables the jobs write (snapshots, audit log, streams).

    ``truthgauge.store.dir`` when set, else a ``truthgauge-store`` folder next to
    the checkpoint folder, so it is shared whenever checkpoints are.
    """
    configured = spark.conf.get("truthgauge.store.dir", None)
    if configured:
        return configured
    base = ensure_checkpoint_dir(spark).rstrip("/")
    path = base + "/truthgauge-store"
    spark.conf.set("truthgauge.store.dir", path)
    return path
