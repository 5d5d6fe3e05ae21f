"""Session helpers: a configured SparkSession and the shared work folder."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

STORE_CONF = "phrasecast.store.dir"


def get_session(master: str | None = None, app_name: str = "phrasecast",
                shuffle_partitions: int | None = None,
                driver_memory: str | None = None) -> SparkSession:
    """Return a session with the settings the jobs are tuned for.

    Adaptive execution re-plans joins and coalesces shuffle partitions at run
    time; the session time zone is UTC because all event times are UTC.
    """
    builder = (SparkSession.builder.appName(app_name)
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    if master:
        builder = builder.master(master)
    if driver_memory:
        # Only takes effect when this call starts the JVM (local mode: the
        # driver heap is also the executors' memory).
        builder = builder.config("spark.driver.memory", driver_memory)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set (a folder every executor can reach).  Only in
    local mode, where the driver's disk is the whole cluster, a fresh temporary
    folder is created when the setting is missing.
    """
    sc = spark.sparkContext
    found = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if found:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(found)
        return sc.getCheckpointDir() or found
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="phrasecast-ckpt-"))
    return sc.getCheckpointDir()


def store_dir(spark: SparkSession) -> str:
    """Root folder of the tables the jobs write (``phrasecast.store.dir``).

    Defaults to a subfolder of the checkpoint folder, which is shared.
    """
    explicit = spark.conf.get(STORE_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/phrasecast-store"
