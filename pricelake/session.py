"""Session settings and the shared work folder.

Jobs are defined in UTC, and every folder a job writes (sinks, stream
checkpoints, materialised intermediate tables) lives under the shared folder
named by ``spark.checkpoint.dir``, so that a lost executor or a restarted
driver can always find it. A machine-local folder is only ever chosen when
the setting is missing on a local-mode session, such as in tests.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(app: str = "pricelake", master: str | None = None,
                  shuffle_partitions: int | None = None, **conf: str) -> SparkSession:
    """A session with the settings the jobs are written for.

    Adaptive execution re-plans joins and coalesces small shuffle partitions,
    and splits skewed join partitions (a hot symbol can hold a large share of
    all ticks). Timestamps are UTC.
    """
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master)
    settings = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        # Fetching is a side effect: never run two copies of a task at once.
        "spark.speculation": "false",
    }
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf)
    for k, v in settings.items():
        b = b.config(k, v)
    return b.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC; dates and stamps are defined in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a local-mode session without the setting, a fresh temporary folder is
    created and registered as the checkpoint folder; on a cluster the setting
    is required.
    """
    sc = spark.sparkContext
    d = sc.getCheckpointDir() or spark.conf.get(CHECKPOINT_CONF, None)
    if d:
        return d.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder every executor can reach")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="pricelake-"))
    return sc.getCheckpointDir().rstrip("/")


def lasting_dir(spark: SparkSession) -> str:
    """The shared folder for tables that later sessions go on with.

    Spark gives each session a checkpoint folder of its own inside the one that
    is set; this is the outer one.
    """
    return (spark.conf.get(CHECKPOINT_CONF, None) or shared_dir(spark)).rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` write to the shared folder."""
    d = shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(d)
    return d


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/pricelake/{job}/{uuid.uuid4().hex}"
