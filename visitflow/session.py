"""Spark session helpers: time zone pinning and shared working folders."""

from __future__ import annotations

import hashlib
import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Action times are wall-clock times with no zone; the whole library reads and
# formats them as UTC so day and hour boundaries never shift.
SESSION_TIME_ZONE = "UTC"

# The log is stored compactly: its rows take many times as much memory once they are sorted.
TASK_BYTES = {"spark.sql.files.maxPartitionBytes": 32 << 20,
              "spark.sql.adaptive.advisoryPartitionSizeInBytes": 16 << 20}
# Small ones are joined, so that only a large log makes use of them all.
SHUFFLE_PARTITIONS = 1000

_PRIVATE_ROOTS: dict[str, str] = {}


def build_session(app_name: str = "visitflow", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a SparkSession configured the way the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", SESSION_TIME_ZONE)
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.ui.enabled", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    pin_time_zone(spark)
    return spark


def pin_time_zone(spark: SparkSession) -> None:
    """Read and format timestamps in UTC for the rest of this session."""
    if spark.conf.get("spark.sql.session.timeZone", None) != SESSION_TIME_ZONE:
        spark.conf.set("spark.sql.session.timeZone", SESSION_TIME_ZONE)


def _byte_count(setting: str) -> int:
    number, unit = re.fullmatch(r"(\d+)\s*([kmgtp]?)i?b?", setting.strip().lower()).groups()
    return int(number) << 10 * " kmgtp".index(unit or " ")


@contextmanager
def small_tasks(spark: SparkSession) -> Iterator[None]:
    """Queries that run in this block get more tasks for a larger log, not larger ones.

    Each task takes up to ``TASK_BYTES`` of files or shuffled rows, so its memory does not grow
    with the log. Smaller sizes set for the session stay, and all its settings are put back.
    """
    wanted = {key: str(size) for key, size in TASK_BYTES.items() if _byte_count(spark.conf.get(key)) > size}
    if int(spark.conf.get("spark.sql.shuffle.partitions")) < SHUFFLE_PARTITIONS:
        wanted["spark.sql.adaptive.coalescePartitions.initialPartitionNum"] = str(SHUFFLE_PARTITIONS)
    before = {key: spark.conf.get(key, None) for key in wanted}
    try:
        for key, value in wanted.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and intermediate tables.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint dir).
    Only a local-mode session without either gets a fresh private folder;
    a cluster session without one is an error, since a machine-local folder
    would not be visible to the executors.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or _PRIVATE_ROOTS.get(sc.applicationId)
    if not root:
        root = sc.getCheckpointDir()
        if not root and not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running visitflow jobs")
        # Kept, so that later calls of this application find the same folder.
        root = _PRIVATE_ROOTS[sc.applicationId] = root or tempfile.mkdtemp(prefix="visitflow-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, purpose: str, key: str | None = None) -> str:
    """A folder under the shared root for one purpose.

    With ``key`` the folder is stable for that key (so a rerun or a restart
    finds its earlier state); without it each call gets a new folder.
    """
    suffix = hashlib.sha1(key.encode("utf-8")).hexdigest()[:16] if key is not None else uuid.uuid4().hex
    return f"{shared_root(spark)}/visitflow/{purpose}/{suffix}"
