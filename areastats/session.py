"""Session settings and the shared working folder of the jobs.

Jobs that write tables, exports or stream checkpoints put them under one
shared folder: the one the cluster names in ``spark.checkpoint.dir``.  It is
read from the running session and only set here when the session has none
(a laptop or a test run), so a cluster's own setting always wins.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

# Largest dimension (crosswalk, calendar, land table) in rows that is broadcast to every
# task; anything larger is joined by shuffle.  Override with this session setting.
BROADCAST_ROWS_CONF = "areastats.broadcast.maxRows"
DEFAULT_BROADCAST_ROWS = 2_000_000

# Largest dimension in bytes (text lengths plus fixed-width values) that is broadcast.
BROADCAST_BYTES_CONF = "areastats.broadcast.maxBytes"
DEFAULT_BROADCAST_BYTES = 256 * 1024 * 1024


def build_session(master: str | None = None, app_name: str = "areastats",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session with adaptive execution, skew-join handling and the web UI off."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def _conf_int(spark: SparkSession, key: str, default: int) -> int:
    value = spark.conf.get(key, None)
    return int(value) if value else default


def broadcast_row_limit(spark: SparkSession) -> int:
    return _conf_int(spark, BROADCAST_ROWS_CONF, DEFAULT_BROADCAST_ROWS)


def broadcast_byte_limit(spark: SparkSession) -> int:
    return _conf_int(spark, BROADCAST_BYTES_CONF, DEFAULT_BROADCAST_BYTES)


# Fallback shared folders made for sessions whose configuration names none, by application.
_LOCAL_ROOTS: dict[str, str] = {}


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the session names in ``spark.checkpoint.dir``.

    The configured root is used as it is, so job folders and stream
    checkpoints survive a restart of the application.  Only when nothing is
    configured on a local master (a laptop or a test run) is a fresh local
    folder made, once per application, and used for RDD checkpoints as well;
    on a cluster an unset folder is an error, because a folder local to the
    driver is not visible to the executors and does not survive losing it.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder on shared storage; "
                "jobs keep their tables, exports and stream checkpoints there"
            )
        app = sc.applicationId
        root = _LOCAL_ROOTS.get(app)
        if root is None:
            root = tempfile.mkdtemp(prefix="areastats-")
            _LOCAL_ROOTS[app] = root
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def job_dir(spark: SparkSession, job: str, *inputs: str) -> str:
    """A stable folder for one job over the given inputs, under the shared folder.

    Rerunning the same job over the same inputs reuses the folder, so its
    outputs are replaced rather than duplicated.
    """
    tag = hashlib.sha1("\0".join(os.path.abspath(i) if "://" not in i else i
                                 for i in inputs).encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/areastats/{job}/{tag}"


def refresh_inputs(spark: SparkSession) -> None:
    """Forget what this application has read and measured, after feed files were replaced.

    Feeds are read once per application and the dimensions built from them
    are persisted and measured once; this drops all three, so the next job
    lists, reads and measures the feeds afresh.
    """
    from areastats.operators.rollup import forget_measurements
    from areastats.sources.feeds import refresh_feeds

    forget_measurements(spark)
    refresh_feeds(spark)
