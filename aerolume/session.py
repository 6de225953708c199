"""Session settings and the shared work folder.

Jobs that store intermediate tables, stream checkpoints or published
documents put them under the cluster's shared checkpoint folder, named by the
``spark.checkpoint.dir`` setting.  Only a local-mode session without that
setting (a laptop or a test) gets a fresh private folder of its own.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Settings the jobs are written for: adaptive execution re-plans joins and
# shuffles from runtime sizes, coalesces small partitions and splits skewed
# ones; UTC keeps timestamps and month boundaries independent of the host.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


# Starting points for a large cluster reading tens of terabytes: many initial
# shuffle partitions that adaptive execution coalesces to ~256 MB each, skewed
# partitions split at run time, and input splits of 256 MB.  Tune the
# partition count to a few times the total cores.
CLUSTER_CONF = {
    "spark.sql.shuffle.partitions": "20000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(256 * 1024 * 1024),
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(512 * 1024 * 1024),
    "spark.sql.files.maxPartitionBytes": str(256 * 1024 * 1024),
    "spark.sql.autoBroadcastJoinThreshold": str(64 * 1024 * 1024),
}


def build_session(master: str | None = None, app_name: str = "aerolume",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def _setting(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    if value:
        return value
    try:
        return spark.sparkContext.getConf().get(key, None)
    except Exception:
        return None


def _is_local(spark: SparkSession) -> bool:
    master = _setting(spark, "spark.master") or ""
    return master.startswith("local")


def work_dir(spark: SparkSession) -> str:
    """The shared folder for this session's stored tables and checkpoints.

    Reads ``spark.checkpoint.dir``.  When it is unset and the session runs in
    local mode, a fresh folder is created and registered as the checkpoint
    folder; on a cluster an unset value is an error, because a machine-local
    folder would not survive the loss of an executor.
    """
    path = _setting(spark, CHECKPOINT_SETTING)
    if not path:
        if not _is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder shared by the cluster"
            )
        path = tempfile.mkdtemp(prefix="aerolume-")
        spark.conf.set(CHECKPOINT_SETTING, path)
    try:
        spark.sparkContext.setCheckpointDir(os.path.join(path, "rdd-checkpoints"))
    except Exception:
        # Sessions without a local SparkContext take the folder from the setting.
        pass
    return path


def home_dir(spark: SparkSession, job: str, tables_dir: str) -> str:
    """The lasting folder of a job's results over one folder of tables; a later run replaces them there."""
    return os.path.join(work_dir(spark), job, hashlib.sha256(tables_dir.encode()).hexdigest()[:16])


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder under the work folder for one run of a job."""
    return os.path.join(work_dir(spark), job, uuid.uuid4().hex)
