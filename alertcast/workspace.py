"""Shared working folders for jobs that write tables or cut lineage.

On a cluster the shared folder is the one named by ``spark.checkpoint.dir``;
a job never falls back to a machine-local folder there. Only a local session
without the setting (a laptop run, a test) gets a fresh temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"
STATE_KEY = "alertcast.state.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The application's checkpoint folder, taken from the session's settings."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get(CHECKPOINT_KEY, None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_KEY} is not set; a cluster job needs a shared checkpoint folder"
            )
        configured = tempfile.mkdtemp(prefix="alertcast-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def configured_state_dir(spark: SparkSession, purpose: str) -> str | None:
    """The job's folder under ``alertcast.state.dir``, where its next run finds it again."""
    root = spark.conf.get(STATE_KEY, None)
    return f"{root.rstrip('/')}/{purpose}" if root else None


def state_dir(spark: SparkSession, purpose: str) -> str:
    """The configured state folder, or a fresh one for a run that starts from nothing."""
    return configured_state_dir(spark, purpose) or fresh_dir(spark, purpose)


def claim(spark: SparkSession, path: str) -> bool:
    """Create an empty marker file; of several writers that try, one gets True."""
    jvm = spark.sparkContext._jvm
    marker = jvm.org.apache.hadoop.fs.Path(path)
    return marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).createNewFile(marker)
