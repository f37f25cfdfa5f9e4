"""Session settings and the shared working folder for job outputs.

Jobs that write (models, index files, stream checkpoints, recommendation
logs) put their output under the folder the cluster names in
``spark.checkpoint.dir``, which must be shared storage on a cluster.  Only a
local session without that setting gets a fresh folder of its own.
"""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "reelrank", **conf: str) -> SparkSession:
    """A session with the settings the jobs are tuned for."""
    b = SparkSession.builder.master(master).appName(app).config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for k, v in {**RECOMMENDED_CONF, **conf}.items():
        b = b.config(k, v)
    spark = b.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Read from ``spark.checkpoint.dir`` (or an already set checkpoint dir).  A
    local session without one gets a new folder; a cluster session without
    one is an error, since a machine-local folder would not survive the loss
    of an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that write")
    root = tempfile.mkdtemp(prefix="reelrank-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def run_folder(spark: SparkSession, job: str, label: str | None = None) -> str:
    """A folder for one run of ``job`` under the checkpoint root.

    ``label`` names the run (for example a date); without one a unique label
    is made, so repeated runs never collide.
    """
    label = label or time.strftime("%Y%m%d-%H%M%S") + "-" + uuid.uuid4().hex[:8]
    return f"{checkpoint_root(spark)}/reelrank/{job}/{label}"
