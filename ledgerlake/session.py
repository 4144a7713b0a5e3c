"""Session settings and the shared work area.

The warehouse build writes tables and some jobs cut lineage with
``checkpoint()``.  On a cluster both must live in a folder every executor can
reach, which the cluster names in ``spark.checkpoint.dir``.  This module reads
that setting from the session; only a local session (tests, a laptop) without
it gets a private folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings that matter for the jobs in this package.  AQE re-plans joins at
# run time (broadcast only when the measured side is small, split skewed
# partitions such as the heavy buyer or the best-selling title) and coalesces
# small shuffle partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "ledgerlake") -> SparkSession:
    """A local session with the recommended settings (tests and small runs)."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.driver.memory", "8g")
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for written tables and checkpoints.

    Uses ``spark.checkpoint.dir`` (or the context's checkpoint folder) when the
    session has one.  A local session without it gets a new private folder,
    which is also registered as its checkpoint folder.  A cluster session
    without it is an error: a machine-local folder would not be shared.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder all executors share"
        )
    folder = tempfile.mkdtemp(prefix="ledgerlake-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, never-used folder below the shared folder, for one run."""
    return f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared folder, whatever reads it."""
    shared_dir(df.sparkSession)
    return df.checkpoint()
