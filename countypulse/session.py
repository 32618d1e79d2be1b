"""Session setup and lineage cutting.

Jobs never create their own session; callers pass one in. :func:`build_session`
is a convenience for scripts and tests with settings suited to these jobs:
adaptive execution (runtime join selection, partition coalescing and skew
splitting), UTC session time and no web UI.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", app: str = "countypulse", **conf: str) -> SparkSession:
    """Create or reuse a session with the defaults above; ``conf`` overrides them."""
    b = SparkSession.builder.master(master).appName(app)
    for k, v in {**DEFAULT_CONF, **{k.replace("__", "."): v for k, v in conf.items()}}.items():
        b = b.config(k, v)
    spark = b.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def ensure_checkpoint_dir(spark: SparkSession, fallback: str | None = None) -> str:
    """Return the checkpoint folder named by ``spark.checkpoint.dir``.

    On a cluster that setting must point at shared storage and is required.
    Only when it is unset: ``fallback`` is used if given, and a single-machine
    ``local`` session gets a fresh folder under the system temp directory.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current
    if fallback is None:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder")
        fallback = tempfile.mkdtemp(prefix="countypulse-checkpoint-")
    sc.setCheckpointDir(fallback)
    return fallback


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the checkpoint folder.

    Later steps, retries and every branch that reads the result see exactly
    the same rows, and lost executors do not force a recompute of its lineage.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
