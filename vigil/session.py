"""Session helpers: the settings every job relies on, and where lineage checkpoints go."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

# Settings that the jobs depend on for correct results (UTC event time) and for
# adaptive re-planning of shuffles (partition coalescing and skew splitting).
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs need to an existing session."""
    for key, value in REQUIRED_CONF.items():
        spark.conf.set(key, value)
    return spark


def compile_in_pieces(spark: SparkSession) -> None:
    """Have Spark compile long expressions in pieces: the JVM interprets a method of more than 8,000 bytes and never compiles it."""
    spark.conf.set("spark.sql.codegen.hugeMethodLimit", "8000")


def build_session(app_name: str = "vigil", master: str | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the jobs' settings and the web UI off."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = builder.config("spark.ui.enabled", "false").config("spark.ui.showConsoleProgress", "false")
    for key, value in {**REQUIRED_CONF, **(extra_conf or {})}.items():
        builder = builder.config(key, value)
    return configure(builder.getOrCreate())


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder: the one already set on the context, else the folder the
    cluster names in spark.checkpoint.dir.  Only when neither exists (a local run or a test)
    is a fresh local folder made for it."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured and (sc.master.startswith("local-cluster") or not sc.master.startswith("local")):
        raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    sc.setCheckpointDir(configured or tempfile.mkdtemp(prefix="vigil-ckpt-"))
    return sc.getCheckpointDir()


def use_checkpoint_dir(spark: SparkSession, path: str) -> str:
    """Point lineage checkpoints at `path` (a shared folder) for this application."""
    spark.sparkContext.setCheckpointDir(path)
    return spark.sparkContext.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A path for intermediate tables under the shared checkpoint folder."""
    base = checkpoint_dir(spark)
    path = os.path.join(base, name)
    return path
