"""Spark session helpers and the shared work folders jobs write into.

Jobs never pick a machine-local folder on a cluster. They write below the
folder named by ``spark.curatio.output.dir`` or, failing that, below the session's
``spark.checkpoint.dir``. Only a local-mode session without either setting
gets a fresh temporary folder, which is what tests and the command line use.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "spark.curatio.output.dir"


def build_session(app_name: str = "curatio", cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session configured the way the test-suite and command line expect."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "16g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The reliable checkpoint folder of the session, set only when it is unset in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.removeprefix("file:")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return (sc.getCheckpointDir() or configured).removeprefix("file:")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    local = tempfile.mkdtemp(prefix="curatio-ckpt-")
    sc.setCheckpointDir(local)
    return (sc.getCheckpointDir() or local).removeprefix("file:")


def output_root(spark: SparkSession) -> str:
    """Root folder for job outputs: ``spark.curatio.output.dir``, else a folder beside the checkpoints."""
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured
    root = os.path.join(os.path.dirname(checkpoint_dir(spark).rstrip("/")), "curatio-output")
    spark.conf.set(OUTPUT_DIR_CONF, root)
    return root


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder no earlier run used, for one run of ``job``."""
    return os.path.join(output_root(spark), job, uuid.uuid4().hex)
