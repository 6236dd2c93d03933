"""Session helpers: building a session and finding the shared checkpoint folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(app_name: str = "tallyho", master: str | None = None, **conf: str) -> SparkSession:
    """A session with adaptive execution and UTC time; extra settings via ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``, or set on the Spark context.

    On a cluster this setting must name storage every executor can reach. Only a
    local-mode session without the setting gets a fresh folder of its own.
    """
    context = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_CONF, None) or context.getCheckpointDir()
    if not root:
        if not context.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a shared folder")
        root = tempfile.mkdtemp(prefix="tallyho-checkpoints-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(root)
    return root


def new_state_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for one run of a stateful job."""
    return os.path.join(checkpoint_root(spark), "tallyho", name, uuid.uuid4().hex)


def stage(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet under the checkpoint root and read back.

    Several branches of one plan can then share a single computation (Spark
    does not reuse a scan whose branches received different pushed filters),
    the lineage is cut, and a lost executor never recomputes what was written.
    """
    spark = df.sparkSession
    path = f"{new_state_dir(spark, name)}/table"
    df.write.parquet(path)
    return spark.read.parquet(path)
