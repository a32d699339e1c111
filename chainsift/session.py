"""Where jobs keep intermediate and published tables.

A job that must cut lineage or hand a table to a later step writes it
under the shared folder the cluster names in ``spark.checkpoint.dir``.
The folder is read from the session; nothing here invents one.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession


CHECKPOINT_SUBDIR = "_chainsift_checkpoints"


def is_local(spark: SparkSession) -> bool:
    """Whether driver and executors are one process."""
    return spark.sparkContext.master.split("[")[0] == "local"


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Uses ``spark.checkpoint.dir`` (or the folder set on the SparkContext).
    A local session that names none uses a folder under its warehouse
    directory; on a cluster that may be a folder of one machine, so there
    the setting is required.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    conf = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if conf:
        spark.sparkContext.setCheckpointDir(conf)
        return spark.sparkContext.getCheckpointDir() or conf
    if not is_local(spark):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    spark.sparkContext.setCheckpointDir(warehouse.rstrip("/") + "/" + CHECKPOINT_SUBDIR)
    return spark.sparkContext.getCheckpointDir()


def ensure_checkpoint_dir(spark: SparkSession, path: str) -> str:
    """Use ``path`` as the checkpoint folder only if the session names none."""
    has_conf = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not spark.sparkContext.getCheckpointDir() and not has_conf:
        spark.sparkContext.setCheckpointDir(path)
    return checkpoint_dir(spark)


def work_path(spark: SparkSession, *parts: str) -> str:
    """A fresh, unique folder under the checkpoint folder for one run's tables."""
    base = checkpoint_dir(spark)
    return os.path.join(base, *parts, uuid.uuid4().hex)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the checkpoint folder and continue from the written copy.

    Used where a job reads the same intermediate result more than once
    (statistics, then the rows they apply to): the lineage is cut, so the
    upstream plan runs once and a lost executor recomputes nothing before
    the checkpoint.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
