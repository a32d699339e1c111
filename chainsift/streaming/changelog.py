"""Keyed tables kept current by appending one folder per micro-batch.

Plain Parquet has no in-place update.  A keyed table is therefore kept
as a change log: every micro-batch writes the new versions of the keys it
changed into its own folder ``batch=<id>`` (overwriting that folder if the
batch is replayed after a failure, so a replay never duplicates), and the
current table is the latest version of every key.  Reading the current
table is one aggregate, which combines map-side.  ``compact`` folds the
log into a single new base folder when it grows long.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH = "batch"


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one micro-batch's rows into its own folder, replacing any earlier attempt."""
    df.write.mode("overwrite").parquet(os.path.join(root, f"{BATCH}={batch_id}"))


def read_log(spark: SparkSession, root: str, schema: T.StructType | None = None) -> DataFrame:
    """All versions written so far, with their ``batch`` number."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(T.StructType(schema.fields + [T.StructField(BATCH, T.LongType())]))
    return reader.parquet(root)


def exists(spark: SparkSession, root: str) -> bool:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(path) and len(fs.listStatus(path)) > 0


def latest(log: DataFrame, keys: list[str]) -> DataFrame:
    """The newest version of every key (largest ``batch``)."""
    values = [c for c in log.columns if c not in keys and c != BATCH]
    newest = F.max_by(F.struct(*values), F.col(BATCH))
    return log.groupBy(*keys).agg(newest.alias("v")).select(
        *keys, *[F.col(f"v.{c}").alias(c) for c in values]
    )


def read_current(
    spark: SparkSession, root: str, keys: list[str], schema: T.StructType | None = None
) -> DataFrame:
    """The current table: the latest version of each key."""
    return latest(read_log(spark, root, schema), keys)


def compact(spark: SparkSession, root: str, keys: list[str], into: str) -> DataFrame:
    """Write the current table as a single base folder ``into`` (a new location)."""
    current = read_current(spark, root, keys)
    current.withColumn(BATCH, F.lit(0).cast("long")).write.mode("overwrite").parquet(
        os.path.join(into, f"{BATCH}=0")
    )
    return read_current(spark, into, keys)
