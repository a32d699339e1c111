"""Incremental state for keeping the address feature table current.

A batch of transactions changes only the addresses it touches, and for
those only a little: the state is kept per (chain, address, direction) in
forms that merge without re-reading the address's history.

* ``moments`` (change log): legs, amount count, mean, sum of squared
  deviations (M2), total, amount sent to the sink, distinct counterparties.
  Two moments merge exactly with Chan's formula, so a batch costs one row
  per touched key.
* ``pairs`` (append-only, by address bucket): every distinct
  (address, direction, counterparty).  A batch adds its new pairs, found
  by an anti-join against the touched buckets, and adds their number to
  the key's distinct count.
* ``times`` (append-only, by address bucket) and ``days`` (change log):
  distinct block times with their repeat counts, and per UTC day the
  number of distinct times, timed rows, first and last time and the
  largest inner gap.  A batch recomputes only the days it touched, each
  from at most a day of distinct seconds, and the longest gap of a key is
  stitched from its day summaries.

Every folder a batch writes is its own (``batch=<id>``) and every read
excludes the batch being written, so replaying a batch after a failure
overwrites its folders with the same content.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chainsift.operators.features import (
    DIRECTIONS,
    day_summaries,
    finish_features,
    gaps_from_days,
)
from chainsift.operators.transactions import OUTBOUND, transaction_legs
from chainsift.streaming import changelog

KEYS = ["chain", "address", "direction"]
BUCKETS = 32

MOMENTS = T.StructType(
    [
        T.StructField("chain", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField("direction", T.StringType()),
        T.StructField("n", T.LongType()),
        T.StructField("nv", T.LongType()),
        T.StructField("mean", T.DoubleType()),
        T.StructField("m2", T.DoubleType()),
        T.StructField("total", T.DoubleType()),
        T.StructField("sink", T.DoubleType()),
        T.StructField("unique", T.LongType()),
    ]
)
PAIRS = T.StructType(
    [
        T.StructField("chain", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField("direction", T.StringType()),
        T.StructField("counterparty", T.StringType()),
        T.StructField("bucket", T.IntegerType()),
    ]
)
TIMES = T.StructType(
    [
        T.StructField("chain", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField("direction", T.StringType()),
        T.StructField("ts", T.LongType()),
        T.StructField("reps", T.LongType()),
        T.StructField("bucket", T.IntegerType()),
    ]
)
DAYS = T.StructType(
    [
        T.StructField("chain", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField("direction", T.StringType()),
        T.StructField("day", T.LongType()),
        T.StructField("n_times", T.LongType()),
        T.StructField("n_rows", T.LongType()),
        T.StructField("first_ts", T.LongType()),
        T.StructField("last_ts", T.LongType()),
        T.StructField("inner_gap", T.LongType()),
    ]
)


def _bucket() -> F.Column:
    return F.pmod(F.xxhash64("chain", "address"), F.lit(BUCKETS)).cast("int")


def _semi(df: DataFrame, keys_df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of df whose keys appear in keys_df; NULL keys match each other."""
    k = keys_df.select(*[F.col(c).alias(f"__k_{c}") for c in keys]).distinct()
    cond = [df[c].eqNullSafe(k[f"__k_{c}"]) for c in keys]
    return df.join(k, cond, "left_semi")


def _read(spark: SparkSession, path: str, schema: T.StructType, before: int) -> DataFrame:
    """Rows written by batches before ``before`` (an empty frame if none)."""
    if not changelog.exists(spark, path):
        return spark.createDataFrame([], schema)
    full = T.StructType(schema.fields + [T.StructField(changelog.BATCH, T.LongType())])
    return spark.read.schema(full).parquet(path).where(F.col(changelog.BATCH) < before).drop(changelog.BATCH)


def _current(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    keys: list[str],
    before: int,
    touched: DataFrame,
    touched_keys: list[str],
) -> DataFrame:
    """Latest stored version (batches before ``before``) of the touched keys only."""
    if not changelog.exists(spark, path):
        return spark.createDataFrame([], schema)
    full = T.StructType(schema.fields + [T.StructField(changelog.BATCH, T.LongType())])
    log = spark.read.schema(full).parquet(path).where(F.col(changelog.BATCH) < before)
    return changelog.latest(_semi(log, touched, touched_keys), keys)


def _merge_moments(parts: DataFrame) -> DataFrame:
    """Merge moment rows of the same key (Chan et al.): exact, order-free."""
    w = Window.partitionBy(*KEYS)
    parts = parts.withColumn("__nv", F.sum("nv").over(w)).withColumn(
        "__mean", F.sum(F.col("nv") * F.col("mean")).over(w) / F.col("__nv")
    )
    spread = F.coalesce(F.col("m2"), F.lit(0.0)) + F.coalesce(
        F.col("nv") * (F.col("mean") - F.col("__mean")) * (F.col("mean") - F.col("__mean")), F.lit(0.0)
    )
    return parts.groupBy(*KEYS).agg(
        F.sum("n").alias("n"),
        F.sum("nv").alias("nv"),
        F.first("__mean", ignorenulls=True).alias("mean"),
        F.sum(spread).alias("m2"),
        F.sum("total").alias("total"),
        F.sum("sink").alias("sink"),
        F.sum("unique").alias("unique"),
    )


def update(batch: DataFrame, batch_id: int, root: str, output: str) -> None:
    """Merge one batch of transactions into the state and the feature change log."""
    spark = batch.sparkSession
    paths = {name: os.path.join(root, name) for name in ("moments", "pairs", "times", "days")}
    # Without earlier batches there is nothing to look up or to merge with.
    first = not changelog.exists(spark, paths["pairs"])

    def folder(name: str) -> str:
        return os.path.join(paths[name], f"{changelog.BATCH}={batch_id}")

    legs = transaction_legs(batch)
    known = legs.where(F.col("address").isNotNull())

    # Distinct counterparties: the pairs not seen before.
    pairs = (
        known.where(F.col("counterparty").isNotNull())
        .select(*KEYS, "counterparty")
        .distinct()
        .withColumn("bucket", _bucket())
    )
    pairs.write.mode("overwrite").parquet(os.path.join(root, "staging", f"pairs-{batch_id}"))
    pairs = spark.read.schema(PAIRS).parquet(os.path.join(root, "staging", f"pairs-{batch_id}"))
    new_pairs = pairs
    if not first:
        buckets = [r["bucket"] for r in pairs.select("bucket").distinct().collect()]
        seen = _read(spark, paths["pairs"], PAIRS, batch_id).where(F.col("bucket").isin(buckets))
        new_pairs = pairs.join(seen, [*KEYS, "counterparty", "bucket"], "left_anti")
    new_pairs.repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(folder("pairs"))
    added = spark.read.schema(PAIRS).parquet(folder("pairs")).groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("unique")
    )

    # Value moments of the batch, merged with the stored ones.
    batch_moments = legs.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("n"),
        F.count("v").alias("nv"),
        F.avg("v").alias("mean"),
        (F.var_pop("v") * F.count("v")).alias("m2"),
        F.sum("v").alias("total"),
        F.sum(F.when((F.col("direction") == OUTBOUND) & F.col("to_sink"), F.col("v"))).alias("sink"),
    )
    batch_moments = batch_moments.join(added, KEYS, "left").withColumn(
        "unique", F.coalesce(F.col("unique"), F.lit(0)).cast("long")
    )
    stored = _current(spark, paths["moments"], MOMENTS, KEYS, batch_id, batch_moments, KEYS)
    merged = _merge_moments(stored.unionByName(batch_moments.select(*MOMENTS.fieldNames())))
    changelog.write_batch(merged.select(*MOMENTS.fieldNames()), paths["moments"], batch_id)

    # Distinct times, and the day summaries of the days this batch touched.
    times = (
        known.where(F.col("ts").isNotNull())
        .groupBy(*KEYS, "ts")
        .agg(F.count(F.lit(1)).alias("reps"))
        .withColumn("bucket", _bucket())
    )
    times.repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(folder("times"))
    times = spark.read.schema(TIMES).parquet(folder("times"))
    distinct_times = times.select(*KEYS, "ts", "reps")
    if not first:
        day = F.floor(F.col("ts") / F.lit(86400))
        touched_days = times.select(*KEYS, day.alias("day")).distinct()
        t_buckets = [r["bucket"] for r in times.select("bucket").distinct().collect()]
        all_times = spark.read.schema(
            T.StructType(TIMES.fields + [T.StructField(changelog.BATCH, T.LongType())])
        ).parquet(paths["times"]).where(F.col("bucket").isin(t_buckets) & (F.col(changelog.BATCH) <= batch_id))
        in_days = all_times.withColumn("day", day).join(touched_days, [*KEYS, "day"], "left_semi")
        distinct_times = in_days.groupBy(*KEYS, "ts").agg(F.sum("reps").alias("reps"))
    days = day_summaries(distinct_times, ["chain", "address"])
    changelog.write_batch(days.select(*DAYS.fieldNames()), paths["days"], batch_id)

    # Features of every touched address, from the merged state.
    if first:
        moments_now = _read(spark, paths["moments"], MOMENTS, batch_id + 1)
        days_now = _read(spark, paths["days"], DAYS, batch_id + 1)
    else:
        addresses = legs.select("chain", "address").distinct()
        moments_now = _current(
            spark, paths["moments"], MOMENTS, KEYS, batch_id + 1, addresses, ["chain", "address"]
        )
        days_now = _current(
            spark, paths["days"], DAYS, [*KEYS, "day"], batch_id + 1,
            addresses.where(F.col("address").isNotNull()), ["chain", "address"],
        )
    gaps = gaps_from_days(days_now, ["chain", "address"], fold=True)
    rows = _fold(moments_now).join(gaps, ["chain", "address"], "left")
    changelog.write_batch(finish_features(rows, ["chain"]), output, batch_id)


def _fold(moments: DataFrame) -> DataFrame:
    """One row per (chain, address) with the ``_in`` / ``_out`` partial columns."""
    d = F.col("direction")
    stddev = F.when(F.col("nv") >= 2, F.sqrt(F.greatest(F.col("m2"), F.lit(0.0)) / (F.col("nv") - 1)))
    aggs = []
    for x in DIRECTIONS:
        aggs += [
            F.max(F.when(d == x, F.col("n"))).alias(f"degree_{x}"),
            F.max(F.when(d == x, F.col("mean"))).alias(f"mean_{x}"),
            F.max(F.when(d == x, stddev)).alias(f"stddev_{x}"),
            F.max(F.when(d == x, F.col("total"))).alias(f"total_{x}"),
            F.max(F.when(d == x, F.col("unique"))).alias(f"unique_degree_{x}"),
        ]
    aggs.append(F.max(F.when(d == OUTBOUND, F.col("sink"))).alias("sink_value"))
    return moments.groupBy("chain", "address").agg(*aggs)
