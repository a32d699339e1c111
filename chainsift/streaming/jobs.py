"""Structured Streaming jobs over arriving transaction and request files.

Every job reads its source with a declared schema, keeps its progress in
a checkpoint folder given by the caller, and can be stopped and restarted
at any point: file sinks and per-batch folders (see ``changelog``) make
each micro-batch's output exactly-once.  ``run`` starts a query and, with
``available_now``, processes everything that has arrived and stops.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from chainsift import schemas
from chainsift.operators import screen
from chainsift.operators.transactions import transaction_legs
from chainsift.streaming import changelog, state

FEATURE_KEYS = ["chain", "user_address"]


def read_stream(
    spark: SparkSession, path: str, schema, files_per_batch: int | None = None
) -> DataFrame:
    """A stream of Parquet files arriving in ``path``, read with a declared schema."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def run(writer: DataStreamWriter, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start a query with its checkpoint; with ``available_now``, drain and wait."""
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


# ---------------------------------------------------------------------------
# Ingest: one row per document id


def ingest_transactions(
    stream: DataFrame, output: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Append arriving transaction documents to a table with one row per ``_id``.

    Ids already seen, in this batch, an earlier one or before a restart,
    are dropped by the streaming de-duplication state; the Parquet file
    sink commits each batch once.  The table is partitioned by chain.
    Re-ingested copies have their own ``_id`` and stay.
    """
    deduped = stream.dropDuplicates(["_id"])
    writer = deduped.writeStream.format("parquet").partitionBy("chain").option("path", output)
    return run(writer.outputMode("append"), checkpoint, available_now)


def read_ingested(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.schema(schemas.TRANSACTIONS).parquet(output)


# ---------------------------------------------------------------------------
# Running degrees


def stream_address_degree(
    stream: DataFrame, output: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keep sent and received counts per (chain, address) current.

    The counts live in the streaming aggregation state (restored from the
    checkpoint after a restart); each micro-batch emits the keys it changed
    with their new totals, written to the change log.  No watermark: a row
    is never dropped for lateness.
    """
    legs = transaction_legs(stream)
    known = F.col("address").isNotNull()
    counts = legs.groupBy("chain", F.col("address").alias("user_address")).agg(
        F.sum(F.when(known & (F.col("direction") == "in"), 1).otherwise(0)).cast("bigint").alias("user_in_degree"),
        F.sum(F.when(known & (F.col("direction") == "out"), 1).otherwise(0)).cast("bigint").alias("user_out_degree"),
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        changelog.write_batch(batch, output, batch_id)

    return run(counts.writeStream.outputMode("update").foreachBatch(write), checkpoint, available_now)


DEGREE_TABLE = T.StructType(
    [f for f in schemas.FEATURE_TABLE.fields if f.name in ("chain", "user_address", "user_in_degree", "user_out_degree")]
)


def read_address_degree(spark: SparkSession, output: str) -> DataFrame:
    return changelog.read_current(spark, output, FEATURE_KEYS, DEGREE_TABLE)


# ---------------------------------------------------------------------------
# All 17 features


def update_features(batch: DataFrame, batch_id: int, state_root: str, output: str) -> None:
    """Merge one batch of transactions into the feature table.

    Only the addresses the batch touches get new rows (in the feature
    change log); their state merges without re-reading their history (see
    :mod:`chainsift.streaming.state`).  Untouched addresses keep their rows.
    """
    state.update(batch, batch_id, state_root, output)


def stream_address_features(
    stream: DataFrame, state: str, output: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Maintain the 17 features over a transaction stream.

    Late rows that fall between earlier times change gaps, velocity and
    acceleration exactly as in a batch run: the touched days are
    re-summarized from their distinct times and the gaps re-stitched.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        update_features(batch, batch_id, state, output)

    return run(stream.writeStream.foreachBatch(write), checkpoint, available_now)


def read_features(spark: SparkSession, output: str) -> DataFrame:
    current = changelog.read_current(spark, output, FEATURE_KEYS, schemas.FEATURE_TABLE)
    return current.select(*FEATURE_KEYS, *schemas.FEATURES)


# ---------------------------------------------------------------------------
# Screening


def stream_screen_requests(
    stream: DataFrame, watchlist: DataFrame, output: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Answer arriving screening requests; responses are appended to a table.

    Each request is answered on its own (a stream-static join with the
    risk list), so late requests need no state; the file sink commits each
    batch once, so a restart neither loses nor repeats a response.
    """
    answers = screen.screen_requests(stream, watchlist)
    writer = answers.writeStream.format("parquet").option("path", output).outputMode("append")
    return run(writer, checkpoint, available_now)


ALERTS = T.StructType(
    [
        T.StructField(name, T.LongType() if name == "recipient_id" else T.StringType())
        for name in ["alert_id", *screen.ALERT_KEY, "counterparty", "message"]
    ]
)


def stream_alerts(
    stream: DataFrame,
    monitored: DataFrame,
    load_watchlist: Callable[[], DataFrame],
    outbox: str,
    checkpoint: str,
    available_now: bool = True,
) -> list[StreamingQuery]:
    """Append one addressed alert per hit to an outbox as transactions arrive.

    Two queries, both returned.  The first screens each micro-batch and writes
    its alerts below ``checkpoint``; it calls ``load_watchlist()`` every time,
    so a risk list replaced between batches applies to later arrivals.  The
    second passes each alert on once: ids it has seen, from a copy of a
    transaction or a batch that was repeated after a failure, are in its
    streaming state, so it never reads the outbox.
    """
    spark = stream.sparkSession
    found = os.path.join(checkpoint, "found")
    spark.createDataFrame([], ALERTS).write.mode("append").parquet(found)

    def write(batch: DataFrame, batch_id: int) -> None:
        alerts = screen.with_alert_id(screen.screen_transactions(batch, monitored, load_watchlist()))
        alerts.write.mode("append").parquet(found)

    screening = run(stream.writeStream.foreachBatch(write), os.path.join(checkpoint, "screening"), available_now)
    once = read_stream(spark, found, ALERTS).dropDuplicates(["alert_id"])
    writer = once.writeStream.format("parquet").option("path", outbox).outputMode("append")
    return [screening, run(writer, os.path.join(checkpoint, "outbox"), available_now)]


def read_outbox(spark: SparkSession, outbox: str) -> DataFrame:
    return spark.read.schema(ALERTS).parquet(outbox)
