"""Where the money of listed addresses went, forward in time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainsift.functions.columns import amount
from chainsift.session import materialize, work_path
from chainsift.sources import sinks

KEY = ["chain", "address"]


def trace_listed_funds(tx: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Per (chain, address) that money from a listed address can have reached, the first transfer that can have brought it.

    A trail starts with any transfer of an address listed for the chain; every
    next one is sent by the last recipient, strictly later.  Transfers happen
    in order of ``block_number`` and ``transaction_index``; failed ones and
    those without a positive amount or a recipient move nothing.  Listed
    addresses have no row.  Trails may have any length.

    Each round follows only the addresses that money now reaches earlier than
    known before, and writes what is known, so the plan never grows.
    """
    spark = tx.sparkSession
    moves = tx.where(
        F.col("to_address").isNotNull()
        & (amount("value") > 0)
        & (F.coalesce("receipt_status", F.lit(1)) != 0)
    ).select(
        "chain",
        F.col("from_address").alias("sender"),
        F.col("to_address").alias("address"),
        F.struct("block_number", "transaction_index").alias("place"),
        "hash",
    )
    path = work_path(spark, "trace_listed_funds")
    sinks.write_parquet(moves.distinct(), path)
    moves = spark.read.schema(moves.schema).parquet(path)
    listed = materialize(watchlist.select(*KEY).distinct())

    def first(arrivals: DataFrame) -> DataFrame:
        """The earliest arrival at each address; of several at one place, by hash, then sender."""
        return arrivals.groupBy(*KEY).agg(F.min("arrival").alias("arrival"))

    def arriving(sent: DataFrame) -> DataFrame:
        arrival = F.struct("place", "hash", "sender").alias("arrival")
        return first(sent.select(*KEY, arrival)).join(listed, KEY, "left_anti")

    senders = listed.withColumnRenamed("address", "sender")
    known = reached = materialize(arriving(moves.join(senders, ["chain", "sender"], "left_semi")))
    while not reached.isEmpty():
        since = reached.select("chain", F.col("address").alias("sender"), F.col("arrival.place").alias("since"))
        found = arriving(moves.join(since, ["chain", "sender"]).where("place > since"))
        before = known.select(*KEY, F.col("arrival").alias("before"))
        earlier = found.join(before, KEY, "left").where("before is null or arrival < before")
        reached = materialize(earlier.select(*KEY, "arrival"))
        known = materialize(first(known.union(reached)))
    return known.select(
        *KEY,
        "arrival.place.block_number",
        "arrival.place.transaction_index",
        "arrival.hash",
        F.col("arrival.sender").alias("from_address"),
    )
