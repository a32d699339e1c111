"""How close every address is to a listed one, over the transactions between them."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainsift.session import work_path
from chainsift.sources import sinks

KEY = ["chain", "address"]


def risk_distance(tx: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Per (chain, address), the fewest transactions to an address listed for the chain.

    Two addresses are linked when one sent to the other, whichever way round.
    ``hops`` is 0 for a listed address and NULL where no path exists; there is
    no upper limit.  Addresses compare exactly, and the zero address is one
    like any other.

    The search goes from all listed addresses at once, one step a round.
    Every round is written and read again, so its plan never grows.  Links go
    both ways, so the neighbours of a level lie in it, in the one before or in
    the next: only two levels are compared, whatever was reached earlier.
    After 4, 8, 16, … steps the links of settled addresses are dropped, so a
    long tail of few addresses doesn't read the whole graph every round.
    """
    spark = tx.sparkSession
    root = work_path(spark, "risk_distance")
    levels = os.path.join(root, "levels")

    def saved(df: DataFrame, path: str) -> DataFrame:
        sinks.write_parquet(df, path)
        return spark.read.schema(df.schema).parquet(path)

    ends = F.array(
        F.struct(F.col("from_address").alias("address"), F.col("to_address").alias("other")),
        F.struct(F.col("to_address").alias("address"), F.col("from_address").alias("other")),
    )
    pairs = tx.select("chain", F.inline(ends)).where("address is not null").distinct()
    pairs = saved(pairs, os.path.join(root, "pairs"))
    addresses = pairs.select(*KEY).distinct()
    links = pairs.where("address <> other")

    hops = 0
    before = addresses.limit(0)
    level = saved(addresses.join(watchlist, KEY, "left_semi"), os.path.join(levels, "hops=0"))
    reached = spark.read.schema("chain string, address string, hops int")
    while not level.isEmpty():
        if hops >= 4 and hops & (hops - 1) == 0:
            settled = reached.parquet(levels).where(F.col("hops") < hops)
            links = saved(links.join(settled, KEY, "left_anti"), os.path.join(root, f"links-{hops}"))
        near = links.join(level, KEY, "left_semi").select("chain", F.col("other").alias("address")).distinct()
        new = near.join(level.union(before), KEY, "left_anti")
        hops += 1
        before, level = level, saved(new, os.path.join(levels, f"hops={hops}"))
    return addresses.join(reached.parquet(levels), KEY, "left").select(*KEY, "hops")
