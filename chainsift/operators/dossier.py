"""What all extracts know about the addresses on the risk lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainsift.session import materialize

KEY = ["chain", "address"]

#: The id by which wallet and contract documents name each chain.
CHAIN_IDS = {"ethereum": "0x1", "polygon": "0x89", "arbitrum": "0xa4b1", "fantom": "0xfa"}


def _touching(rows: DataFrame, listed: DataFrame, on: list[str], ends: list[str], columns: list[str]) -> DataFrame:
    """Each row once per listed address among its ``ends``."""
    address = F.explode(F.array_distinct(F.array(*ends))).alias("address")
    return rows.select(*columns, address).join(listed, on, "left_semi")


def listed_address_dossier(
    watchlist: DataFrame,
    tx: DataFrame,
    transfers: DataFrame,
    lending: DataFrame,
    wallets: DataFrame,
    contracts: DataFrame,
) -> DataFrame:
    """One row per listed (chain, address), also when nothing is known of it.

    Counts distinct transaction hashes, transfer logs and lending events that
    name the address; repeated rows and self-transfers count once.  Lending
    events name no chain and count for every chain.  ``balance_usd`` and
    ``contract_name`` are NULL without a document of that address.

    Every table is first reduced to the listed addresses, then counted on its
    own, so sources never multiply each other's rows.
    """
    listed = materialize(watchlist.select(*KEY).distinct())
    sent = _touching(
        tx, listed, KEY, ["from_address", "to_address"], ["chain", "hash", "block_timestamp"]
    )
    moved = _touching(
        transfers, listed, KEY, ["from_address", "to_address"], ["chain", "transaction_hash", "log_index"]
    )
    lent = _touching(lending, listed, ["address"], ["user", "wallet"], ["_id"])

    chain_ids = F.create_map(*[F.lit(x) for pair in CHAIN_IDS.items() for x in pair])
    ids = listed.select(*KEY, F.concat(chain_ids[F.col("chain")], F.lit("_"), F.col("address")).alias("_id"))
    balances = wallets.select("_id", "balanceInUSD").join(ids, "_id")
    names = contracts.select("_id", "name").join(ids, "_id")

    facts = [
        sent.groupBy(*KEY).agg(
            F.count_distinct("hash").alias("transactions"),
            F.min("block_timestamp").alias("first_seen"),
            F.max("block_timestamp").alias("last_seen"),
        ),
        moved.groupBy(*KEY).agg(F.count_distinct("transaction_hash", "log_index").alias("token_transfers")),
        balances.groupBy(*KEY).agg(F.max("balanceInUSD").alias("balance_usd")),
        names.groupBy(*KEY).agg(F.max("name").alias("contract_name"), F.lit(True).alias("is_contract")),
    ]
    out = listed
    for fact in facts:
        out = out.join(fact, KEY, "left")
    out = out.join(lent.groupBy("address").agg(F.count_distinct("_id").alias("lending_events")), "address", "left")
    counts = ["transactions", "token_transfers", "lending_events"]
    return out.na.fill(0, counts).na.fill(False, ["is_contract"]).select(
        *KEY,
        "transactions",
        "first_seen",
        "last_seen",
        "token_transfers",
        "lending_events",
        "balance_usd",
        "is_contract",
        "contract_name",
    )
