"""Extracts: filtered, projected datasets from the source collections.

Each extract takes a DataFrame, so it works on any source (a document
dump, a Parquet copy, a JDBC table).  Filters and projections are plain
``where`` / ``select``, which Spark pushes into the scan.  No extract caps
its rows unless asked; a cap is ordered, so it is repeatable.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chainsift.operators.transactions import since as since_filter

# Chain ids whose wallets and contracts are extracted.
CHAIN_IDS = ["0x1", "0x38", "0x89"]

# Transactions and lending events are extracted from this time on
# (2023-10-10 00:00:00 UTC, inclusive).
CUTOFF = 1696896000

WALLET_COLUMNS = [
    "_id", "chainId", "address", "dailyAllTransactions", "balanceInUSD",
    "borrowTokenChangeLogs", "depositTokens", "tokens", "lendings",
    "tokenChangeLogs", "depositTokenChangeLogs", "depositInUSD",
    "borrowChangeLogs", "borrowInUSD", "balanceChangeLogs",
    "depositChangeLogs", "dailyTransactionAmounts",
    "dailyNumberOfTransactions", "frequencyOfDappTransactions",
]

MULTICHAIN_WALLET_COLUMNS = [
    "_id", "address", "dailyNumberOfTransactions", "dailyTransactionAmounts",
    "balanceInUSD", "balanceChangeLogs", "tokens", "tokenChangeLogs",
    "depositInUSD", "depositTokens", "depositTokenChangeLogs", "borrowInUSD",
    "borrowTokens", "borrowTokenChangeLogs", "lendings",
    "dailyNumberOfTransactionsInEachChain", "dailyTransactionAmountsInEachChain",
    "frequencyOfDappTransactions", "frequencyOfDappTransactionsInEachChain",
    "depositChangeLogs", "borrowChangeLogs",
]

CONTRACT_COLUMNS = [
    "_id", "address", "abi", "tags", "name", "symbol", "decimals", "categories",
    "marketCap", "totalSupply", "tradingVolume", "price", "numberOfHolders",
    "lastUpdatedAt", "keyABI", "exchanges", "idCoingecko", "imgUrl", "chainId",
    "priceChangeLogs", "numberOfLastDayCalls", "numberOfDailyCalls",
    "numberOfThisMonthCalls", "numberOfLastDayActiveUsers",
    "numberOfDailyActiveUsers", "tokenDailyTransfers",
]

TRANSACTION_COLUMNS = [
    "_id", "block_number", "block_timestamp", "from_address", "gas", "gas_price",
    "hash", "to_address", "value", "receipt_status", "chain",
]

LENDING_EVENT_COLUMNS = [
    "_id", "amount", "block_timestamp", "contract_address", "event_type",
    "reserve", "transaction_hash", "type", "user", "wallet",
]

TOKEN_COLUMNS = [
    "_id", "address", "decimals", "id", "market_cap", "market_cap_rank", "name",
    "price", "symbol", "total_volume",
]

TOKEN_TRANSFER_COLUMNS = [
    "transaction_hash", "log_index", "block_number", "block_timestamp",
    "contract_address", "from_address", "to_address", "value", "chain",
]


def conform(df: DataFrame, columns: list[str], types: T.StructType | None = None) -> DataFrame:
    """Keep the listed columns in order; a column the source lacks becomes NULL."""
    present = set(df.columns)
    typed = {f.name: f.dataType for f in types.fields} if types is not None else {}
    cols = []
    for c in columns:
        if c in present:
            cols.append(F.col(c))
        else:
            cols.append(F.lit(None).cast(typed.get(c, T.StringType())).alias(c))
    return df.select(*cols)


def has_fields(*names: str) -> F.Column:
    """All named fields are present (not NULL) in a typed document."""
    cond = F.lit(True)
    for n in names:
        cond = cond & F.col(n).isNotNull()
    return cond


def on_chains(ids: list[str] | None = None, column: str = "chainId") -> F.Column:
    """The document's chain id is exactly one of ``ids`` (case and blanks matter)."""
    return F.col(column).isin(CHAIN_IDS if ids is None else ids)


def nth_bound(df: DataFrame, column: str, n: int) -> str | None:
    """A value of a text column that the ``n``-th smallest row doesn't exceed; None if all are NULL.

    At most ``2 * n`` rows lie at or below it, unless more than ``n`` share one
    value.  Rows are counted by the first bytes in which their values differ, two
    at a time, within the group that holds the ``n``-th row; so each step hands
    at most 65,536 counts to the driver, however many rows and partitions there are.
    """
    values = df.select(F.col(column).alias("value")).where("value is not null")
    size, low, high = F.count(F.lit(1)).alias("size"), F.min("value").alias("low"), F.max("value").alias("high")
    group, left = values.agg(size, low, high).first(), n
    while group["size"] > n and group["low"] != group["high"]:
        shared = len(os.path.commonprefix([group["low"].encode(), group["high"].encode()]))
        start = F.substring(F.encode("value", "utf-8"), 1, shared + 2).alias("start")
        inside = values.where(F.col("value").between(group["low"], group["high"]))
        for group in sorted(inside.groupBy(start).agg(size, low, high).collect(), key=lambda g: bytes(g["start"])):
            if group["size"] >= left:
                break
            left -= group["size"]
    return group["high"]


def cap(df: DataFrame, n: int | None, order_by: list[str] | None = None) -> DataFrame:
    """At most ``n`` rows, the first by ``order_by`` (default ``_id``); all rows when n is None.

    The first column of ``order_by`` is text.  An ordered limit merges up to
    ``n`` rows of every partition in one task; rows beyond ``nth_bound`` are
    left out before, which the scan can do from file statistics.
    """
    if n is None:
        return df
    order_by = order_by or ["_id"]
    bound = nth_bound(df, order_by[0], n)
    first = F.col(order_by[0])
    near = first.isNull() if bound is None else first.isNull() | (first <= bound)
    return df.where(near).orderBy(*order_by).limit(n)


def extract_wallets(
    wallets: DataFrame, chains: list[str] | None = None, limit: int | None = None
) -> DataFrame:
    """Wallets with daily transactions and balance logs on the chosen chains; 19 columns."""
    chains = CHAIN_IDS if chains is None else chains
    kept = wallets.where(has_fields("dailyAllTransactions", "balanceChangeLogs") & on_chains(chains))
    return cap(conform(kept, WALLET_COLUMNS), limit)


def extract_multichain_wallets(mwallets: DataFrame, limit: int | None = None) -> DataFrame:
    """Cross-chain wallets with balance logs, daily counts and per-chain dapp use; 21 columns."""
    kept = mwallets.where(
        has_fields(
            "balanceChangeLogs",
            "dailyNumberOfTransactions",
            "frequencyOfDappTransactionsInEachChain",
        )
    )
    return cap(conform(kept, MULTICHAIN_WALLET_COLUMNS), limit)


def extract_contracts(
    contracts: DataFrame, chains: list[str] | None = None, limit: int | None = None
) -> DataFrame:
    """Smart contracts on the chosen chains; 26 columns."""
    chains = CHAIN_IDS if chains is None else chains
    kept = contracts.where(on_chains(chains))
    return cap(conform(kept, CONTRACT_COLUMNS), limit)


def extract_transactions(
    tx: DataFrame, since: int = CUTOFF, limit: int | None = None
) -> DataFrame:
    """Transactions from ``since`` on, projected to the columns the feature job reads."""
    return cap(conform(since_filter(tx, since), TRANSACTION_COLUMNS), limit)


def extract_lending_events(
    events: DataFrame, since: int = CUTOFF, limit: int | None = None
) -> DataFrame:
    """Lending events from ``since`` on; 10 columns, values unchanged."""
    return cap(conform(since_filter(events, since), LENDING_EVENT_COLUMNS), limit)


def extract_tokens(tokens: DataFrame, limit: int | None = None) -> DataFrame:
    """Token metadata, unfiltered; 10 columns."""
    return cap(conform(tokens, TOKEN_COLUMNS), limit)


def extract_token_transfers(transfers: DataFrame, limit: int | None = None) -> DataFrame:
    """Every token transfer row and column."""
    return cap(conform(transfers, TOKEN_TRANSFER_COLUMNS), limit, ["transaction_hash", "log_index"])


def restrict_to_contracts(transfers: DataFrame, contracts: DataFrame) -> DataFrame:
    """Transfers whose token contract is one of ``contracts`` (exact address match).

    A semi join: each transfer appears once however many contracts match,
    and exact duplicate transfers both stay.
    """
    addresses = contracts.select(F.col("address").alias("contract_address")).where(
        F.col("contract_address").isNotNull()
    )
    return transfers.join(addresses, "contract_address", "left_semi").select(*transfers.columns)


def profile(datasets: dict[tuple[str, str], DataFrame]) -> DataFrame:
    """Row and column counts of each (dataset, stage) DataFrame, in one job.

    Each count is an aggregate of its own scan; they run as one union.
    """
    frames = []
    for (dataset, stage), df in datasets.items():
        frames.append(
            df.agg(F.count(F.lit(1)).alias("num_rows")).select(
                F.lit(dataset).alias("dataset"),
                F.lit(stage).alias("stage"),
                "num_rows",
                F.lit(len(df.columns)).cast("int").alias("num_columns"),
            )
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def field_presence(docs: DataFrame, names: list[str], text_column: str = "doc") -> DataFrame:
    """Raw JSON documents that have every named top-level field.

    A field that is present with the value null counts as present, the
    rule of document databases; a typed column cannot tell the two apart,
    so the test reads the document's own key list.
    """
    keys = F.json_object_keys(F.col(text_column))
    cond = F.lit(True)
    for n in names:
        cond = cond & F.coalesce(F.array_contains(keys, n), F.lit(False))
    return docs.where(cond)
