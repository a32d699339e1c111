"""Declared schemas of every table the jobs read or write.

Sources are read with these schemas instead of inferring types, so a
malformed file fails at the boundary, not deep inside a job.  Every field
is nullable: documents may lack any field.
"""

from __future__ import annotations

from pyspark.sql import types as T


_TYPES = {
    "string": T.StringType(),
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "double": T.DoubleType(),
    "boolean": T.BooleanType(),
    "timestamp": T.TimestampType(),
    "date": T.DateType(),
}


def _schema(spec: str) -> T.StructType:
    """Build an all-nullable StructType from "name type, name type" text."""
    fields = []
    for item in spec.split(","):
        name, type_name = item.split()
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


TRANSACTIONS = _schema(
    "_id string, type string, hash string, nonce bigint, transaction_index bigint, "
    "from_address string, to_address string, value string, gas string, gas_price string, "
    "input string, block_timestamp bigint, block_number bigint, block_hash string, "
    "receipt_cumulative_gas_used string, receipt_gas_used string, "
    "receipt_contract_address string, receipt_root string, receipt_status int, "
    "item_timestamp string, chain string"
)

TOKEN_TRANSFERS = _schema(
    "transaction_hash string, log_index bigint, block_number bigint, block_timestamp bigint, "
    "contract_address string, from_address string, to_address string, value string, chain string"
)

LENDING_EVENTS = _schema(
    "_id string, amount double, block_timestamp bigint, contract_address string, "
    "event_type string, reserve string, transaction_hash string, type string, user string, "
    "wallet string"
)

WALLETS = _schema(
    "_id string, chainId string, address string, dailyAllTransactions string, "
    "balanceInUSD double, borrowTokenChangeLogs string, depositTokens string, tokens string, "
    "lendings string, tokenChangeLogs string, depositTokenChangeLogs string, "
    "depositInUSD double, borrowChangeLogs string, borrowInUSD double, "
    "balanceChangeLogs string, depositChangeLogs string, dailyTransactionAmounts string, "
    "dailyNumberOfTransactions string, frequencyOfDappTransactions string, "
    "borrow_tokens string"
)

MULTICHAIN_WALLETS = _schema(
    "_id string, address string, dailyNumberOfTransactions string, "
    "dailyTransactionAmounts string, balanceInUSD double, balanceChangeLogs string, "
    "tokens string, tokenChangeLogs string, depositInUSD double, depositTokens string, "
    "depositTokenChangeLogs string, borrowInUSD double, borrowTokens string, "
    "borrowTokenChangeLogs string, lendings string, "
    "dailyNumberOfTransactionsInEachChain string, dailyTransactionAmountsInEachChain string, "
    "frequencyOfDappTransactions string, frequencyOfDappTransactionsInEachChain string, "
    "depositChangeLogs string, borrowChangeLogs string"
)

SMART_CONTRACTS = _schema(
    "_id string, address string, abi string, tags string, name string, symbol string, "
    "decimals bigint, categories string, marketCap double, totalSupply double, "
    "tradingVolume double, price double, numberOfHolders bigint, lastUpdatedAt bigint, "
    "keyABI string, exchanges string, idCoingecko string, imgUrl string, chainId string, "
    "priceChangeLogs string, numberOfLastDayCalls bigint, numberOfDailyCalls string, "
    "numberOfThisMonthCalls bigint, numberOfLastDayActiveUsers bigint, "
    "numberOfDailyActiveUsers string, tokenDailyTransfers string"
)

TOKENS = _schema(
    "_id string, address string, decimals bigint, id string, market_cap double, "
    "market_cap_rank bigint, name string, price double, symbol string, total_volume double"
)

WATCHLIST_ROWS = _schema("line_id bigint, list_file string, address string")

SCREENING_REQUESTS = _schema(
    "request_id bigint, received_at timestamp, transaction string, space string, "
    "with_user string"
)

MONITORED_WALLETS = _schema("address string, recipient_id bigint")

SOURCES = {
    "transactions": TRANSACTIONS,
    "token_transfers": TOKEN_TRANSFERS,
    "lending_events": LENDING_EVENTS,
    "wallets": WALLETS,
    "multichain_wallets": MULTICHAIN_WALLETS,
    "smart_contracts": SMART_CONTRACTS,
    "tokens": TOKENS,
    "watchlist_rows": WATCHLIST_ROWS,
    "screening_requests": SCREENING_REQUESTS,
    "monitored_wallets": MONITORED_WALLETS,
}

# The 17 behavioural features of an address, in the order of the feature
# file: four counts, then thirteen real-valued measures.
COUNT_FEATURES = [
    "user_in_degree",
    "user_out_degree",
    "user_unique_in_degree",
    "user_unique_out_degree",
]
REAL_FEATURES = [
    "user_mean_in",
    "user_mean_out",
    "user_stddev_in",
    "user_stddev_out",
    "num_in_transactions_per_timestamp",
    "num_out_transactions_per_timestamp",
    "in_transaction_rate",
    "out_transaction_rate",
    "balance",
    "in_velocity",
    "out_velocity",
    "in_acceleration",
    "out_acceleration",
]
FEATURES = COUNT_FEATURES + REAL_FEATURES

FEATURE_TABLE = _schema(
    "chain string, user_address string, "
    + ", ".join(f"{c} bigint" for c in COUNT_FEATURES)
    + ", "
    + ", ".join(f"{c} double" for c in REAL_FEATURES)
)

# The feature file as handed to detection: no chain column, address first.
FEATURE_FILE = T.StructType([f for f in FEATURE_TABLE.fields if f.name != "chain"])

# Feature files in one folder per chain: the folder name adds the chain, as text.
CHAIN_FEATURE_FILES = T.StructType([*FEATURE_FILE.fields, FEATURE_TABLE["chain"]])
