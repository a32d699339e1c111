-- Transactions from 2023-10-10 00:00 UTC on.
SELECT "_id", "block_number", "block_timestamp", "from_address", "gas", "gas_price", "hash", "to_address", "value", "receipt_status", "chain" FROM transactions WHERE block_timestamp >= 1696896000
