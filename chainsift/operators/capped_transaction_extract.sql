-- At most 100,000 transactions from the cutoff on, smallest document ids first.
SELECT "_id", "block_number", "block_timestamp", "from_address", "gas", "gas_price", "hash", "to_address", "value", "receipt_status", "chain" FROM transactions WHERE block_timestamp >= 1696896000 ORDER BY _id LIMIT 100000
