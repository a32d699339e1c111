-- Every token transfer.
SELECT "transaction_hash", "log_index", "block_number", "block_timestamp", "contract_address", "from_address", "to_address", "value", "chain" FROM token_transfers
