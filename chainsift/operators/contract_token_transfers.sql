-- Token transfers whose contract is an extracted smart contract (any chain).
SELECT "transaction_hash", "log_index", "block_number", "block_timestamp", "contract_address", "from_address", "to_address", "value", "chain" FROM token_transfers t
WHERE EXISTS (
    SELECT 1 FROM smart_contracts c
    WHERE c."chainId" IN ('0x1', '0x38', '0x89') AND c.address = t.contract_address
)
