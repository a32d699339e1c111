-- Lending events from 2023-10-10 00:00 UTC on.
SELECT "_id", "amount", "block_timestamp", "contract_address", "event_type", "reserve", "transaction_hash", "type", "user", "wallet" FROM lending_events WHERE block_timestamp >= 1696896000
