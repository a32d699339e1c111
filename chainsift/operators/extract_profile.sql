-- Row and column counts of each source and its extract.
SELECT 'wallets' AS dataset, 'source' AS stage, (SELECT count(*) FROM wallets)::BIGINT AS num_rows,
       (SELECT count(*) FROM information_schema.columns WHERE table_name = 'wallets')::INT AS num_columns
UNION ALL
SELECT 'wallets', 'extract', (SELECT count(*) FROM wallets WHERE "dailyAllTransactions" IS NOT NULL AND "balanceChangeLogs" IS NOT NULL AND "chainId" IN ('0x1', '0x38', '0x89'))::BIGINT, 19
UNION ALL
SELECT 'multichain_wallets' AS dataset, 'source' AS stage, (SELECT count(*) FROM multichain_wallets)::BIGINT AS num_rows,
       (SELECT count(*) FROM information_schema.columns WHERE table_name = 'multichain_wallets')::INT AS num_columns
UNION ALL
SELECT 'multichain_wallets', 'extract', (SELECT count(*) FROM multichain_wallets WHERE "balanceChangeLogs" IS NOT NULL AND "dailyNumberOfTransactions" IS NOT NULL AND "frequencyOfDappTransactionsInEachChain" IS NOT NULL)::BIGINT, 21
UNION ALL
SELECT 'smart_contracts' AS dataset, 'source' AS stage, (SELECT count(*) FROM smart_contracts)::BIGINT AS num_rows,
       (SELECT count(*) FROM information_schema.columns WHERE table_name = 'smart_contracts')::INT AS num_columns
UNION ALL
SELECT 'smart_contracts', 'extract', (SELECT count(*) FROM smart_contracts WHERE "chainId" IN ('0x1', '0x38', '0x89'))::BIGINT, 26
UNION ALL
SELECT 'transactions' AS dataset, 'source' AS stage, (SELECT count(*) FROM transactions)::BIGINT AS num_rows,
       (SELECT count(*) FROM information_schema.columns WHERE table_name = 'transactions')::INT AS num_columns
UNION ALL
SELECT 'transactions', 'extract', (SELECT count(*) FROM transactions WHERE block_timestamp >= 1696896000)::BIGINT, 11
UNION ALL
SELECT 'lending_events' AS dataset, 'source' AS stage, (SELECT count(*) FROM lending_events)::BIGINT AS num_rows,
       (SELECT count(*) FROM information_schema.columns WHERE table_name = 'lending_events')::INT AS num_columns
UNION ALL
SELECT 'lending_events', 'extract', (SELECT count(*) FROM lending_events WHERE block_timestamp >= 1696896000)::BIGINT, 10
UNION ALL
SELECT 'tokens' AS dataset, 'source' AS stage, (SELECT count(*) FROM tokens)::BIGINT AS num_rows,
       (SELECT count(*) FROM information_schema.columns WHERE table_name = 'tokens')::INT AS num_columns
UNION ALL
SELECT 'tokens', 'extract', (SELECT count(*) FROM tokens WHERE true)::BIGINT, 10
UNION ALL
SELECT 'token_transfers' AS dataset, 'source' AS stage, (SELECT count(*) FROM token_transfers)::BIGINT AS num_rows,
       (SELECT count(*) FROM information_schema.columns WHERE table_name = 'token_transfers')::INT AS num_columns
UNION ALL
SELECT 'token_transfers', 'extract', (SELECT count(*) FROM token_transfers WHERE true)::BIGINT, 9
