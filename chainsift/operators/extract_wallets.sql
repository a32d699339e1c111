-- Wallets on chains 0x1, 0x38, 0x89 with daily transactions and balance logs.
SELECT "_id", "chainId", "address", "dailyAllTransactions", "balanceInUSD", "borrowTokenChangeLogs", "depositTokens", "tokens", "lendings", "tokenChangeLogs", "depositTokenChangeLogs", "depositInUSD", "borrowChangeLogs", "borrowInUSD", "balanceChangeLogs", "depositChangeLogs", "dailyTransactionAmounts", "dailyNumberOfTransactions", "frequencyOfDappTransactions" FROM wallets
WHERE "dailyAllTransactions" IS NOT NULL AND "balanceChangeLogs" IS NOT NULL AND "chainId" IN ('0x1', '0x38', '0x89')
