-- Cross-chain wallets with balance logs, daily counts and per-chain dapp use.
SELECT "_id", "address", "dailyNumberOfTransactions", "dailyTransactionAmounts", "balanceInUSD", "balanceChangeLogs", "tokens", "tokenChangeLogs", "depositInUSD", "depositTokens", "depositTokenChangeLogs", "borrowInUSD", "borrowTokens", "borrowTokenChangeLogs", "lendings", "dailyNumberOfTransactionsInEachChain", "dailyTransactionAmountsInEachChain", "frequencyOfDappTransactions", "frequencyOfDappTransactionsInEachChain", "depositChangeLogs", "borrowChangeLogs" FROM multichain_wallets
WHERE "balanceChangeLogs" IS NOT NULL AND "dailyNumberOfTransactions" IS NOT NULL
  AND "frequencyOfDappTransactionsInEachChain" IS NOT NULL
