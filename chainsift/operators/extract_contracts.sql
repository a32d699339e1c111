-- Smart contracts on chains 0x1, 0x38, 0x89.
SELECT "_id", "address", "abi", "tags", "name", "symbol", "decimals", "categories", "marketCap", "totalSupply", "tradingVolume", "price", "numberOfHolders", "lastUpdatedAt", "keyABI", "exchanges", "idCoingecko", "imgUrl", "chainId", "priceChangeLogs", "numberOfLastDayCalls", "numberOfDailyCalls", "numberOfThisMonthCalls", "numberOfLastDayActiveUsers", "numberOfDailyActiveUsers", "tokenDailyTransfers" FROM smart_contracts WHERE "chainId" IN ('0x1', '0x38', '0x89')
