-- Token metadata, unfiltered.
SELECT "_id", "address", "decimals", "id", "market_cap", "market_cap_rank", "name", "price", "symbol", "total_volume" FROM tokens
