-- What all extracts know about each listed address; every count on its own.
WITH wl AS (
    SELECT DISTINCT regexp_extract(list_file, '^outliers_(.*)\.csv$', 1) AS chain, address
    FROM watchlist_rows r
    WHERE regexp_matches(list_file, '^outliers_(.*)\.csv$')
      AND line_id > (SELECT min(line_id) FROM watchlist_rows h WHERE h.list_file = r.list_file)
      AND address <> ''
),
ids AS (
    SELECT *, CASE chain WHEN 'ethereum' THEN '0x1' WHEN 'polygon' THEN '0x89'
                         WHEN 'arbitrum' THEN '0xa4b1' WHEN 'fantom' THEN '0xfa' END || '_' || address AS doc_id
    FROM wl
),
tx AS (
    SELECT w.chain, w.address, count(DISTINCT hash) AS n, min(block_timestamp) AS lo, max(block_timestamp) AS hi
    FROM wl w JOIN transactions t ON t.chain = w.chain AND w.address IN (t.from_address, t.to_address)
    GROUP BY ALL
),
moved AS (
    SELECT w.chain, w.address, count(DISTINCT (transaction_hash, log_index)) AS n
    FROM wl w JOIN token_transfers t ON t.chain = w.chain AND w.address IN (t.from_address, t.to_address)
    GROUP BY ALL
),
lent AS (
    SELECT w.chain, w.address, count(DISTINCT _id) AS n
    FROM wl w JOIN lending_events e ON w.address = e.user OR w.address = e.wallet
    GROUP BY ALL
)
SELECT i.chain, i.address, coalesce(tx.n, 0) AS transactions, tx.lo AS first_seen, tx.hi AS last_seen,
       coalesce(moved.n, 0) AS token_transfers, coalesce(lent.n, 0) AS lending_events,
       (SELECT max(balanceInUSD) FROM wallets WHERE _id = i.doc_id) AS balance_usd,
       EXISTS (FROM smart_contracts WHERE _id = i.doc_id) AS is_contract,
       (SELECT max(name) FROM smart_contracts WHERE _id = i.doc_id) AS contract_name
FROM ids i LEFT JOIN tx USING (chain, address) LEFT JOIN moved USING (chain, address) LEFT JOIN lent USING (chain, address)
