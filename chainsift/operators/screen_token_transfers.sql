-- Alerts for token transfers with listed addresses.
WITH wl AS (
    SELECT DISTINCT regexp_extract(list_file, '^outliers_(.*)\.csv$', 1) AS chain, address AS address
    FROM watchlist_rows r
    WHERE regexp_matches(list_file, '^outliers_(.*)\.csv$')
      AND line_id > (SELECT min(line_id) FROM watchlist_rows h WHERE h.list_file = r.list_file)
      AND address IS NOT NULL AND address <> ''
),
mw AS (
    SELECT DISTINCT address, recipient_id FROM monitored_wallets
    WHERE recipient_id IS NOT NULL AND address IS NOT NULL
),
legs AS (
    SELECT chain, transaction_hash, log_index, 'outbound' AS direction, from_address AS address,
           to_address AS counterparty, contract_address, value FROM token_transfers
    UNION ALL
    SELECT chain, transaction_hash, log_index, 'inbound', to_address, from_address, contract_address, value
    FROM token_transfers
)
SELECT DISTINCT l.chain, l.transaction_hash, l.log_index, l.direction, l.address, m.recipient_id,
       l.counterparty, l.contract_address, l.value
FROM legs l
JOIN mw m ON l.address = m.address
JOIN wl ON wl.chain = l.chain AND wl.address = l.counterparty
