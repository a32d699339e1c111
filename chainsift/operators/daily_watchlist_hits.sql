-- Alerts per chain, UTC day and direction.
WITH wl AS (
    SELECT DISTINCT regexp_extract(list_file, '^outliers_(.*)\.csv$', 1) AS chain, address AS address
    FROM watchlist_rows r
    WHERE regexp_matches(list_file, '^outliers_(.*)\.csv$')
      AND line_id > (SELECT min(line_id) FROM watchlist_rows h WHERE h.list_file = r.list_file)
      AND address IS NOT NULL AND address <> ''
),
mw AS (
    SELECT DISTINCT address AS address, recipient_id FROM monitored_wallets
    WHERE recipient_id IS NOT NULL AND address IS NOT NULL
),
legs AS (
    SELECT chain, hash, block_timestamp, value, 'outbound' AS direction, from_address AS address, to_address AS counterparty FROM transactions
    UNION ALL
    SELECT chain, hash, block_timestamp, value, 'inbound', to_address, from_address FROM transactions
),
hits AS (
    SELECT l.chain, l.hash, l.direction, l.address, m.recipient_id, l.counterparty, l.block_timestamp, l.value
    FROM legs l
    JOIN mw m ON l.address = m.address
    JOIN wl ON wl.chain = l.chain AND wl.address = l.counterparty
),
alerts AS (
    SELECT chain, hash, direction, address, recipient_id, min(counterparty) AS counterparty,
           max(block_timestamp) AS block_timestamp
    FROM hits GROUP BY chain, hash, direction, address, recipient_id
)
SELECT chain, DATE '1970-01-01' + CAST(floor(block_timestamp / 86400) AS INTEGER) AS day, direction,
       count(*)::BIGINT AS alerts, count(DISTINCT address)::BIGINT AS wallets
FROM alerts GROUP BY ALL
