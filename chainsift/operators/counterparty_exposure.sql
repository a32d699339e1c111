-- Per monitored wallet and chain: dealings with listed addresses.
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
    SELECT chain, hash, item_timestamp, _id, 'outbound' AS direction, from_address AS address, to_address AS counterparty FROM transactions
    UNION ALL
    SELECT chain, hash, item_timestamp, _id, 'inbound', to_address, from_address FROM transactions
),
hits AS (
    SELECT l.chain, l.hash, l.direction, l.address, m.recipient_id, l.counterparty, l.item_timestamp, l._id
    FROM legs l
    JOIN mw m ON l.address = m.address
    JOIN wl ON wl.chain = l.chain AND wl.address = l.counterparty
),
alerts AS (
    SELECT chain, hash, direction, address, arg_min(counterparty, (item_timestamp, _id)) AS counterparty
    FROM hits GROUP BY chain, hash, direction, address
),
first_copies AS (
    SELECT chain, hash, value FROM transactions
    QUALIFY row_number() OVER (PARTITION BY chain, hash ORDER BY item_timestamp, _id) = 1
),
valued AS (
    SELECT a.*, CASE WHEN regexp_matches(value, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(value AS DOUBLE) END AS v
    FROM alerts a JOIN first_copies USING (chain, hash)
)
SELECT chain, address, count(DISTINCT counterparty) AS listed_counterparties,
       count(*) FILTER (WHERE direction = 'outbound') AS tx_out,
       count(*) FILTER (WHERE direction = 'inbound') AS tx_in,
       coalesce(sum(v) FILTER (WHERE direction = 'outbound'), 0)::DOUBLE AS value_out,
       coalesce(sum(v) FILTER (WHERE direction = 'inbound'), 0)::DOUBLE AS value_in
FROM valued GROUP BY chain, address
