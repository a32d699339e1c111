-- Requests whose counterparty was not listed when they came, but is in a later list of the chain.
WITH lines AS (
    SELECT regexp_extract(list_file, '^outliers_(.*)\.csv$', 1) AS chain, run_at, address,
           line_id = min(line_id) OVER (PARTITION BY run_at, list_file) AS header
    FROM watchlist_runs WHERE regexp_matches(list_file, '^outliers_(.*)\.csv$')
),
runs AS (SELECT DISTINCT chain, run_at FROM lines),
listed AS (SELECT DISTINCT chain, run_at, address FROM lines WHERE NOT header AND address <> ''),
requests AS (
    SELECT request_id, received_at, with_user, space,
           CASE WHEN space IN ('arbitrum', 'fantom', 'polygon') THEN space ELSE 'ethereum' END AS chain,
           CASE WHEN transaction IN ('recive', 'receive') THEN 'inbound' ELSE 'outbound' END AS direction
    FROM screening_requests
    WHERE transaction IS NOT NULL AND space IS NOT NULL AND with_user IS NOT NULL
),
placed AS (
    SELECT q.*, (SELECT max(run_at) FROM runs r WHERE r.chain = q.chain AND r.run_at <= q.received_at) AS in_force,
           (SELECT min(run_at) FROM listed l
            WHERE l.chain = q.chain AND l.address = q.with_user AND l.run_at > q.received_at) AS listed_at
    FROM requests q
)
SELECT request_id, received_at, chain, direction, with_user, listed_at,
       'Warning!!! The user address ' || with_user || CASE direction
           WHEN 'inbound' THEN ' send transaction in ' || space || ' space to you is at risk .'
           ELSE ' you send transaction in ' || space || ' space to is at risk.' END AS message
FROM placed p
WHERE listed_at IS NOT NULL
  AND NOT EXISTS (FROM listed l WHERE l.chain = p.chain AND l.run_at = p.in_force AND l.address = p.with_user)
