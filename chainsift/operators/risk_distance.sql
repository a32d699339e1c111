-- Fewest links from every address to one listed for its chain.
WITH RECURSIVE wl AS (
    SELECT DISTINCT regexp_extract(list_file, '^outliers_(.*)\.csv$', 1) AS chain, address
    FROM watchlist_rows r
    WHERE regexp_matches(list_file, '^outliers_(.*)\.csv$')
      AND line_id > (SELECT min(line_id) FROM watchlist_rows h WHERE h.list_file = r.list_file)
      AND address <> ''
),
ends AS (
    SELECT chain, from_address AS address, to_address AS other FROM transactions
    UNION
    SELECT chain, to_address, from_address FROM transactions
),
nodes AS (SELECT DISTINCT chain, address FROM ends WHERE address IS NOT NULL),
reached(chain, address, hops) USING KEY (chain, address) AS (
    SELECT chain, address, 0 FROM nodes SEMI JOIN wl USING (chain, address)
    UNION
    SELECT e.chain, e.other, min(r.hops) + 1
    FROM reached r JOIN ends e ON e.chain = r.chain AND e.address = r.address
    LEFT JOIN recurring.reached k ON k.chain = e.chain AND k.address = e.other
    WHERE e.other IS NOT NULL AND (k.hops IS NULL OR k.hops > r.hops + 1)
    GROUP BY e.chain, e.other
)
SELECT n.chain, n.address, r.hops::INT AS hops
FROM nodes n LEFT JOIN reached r ON r.chain = n.chain AND r.address = n.address
