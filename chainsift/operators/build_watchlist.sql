-- Risk-list lines -> one row per (chain, address); each file's first line is its header.
WITH wl AS (
    SELECT DISTINCT regexp_extract(list_file, '^outliers_(.*)\.csv$', 1) AS chain, address AS address
    FROM watchlist_rows r
    WHERE regexp_matches(list_file, '^outliers_(.*)\.csv$')
      AND line_id > (SELECT min(line_id) FROM watchlist_rows h WHERE h.list_file = r.list_file)
      AND address IS NOT NULL AND address <> ''
)
SELECT chain, address FROM wl
