-- Total amount / longest gap, divided by the gap again.
WITH tx AS (
    SELECT chain, _id, from_address, to_address, block_timestamp AS ts, CASE WHEN regexp_matches(value, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(value AS DOUBLE) END AS v
    FROM transactions
),
legs AS (
    SELECT chain, to_address AS user_address, 'in' AS direction, from_address AS cp, ts, v, _id FROM tx
    UNION ALL
    SELECT chain, from_address AS user_address, 'out' AS direction, to_address AS cp, ts, v, _id FROM tx
),
groups AS (
    SELECT chain, user_address, direction, sum(v) AS total FROM legs GROUP BY chain, user_address, direction
),
gaps AS (
    SELECT chain, user_address, direction, max(d) AS gap FROM (
        SELECT chain, user_address, direction,
               ts - lag(ts) OVER (PARTITION BY chain, user_address, direction ORDER BY ts) AS d
        FROM legs WHERE ts IS NOT NULL
    ) GROUP BY chain, user_address, direction
),
joined AS (
    SELECT g.chain, g.user_address, g.direction, g.total, x.gap
    FROM groups g LEFT JOIN gaps x
      ON g.chain = x.chain AND g.user_address IS NOT DISTINCT FROM x.user_address AND g.direction = x.direction
)
SELECT chain, user_address, direction, (total / NULLIF(gap, 0) / NULLIF(gap, 0))::DOUBLE AS acceleration FROM joined
