-- Legs per distinct non-null block time per address, chain and direction.
WITH tx AS (
    SELECT chain, _id, from_address, to_address, block_timestamp AS ts, CASE WHEN regexp_matches(value, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(value AS DOUBLE) END AS v
    FROM transactions
),
legs AS (
    SELECT chain, to_address AS user_address, 'in' AS direction, from_address AS cp, ts, v, _id FROM tx
    UNION ALL
    SELECT chain, from_address AS user_address, 'out' AS direction, to_address AS cp, ts, v, _id FROM tx
)
SELECT chain, user_address, direction,
       (count(*) / NULLIF(count(DISTINCT ts), 0))::DOUBLE AS per_timestamp
FROM legs GROUP BY chain, user_address, direction
