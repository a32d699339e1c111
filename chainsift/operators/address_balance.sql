-- Per sender: amounts sent to the NULL recipient or the literal '0'.
WITH tx AS (
    SELECT chain, _id, from_address, to_address, block_timestamp AS ts, CASE WHEN regexp_matches(value, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(value AS DOUBLE) END AS v
    FROM transactions
),
legs AS (
    SELECT chain, to_address AS user_address, 'in' AS direction, from_address AS cp, ts, v, _id FROM tx
    UNION ALL
    SELECT chain, from_address AS user_address, 'out' AS direction, to_address AS cp, ts, v, _id FROM tx
)
SELECT chain, from_address AS user_address,
       CASE WHEN count(v) > 0
            THEN coalesce(sum(v) FILTER (WHERE to_address IS NULL OR to_address = '0'), 0) END::DOUBLE AS balance
FROM tx GROUP BY chain, from_address
