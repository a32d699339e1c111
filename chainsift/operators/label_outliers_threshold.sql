-- Top 1% per chain by total degree, strict interpolated-quantile rule.
WITH tx AS (
    SELECT chain, _id, from_address, to_address, block_timestamp AS ts, CASE WHEN regexp_matches(value, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(value AS DOUBLE) END AS v
    FROM transactions
),
legs AS (
    SELECT chain, to_address AS user_address, 'in' AS direction, from_address AS cp, ts, v, _id FROM tx
    UNION ALL
    SELECT chain, from_address AS user_address, 'out' AS direction, to_address AS cp, ts, v, _id FROM tx
),
scores AS (
    SELECT chain, user_address,
           (CASE WHEN user_address IS NULL THEN 0 ELSE count(*) END)::DOUBLE AS score
    FROM legs GROUP BY chain, user_address
),
thresholds AS (
    SELECT chain, quantile_cont(score, 0.99) AS threshold FROM scores GROUP BY chain
)
SELECT s.chain, s.user_address, s.score, t.threshold::DOUBLE AS threshold,
       (CASE WHEN s.score > t.threshold THEN -1 ELSE 1 END)::INT AS label
FROM scores s JOIN thresholds t ON s.chain = t.chain
