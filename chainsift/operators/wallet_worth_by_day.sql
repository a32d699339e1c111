WITH texts AS (
    SELECT _id, 'balance' AS log, balanceChangeLogs AS entries FROM wallets
    UNION ALL SELECT _id, 'deposit', depositChangeLogs FROM wallets
    UNION ALL SELECT _id, 'borrow', borrowChangeLogs FROM wallets
),
objects AS (
    SELECT _id, log, CASE WHEN json_valid(entries) AND json_type(entries) = 'OBJECT' THEN entries ELSE '{}' END AS entries
    FROM texts
),
changes AS (
    SELECT o._id, o.log, CAST(e.key AS BIGINT) AS time, CAST(e.value AS DOUBLE) AS amount
    FROM objects o, json_each(o.entries) e
    WHERE regexp_full_match(e.key, '[0-9]{1,10}') AND e.type IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE')
),
days AS (
    SELECT _id, unnest(range(min(time) // 86400 * 86400, max(time) + 1, 86400)) AS day
    FROM changes GROUP BY _id
)
SELECT
    d._id, d.day, any_value(w.chainId) AS chainId, any_value(w.address) AS address,
    arg_max(c.amount, c.time) FILTER (c.log = 'balance') AS balance,
    arg_max(c.amount, c.time) FILTER (c.log = 'deposit') AS deposit,
    arg_max(c.amount, c.time) FILTER (c.log = 'borrow') AS borrow
FROM days d
JOIN wallets w ON w._id = d._id
JOIN changes c ON c._id = d._id AND c.time < d.day + 86400
GROUP BY d._id, d.day
