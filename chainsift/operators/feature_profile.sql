-- Per chain and feature: rows, mean, population deviation, minimum and maximum.
WITH f AS (
    WITH tx AS (
        SELECT chain, _id, from_address, to_address, block_timestamp AS ts,
               CASE WHEN regexp_matches(value, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')
                    THEN TRY_CAST(value AS DOUBLE) END AS v
        FROM transactions
    ),
    addrs AS (
        SELECT chain, from_address AS user_address FROM tx
        UNION
        SELECT chain, to_address AS user_address FROM tx
    ),
    inb AS (
        SELECT chain, to_address AS a, count(*) AS deg, count(DISTINCT from_address) AS udeg,
               avg(v) AS mean, stddev_samp(v) AS sd,
               count(*) / NULLIF(count(DISTINCT ts), 0) AS per_ts, sum(v) AS total
        FROM tx WHERE to_address IS NOT NULL GROUP BY chain, to_address
    ),
    outb AS (
        SELECT chain, from_address AS a, count(*) AS deg, count(DISTINCT to_address) AS udeg,
               avg(v) AS mean, stddev_samp(v) AS sd,
               count(*) / NULLIF(count(DISTINCT ts), 0) AS per_ts, sum(v) AS total,
               sum(CASE WHEN to_address IS NULL OR to_address = '0' THEN v END) AS balance
        FROM tx WHERE from_address IS NOT NULL GROUP BY chain, from_address
    ),
    in_gap AS (
        SELECT chain, a, max(d) AS gap FROM (
            SELECT chain, to_address AS a,
                   ts - lag(ts) OVER (PARTITION BY chain, to_address ORDER BY ts) AS d
            FROM tx WHERE to_address IS NOT NULL AND ts IS NOT NULL
        ) GROUP BY chain, a
    ),
    out_gap AS (
        SELECT chain, a, max(d) AS gap FROM (
            SELECT chain, from_address AS a,
                   ts - lag(ts) OVER (PARTITION BY chain, from_address ORDER BY ts) AS d
            FROM tx WHERE from_address IS NOT NULL AND ts IS NOT NULL
        ) GROUP BY chain, a
    )
    SELECT ad.chain, ad.user_address,
           coalesce(i.deg, 0)::BIGINT AS user_in_degree,
           coalesce(o.deg, 0)::BIGINT AS user_out_degree,
           coalesce(i.udeg, 0)::BIGINT AS user_unique_in_degree,
           coalesce(o.udeg, 0)::BIGINT AS user_unique_out_degree,
           coalesce(i.mean, 0)::DOUBLE AS user_mean_in,
           coalesce(o.mean, 0)::DOUBLE AS user_mean_out,
           coalesce(i.sd, 0)::DOUBLE AS user_stddev_in,
           coalesce(o.sd, 0)::DOUBLE AS user_stddev_out,
           coalesce(i.per_ts, 0)::DOUBLE AS num_in_transactions_per_timestamp,
           coalesce(o.per_ts, 0)::DOUBLE AS num_out_transactions_per_timestamp,
           coalesce(i.per_ts, 0)::DOUBLE AS in_transaction_rate,
           coalesce(o.per_ts, 0)::DOUBLE AS out_transaction_rate,
           coalesce(o.balance, 0)::DOUBLE AS balance,
           coalesce(i.total / NULLIF(ig.gap, 0), 0)::DOUBLE AS in_velocity,
           coalesce(o.total / NULLIF(og.gap, 0), 0)::DOUBLE AS out_velocity,
           coalesce(i.total / NULLIF(ig.gap, 0) / NULLIF(ig.gap, 0), 0)::DOUBLE AS in_acceleration,
           coalesce(o.total / NULLIF(og.gap, 0) / NULLIF(og.gap, 0), 0)::DOUBLE AS out_acceleration
    FROM addrs ad
    LEFT JOIN inb i ON ad.chain = i.chain AND ad.user_address = i.a
    LEFT JOIN outb o ON ad.chain = o.chain AND ad.user_address = o.a
    LEFT JOIN in_gap ig ON ad.chain = ig.chain AND ad.user_address = ig.a
    LEFT JOIN out_gap og ON ad.chain = og.chain AND ad.user_address = og.a
)
SELECT chain, 'user_in_degree' AS feature, count(*)::BIGINT AS num_rows, avg(user_in_degree)::DOUBLE AS mean, stddev_pop(user_in_degree)::DOUBLE AS stddev, min(user_in_degree)::DOUBLE AS min_value, max(user_in_degree)::DOUBLE AS max_value FROM f GROUP BY chain
UNION ALL
SELECT chain, 'user_out_degree' AS feature, count(*)::BIGINT AS num_rows, avg(user_out_degree)::DOUBLE AS mean, stddev_pop(user_out_degree)::DOUBLE AS stddev, min(user_out_degree)::DOUBLE AS min_value, max(user_out_degree)::DOUBLE AS max_value FROM f GROUP BY chain
UNION ALL
SELECT chain, 'user_unique_in_degree' AS feature, count(*)::BIGINT AS num_rows, avg(user_unique_in_degree)::DOUBLE AS mean, stddev_pop(user_unique_in_degree)::DOUBLE AS stddev, min(user_unique_in_degree)::DOUBLE AS min_value, max(user_unique_in_degree)::DOUBLE AS max_value FROM f GROUP BY chain
UNION ALL
SELECT chain, 'user_unique_out_degree' AS feature, count(*)::BIGINT AS num_rows, avg(user_unique_out_degree)::DOUBLE AS mean, stddev_pop(user_unique_out_degree)::DOUBLE AS stddev, min(user_unique_out_degree)::DOUBLE AS min_value, max(user_unique_out_degree)::DOUBLE AS max_value FROM f GROUP BY chain
UNION ALL
SELECT chain, 'user_mean_in' AS feature, count(*)::BIGINT AS num_rows, avg(user_mean_in)::DOUBLE AS mean, stddev_pop(user_mean_in)::DOUBLE AS stddev, min(user_mean_in)::DOUBLE AS min_value, max(user_mean_in)::DOUBLE AS max_value FROM f GROUP BY chain
UNION ALL
SELECT chain, 'user_mean_out' AS feature, count(*)::BIGINT AS num_rows, avg(user_mean_out)::DOUBLE AS mean, stddev_pop(user_mean_out)::DOUBLE AS stddev, min(user_mean_out)::DOUBLE AS min_value, max(user_mean_out)::DOUBLE AS max_value FROM f GROUP BY chain
UNION ALL
SELECT chain, 'user_stddev_in' AS feature, count(*)::BIGINT AS num_rows, avg(user_stddev_in)::DOUBLE AS mean, stddev_pop(user_stddev_in)::DOUBLE AS stddev, min(user_stddev_in)::DOUBLE AS min_value, max(user_stddev_in)::DOUBLE AS max_value FROM f GROUP BY chain
UNION ALL
SELECT chain, 'user_stddev_out' AS feature, count(*)::BIGINT AS num_rows, avg(user_stddev_out)::DOUBLE AS mean, stddev_pop(user_stddev_out)::DOUBLE AS stddev, min(user_stddev_out)::DOUBLE AS min_value, max(user_stddev_out)::DOUBLE AS max_value FROM f GROUP BY chain
UNION ALL
SELECT chain, 'num_in_transactions_per_timestamp' AS feature, count(*)::BIGINT AS num_rows, avg(num_in_transactions_per_timestamp)::DOUBLE AS mean, stddev_pop(num_in_transactions_per_timestamp)::DOUBLE AS stddev, min(num_in_transactions_per_timestamp)::DOUBLE AS min_value, max(num_in_transactions_per_timestamp)::DOUBLE AS max_value FROM f GROUP BY chain
UNION ALL
SELECT chain, 'num_out_transactions_per_timestamp' AS feature, count(*)::BIGINT AS num_rows, avg(num_out_transactions_per_timestamp)::DOUBLE AS mean, stddev_pop(num_out_transactions_per_timestamp)::DOUBLE AS stddev, min(num_out_transactions_per_timestamp)::DOUBLE AS min_value, max(num_out_transactions_per_timestamp)::DOUBLE AS max_value FROM f GROUP BY chain
UNION ALL
SELECT chain, 'in_transaction_rate' AS feature, count(*)::BIGINT AS num_rows, avg(in_transaction_rate)::DOUBLE AS mean, stddev_pop(in_transaction_rate)::DOUBLE AS stddev, min(in_transaction_rate)::DOUBLE AS min_value, max(in_transaction_rate)::DOUBLE AS max_value FROM f GROUP BY chain
UNION ALL
SELECT chain, 'out_transaction_rate' AS feature, count(*)::BIGINT AS num_rows, avg(out_transaction_rate)::DOUBLE AS mean, stddev_pop(out_transaction_rate)::DOUBLE AS stddev, min(out_transaction_rate)::DOUBLE AS min_value, max(out_transaction_rate)::DOUBLE AS max_value FROM f GROUP BY chain
UNION ALL
SELECT chain, 'balance' AS feature, count(*)::BIGINT AS num_rows, avg(balance)::DOUBLE AS mean, stddev_pop(balance)::DOUBLE AS stddev, min(balance)::DOUBLE AS min_value, max(balance)::DOUBLE AS max_value FROM f GROUP BY chain
UNION ALL
SELECT chain, 'in_velocity' AS feature, count(*)::BIGINT AS num_rows, avg(in_velocity)::DOUBLE AS mean, stddev_pop(in_velocity)::DOUBLE AS stddev, min(in_velocity)::DOUBLE AS min_value, max(in_velocity)::DOUBLE AS max_value FROM f GROUP BY chain
UNION ALL
SELECT chain, 'out_velocity' AS feature, count(*)::BIGINT AS num_rows, avg(out_velocity)::DOUBLE AS mean, stddev_pop(out_velocity)::DOUBLE AS stddev, min(out_velocity)::DOUBLE AS min_value, max(out_velocity)::DOUBLE AS max_value FROM f GROUP BY chain
UNION ALL
SELECT chain, 'in_acceleration' AS feature, count(*)::BIGINT AS num_rows, avg(in_acceleration)::DOUBLE AS mean, stddev_pop(in_acceleration)::DOUBLE AS stddev, min(in_acceleration)::DOUBLE AS min_value, max(in_acceleration)::DOUBLE AS max_value FROM f GROUP BY chain
UNION ALL
SELECT chain, 'out_acceleration' AS feature, count(*)::BIGINT AS num_rows, avg(out_acceleration)::DOUBLE AS mean, stddev_pop(out_acceleration)::DOUBLE AS stddev, min(out_acceleration)::DOUBLE AS min_value, max(out_acceleration)::DOUBLE AS max_value FROM f GROUP BY chain
