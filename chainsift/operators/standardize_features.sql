-- The 17 features standardized per chain: (x - mean) / population deviation, 0 for a constant column.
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
),
s AS (
    SELECT chain,
           avg(user_in_degree::DOUBLE) AS m0, stddev_pop(user_in_degree::DOUBLE) AS s0, max(abs(user_in_degree::DOUBLE)) AS a0,
           avg(user_out_degree::DOUBLE) AS m1, stddev_pop(user_out_degree::DOUBLE) AS s1, max(abs(user_out_degree::DOUBLE)) AS a1,
           avg(user_unique_in_degree::DOUBLE) AS m2, stddev_pop(user_unique_in_degree::DOUBLE) AS s2, max(abs(user_unique_in_degree::DOUBLE)) AS a2,
           avg(user_unique_out_degree::DOUBLE) AS m3, stddev_pop(user_unique_out_degree::DOUBLE) AS s3, max(abs(user_unique_out_degree::DOUBLE)) AS a3,
           avg(user_mean_in::DOUBLE) AS m4, stddev_pop(user_mean_in::DOUBLE) AS s4, max(abs(user_mean_in::DOUBLE)) AS a4,
           avg(user_mean_out::DOUBLE) AS m5, stddev_pop(user_mean_out::DOUBLE) AS s5, max(abs(user_mean_out::DOUBLE)) AS a5,
           avg(user_stddev_in::DOUBLE) AS m6, stddev_pop(user_stddev_in::DOUBLE) AS s6, max(abs(user_stddev_in::DOUBLE)) AS a6,
           avg(user_stddev_out::DOUBLE) AS m7, stddev_pop(user_stddev_out::DOUBLE) AS s7, max(abs(user_stddev_out::DOUBLE)) AS a7,
           avg(num_in_transactions_per_timestamp::DOUBLE) AS m8, stddev_pop(num_in_transactions_per_timestamp::DOUBLE) AS s8, max(abs(num_in_transactions_per_timestamp::DOUBLE)) AS a8,
           avg(num_out_transactions_per_timestamp::DOUBLE) AS m9, stddev_pop(num_out_transactions_per_timestamp::DOUBLE) AS s9, max(abs(num_out_transactions_per_timestamp::DOUBLE)) AS a9,
           avg(in_transaction_rate::DOUBLE) AS m10, stddev_pop(in_transaction_rate::DOUBLE) AS s10, max(abs(in_transaction_rate::DOUBLE)) AS a10,
           avg(out_transaction_rate::DOUBLE) AS m11, stddev_pop(out_transaction_rate::DOUBLE) AS s11, max(abs(out_transaction_rate::DOUBLE)) AS a11,
           avg(balance::DOUBLE) AS m12, stddev_pop(balance::DOUBLE) AS s12, max(abs(balance::DOUBLE)) AS a12,
           avg(in_velocity::DOUBLE) AS m13, stddev_pop(in_velocity::DOUBLE) AS s13, max(abs(in_velocity::DOUBLE)) AS a13,
           avg(out_velocity::DOUBLE) AS m14, stddev_pop(out_velocity::DOUBLE) AS s14, max(abs(out_velocity::DOUBLE)) AS a14,
           avg(in_acceleration::DOUBLE) AS m15, stddev_pop(in_acceleration::DOUBLE) AS s15, max(abs(in_acceleration::DOUBLE)) AS a15,
           avg(out_acceleration::DOUBLE) AS m16, stddev_pop(out_acceleration::DOUBLE) AS s16, max(abs(out_acceleration::DOUBLE)) AS a16
    FROM f GROUP BY chain
)
SELECT f.chain, f.user_address,
       (CASE WHEN s0 > 0 AND s0 > a0 * 1e-12 THEN (user_in_degree - m0) / s0 ELSE 0 END)::DOUBLE AS user_in_degree,
       (CASE WHEN s1 > 0 AND s1 > a1 * 1e-12 THEN (user_out_degree - m1) / s1 ELSE 0 END)::DOUBLE AS user_out_degree,
       (CASE WHEN s2 > 0 AND s2 > a2 * 1e-12 THEN (user_unique_in_degree - m2) / s2 ELSE 0 END)::DOUBLE AS user_unique_in_degree,
       (CASE WHEN s3 > 0 AND s3 > a3 * 1e-12 THEN (user_unique_out_degree - m3) / s3 ELSE 0 END)::DOUBLE AS user_unique_out_degree,
       (CASE WHEN s4 > 0 AND s4 > a4 * 1e-12 THEN (user_mean_in - m4) / s4 ELSE 0 END)::DOUBLE AS user_mean_in,
       (CASE WHEN s5 > 0 AND s5 > a5 * 1e-12 THEN (user_mean_out - m5) / s5 ELSE 0 END)::DOUBLE AS user_mean_out,
       (CASE WHEN s6 > 0 AND s6 > a6 * 1e-12 THEN (user_stddev_in - m6) / s6 ELSE 0 END)::DOUBLE AS user_stddev_in,
       (CASE WHEN s7 > 0 AND s7 > a7 * 1e-12 THEN (user_stddev_out - m7) / s7 ELSE 0 END)::DOUBLE AS user_stddev_out,
       (CASE WHEN s8 > 0 AND s8 > a8 * 1e-12 THEN (num_in_transactions_per_timestamp - m8) / s8 ELSE 0 END)::DOUBLE AS num_in_transactions_per_timestamp,
       (CASE WHEN s9 > 0 AND s9 > a9 * 1e-12 THEN (num_out_transactions_per_timestamp - m9) / s9 ELSE 0 END)::DOUBLE AS num_out_transactions_per_timestamp,
       (CASE WHEN s10 > 0 AND s10 > a10 * 1e-12 THEN (in_transaction_rate - m10) / s10 ELSE 0 END)::DOUBLE AS in_transaction_rate,
       (CASE WHEN s11 > 0 AND s11 > a11 * 1e-12 THEN (out_transaction_rate - m11) / s11 ELSE 0 END)::DOUBLE AS out_transaction_rate,
       (CASE WHEN s12 > 0 AND s12 > a12 * 1e-12 THEN (balance - m12) / s12 ELSE 0 END)::DOUBLE AS balance,
       (CASE WHEN s13 > 0 AND s13 > a13 * 1e-12 THEN (in_velocity - m13) / s13 ELSE 0 END)::DOUBLE AS in_velocity,
       (CASE WHEN s14 > 0 AND s14 > a14 * 1e-12 THEN (out_velocity - m14) / s14 ELSE 0 END)::DOUBLE AS out_velocity,
       (CASE WHEN s15 > 0 AND s15 > a15 * 1e-12 THEN (in_acceleration - m15) / s15 ELSE 0 END)::DOUBLE AS in_acceleration,
       (CASE WHEN s16 > 0 AND s16 > a16 * 1e-12 THEN (out_acceleration - m16) / s16 ELSE 0 END)::DOUBLE AS out_acceleration
FROM f JOIN s ON f.chain = s.chain
