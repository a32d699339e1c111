-- The 17 address features per chain, written the long way: one aggregate
-- per measure and direction, left-joined to the list of addresses.  It
-- shares no code with the Spark plan, so it checks that plan.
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
