-- Addresses active on two or more chains.
WITH ends AS (
    SELECT chain, from_address AS address FROM transactions WHERE from_address IS NOT NULL
    UNION ALL
    SELECT chain, to_address FROM transactions
    WHERE to_address IS NOT NULL AND (from_address IS NULL OR to_address <> from_address)
)
SELECT address, count(DISTINCT chain)::INT AS num_chains, list_sort(list(DISTINCT chain)) AS chains,
       count(*)::BIGINT AS num_transactions
FROM ends GROUP BY address HAVING count(DISTINCT chain) >= 2
