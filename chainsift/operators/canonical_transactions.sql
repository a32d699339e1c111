-- One row per (chain, hash): the earliest-ingested document and its copy count.
SELECT chain, hash, _id, from_address, to_address, value, block_number, block_timestamp,
       receipt_status, item_timestamp, copies
FROM (
    SELECT *, row_number() OVER (PARTITION BY chain, hash ORDER BY item_timestamp, _id) AS rn,
           count(*) OVER (PARTITION BY chain, hash) AS copies
    FROM transactions
) WHERE rn = 1
