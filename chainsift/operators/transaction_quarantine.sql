-- Rows failing validation, one per document id, with sorted reasons.
WITH checked AS (
    SELECT _id, chain, hash, value, block_timestamp, from_address,
           list_filter([
               CASE WHEN NOT coalesce(regexp_matches(from_address, '^0x[0-9a-fA-F]{40}$'), false) THEN 'bad_sender' END,
               CASE WHEN NOT coalesce(regexp_matches(value, '^[0-9]+$'), false) THEN 'bad_value' END,
               CASE WHEN block_timestamp IS NULL THEN 'missing_timestamp' END
           ], lambda x: x IS NOT NULL) AS reasons
    FROM transactions
)
SELECT DISTINCT _id, chain, hash, value, block_timestamp, from_address, reasons
FROM checked WHERE len(reasons) > 0
