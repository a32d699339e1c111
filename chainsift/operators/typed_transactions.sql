-- Transactions cast once into declared types.
SELECT chain, _id, hash, block_number, block_timestamp, from_address, to_address, receipt_status,
       value AS value_text, CASE WHEN regexp_matches(value, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(value AS DOUBLE) END AS value_num,
       CASE WHEN regexp_matches(gas, '^[0-9]+$') THEN TRY_CAST(gas AS BIGINT) END AS gas,
       CASE WHEN regexp_matches(gas_price, '^[0-9]+$') THEN TRY_CAST(gas_price AS BIGINT) END AS gas_price,
       make_timestamp(block_timestamp * 1000000) AS event_time
FROM transactions
