-- The first missing required field of each request.
SELECT request_id,
       CASE WHEN "transaction" IS NULL THEN 'missing field: transaction'
            WHEN space IS NULL THEN 'missing field: space'
            WHEN with_user IS NULL THEN 'missing field: with_user' END AS error
FROM screening_requests
