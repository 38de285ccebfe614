-- Lifetime amount and count sent per token and sending address.
SELECT token_address, from_address AS holder_address,
       SUM(CASE WHEN regexp_full_match(value, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
                THEN TRY_CAST(value AS DOUBLE) END) AS out_value,
       CAST(COUNT(*) AS BIGINT) AS out_transactions
FROM eth_token_transfers
GROUP BY 1, 2
