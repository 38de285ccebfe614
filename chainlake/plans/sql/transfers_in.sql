-- Lifetime amount and count received per token and receiving address.
SELECT token_address, to_address AS holder_address,
       SUM(CASE WHEN regexp_full_match(value, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
                THEN TRY_CAST(value AS DOUBLE) END) AS in_value,
       CAST(COUNT(*) AS BIGINT) AS in_transactions
FROM eth_token_transfers
GROUP BY 1, 2
