-- needs: typed_transfers
-- Daily transfers, distinct senders and receivers, and summed amount per token.
SELECT token_address, CAST(block_timestamp AS DATE) AS transfer_dt,
       CAST(COUNT(*) AS BIGINT) AS n_transfers,
       CAST(COUNT(DISTINCT from_address) AS BIGINT) AS unique_senders,
       CAST(COUNT(DISTINCT to_address) AS BIGINT) AS unique_recievers,
       SUM(value_double) AS total_value
FROM typed_transfers
GROUP BY 1, 2
ORDER BY 1, 2
