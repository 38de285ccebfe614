-- Transfers with the time and hash of their block (smallest hash per height)
-- and the amount as text and as a double when it is a plain decimal numeral.
WITH block_time AS (
  SELECT number, arg_min("timestamp", hash) AS block_timestamp, min(hash) AS block_hash
  FROM eth_blocks WHERE number IS NOT NULL GROUP BY number
)
SELECT t.token_address, t.from_address, t.to_address, t.transaction_hash, t.log_index,
       b.block_timestamp, t.block_number, b.block_hash, t.value AS value_str,
       CASE WHEN regexp_full_match(t.value, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
            THEN TRY_CAST(t.value AS DOUBLE) END AS value_double
FROM eth_token_transfers t
LEFT JOIN block_time b ON t.block_number = b.number
