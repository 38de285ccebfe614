-- Tokens with the time and hash of their creation block (smallest hash per height).
WITH block_time AS (
  SELECT number, arg_min("timestamp", hash) AS block_timestamp, min(hash) AS block_hash
  FROM eth_blocks WHERE number IS NOT NULL GROUP BY number
)
SELECT t.address, t.symbol, t.name, t.decimals, t.total_supply, t.block_number, b.block_timestamp, b.block_hash
FROM eth_tokens t LEFT JOIN block_time b ON t.block_number = b.number
