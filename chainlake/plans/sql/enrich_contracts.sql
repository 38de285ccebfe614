-- Contracts with the time and hash of their creation block (smallest hash per height).
WITH block_time AS (
  SELECT number, arg_min("timestamp", hash) AS block_timestamp, min(hash) AS block_hash
  FROM eth_blocks WHERE number IS NOT NULL GROUP BY number
)
SELECT c.address, c.is_erc20, c.is_erc721, c.block_number, b.block_timestamp, b.block_hash
FROM eth_contracts c LEFT JOIN block_time b ON c.block_number = b.number
