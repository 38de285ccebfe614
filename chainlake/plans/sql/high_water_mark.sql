-- Greatest loaded block number, -1 when none.
SELECT CAST(COALESCE(MAX(number), -1) AS BIGINT) AS last_block FROM eth_blocks
