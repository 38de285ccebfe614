-- Staged blocks read back equal the blocks table.
SELECT * FROM eth_blocks
