-- Legacy blocks renamed, with gas used as a percentage of the gas limit.
SELECT hash AS block_hash, parenthash AS parent_block_hash, "timestamp" AS block_ts, createdat AS block_created_ts,
       updatedat AS block_updated_ts, number AS block_number, nonce, miner AS miner_address, difficulty,
       totaldifficulty AS total_difficulty, size AS block_size, gaslimit AS gas_limit, blockgasused AS block_gas_used,
       CASE WHEN gaslimit <> 0 THEN 100.0 * blockgasused / gaslimit END AS percentage_gas_used
FROM legacy_blocks
