-- Blocks in camelCase with null transactions and uncles.
SELECT number, hash, parent_hash AS "parentHash", nonce, sha3_uncles AS "sha3Uncles", logs_bloom AS "logsBloom",
       transactions_root AS "transactionsRoot", state_root AS "stateRoot", receipts_root AS "receiptsRoot", miner,
       difficulty, total_difficulty AS "totalDifficulty", extra_data AS "extraData", size, gas_limit AS "gasLimit",
       gas_used AS "gasUsed", "timestamp", CAST(NULL AS VARCHAR) AS transactions, CAST(NULL AS VARCHAR) AS uncles
FROM eth_blocks
