-- Per day: blocks, transactions, gas used, mean gas utilisation and distinct miners,
-- one block per height (the smallest hash).
WITH one AS (
  SELECT number, arg_min("timestamp", hash) AS ts, arg_min(transaction_count, hash) AS transaction_count,
         arg_min(gas_used, hash) AS gas_used, arg_min(gas_limit, hash) AS gas_limit, arg_min(miner, hash) AS miner
  FROM eth_blocks WHERE number IS NOT NULL GROUP BY number
)
SELECT CAST(ts AS DATE) AS dt, CAST(COUNT(*) AS BIGINT) AS blocks, CAST(SUM(transaction_count) AS BIGINT) AS transactions,
       CAST(SUM(gas_used) AS BIGINT) AS gas_used,
       AVG(CASE WHEN gas_limit <> 0 THEN 100.0 * gas_used / gas_limit END) AS avg_gas_used_pct,
       CAST(COUNT(DISTINCT miner) AS BIGINT) AS miners
FROM one GROUP BY 1 ORDER BY 1
