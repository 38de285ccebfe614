-- needs: typed_transfers
-- Balance intervals of holders of ranked tokens: signed daily flows, running
-- balance including same-day rows, next ledger date (2021-06-05 after the last).
WITH tracked AS (
  SELECT address, 0 AS nft FROM token_rankings WHERE list_name = 'erc20_top_500'
  UNION ALL
  SELECT address, 1 AS nft FROM token_rankings WHERE list_name = 'erc721_top_500'
), t AS (
  SELECT c.token_address, c.from_address, c.to_address, CAST(c.block_timestamp AS DATE) AS dt,
         CASE WHEN k.nft = 1 THEN 1.0 ELSE c.value_double END AS amount
  FROM typed_transfers c JOIN tracked k ON c.token_address = k.address
  WHERE c.block_timestamp IS NOT NULL
), ledger AS (
  SELECT token_address, from_address AS holder_address, dt, -SUM(amount) AS value FROM t GROUP BY 1, 2, 3
  UNION ALL
  SELECT token_address, to_address AS holder_address, dt, SUM(amount) AS value FROM t GROUP BY 1, 2, 3
)
SELECT DISTINCT token_address, holder_address, dt,
       SUM(value) OVER (PARTITION BY token_address, holder_address ORDER BY dt
                        RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS rolling_balance,
       LEAD(dt, 1, DATE '2021-06-05') OVER (PARTITION BY token_address, holder_address ORDER BY dt) AS next_dt
FROM ledger
