-- needs: daily_balances
-- Holders and held amount per calendar day (2015-10-27 to 2021-06-04) and
-- token, from positive balance intervals [dt, next_dt).
WITH calendar AS (
  SELECT CAST(DATE '2021-06-04' - CAST(i AS INTEGER) AS DATE) AS dt FROM range(2048) r(i)
)
SELECT d.dt, b.token_address, CAST(COUNT(DISTINCT b.holder_address) AS BIGINT) AS n_holders,
       SUM(b.rolling_balance) AS total_balance
FROM daily_balances b
JOIN calendar d ON b.dt <= d.dt AND d.dt < b.next_dt
WHERE b.rolling_balance > 0
GROUP BY 1, 2
