-- needs: parse_run_logs
-- Status of each source's latest run by the first rule that holds:
-- unfinished, stale (first date is not 2021-06-04), ok (second-last level INFO), failed.
WITH r AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY source ORDER BY line_no DESC) AS rn,
         ROW_NUMBER() OVER (PARTITION BY source ORDER BY line_no ASC) AS fn
  FROM parse_run_logs
), s AS (
  SELECT source,
         MAX(CASE WHEN rn = 1 THEN message END) AS last_msg,
         MAX(CASE WHEN rn = 2 THEN level END) AS lvl2,
         MAX(CASE WHEN fn = 1 THEN date END) AS first_date
  FROM r GROUP BY source
), st AS (
  SELECT source, last_msg,
         CASE WHEN NOT contains(last_msg, 'Execution of runner took') THEN 'unfinished'
              WHEN first_date <> DATE '2021-06-04' THEN 'stale'
              WHEN COALESCE(lvl2 = 'INFO', false) THEN 'ok'
              ELSE 'failed' END AS status
  FROM s
)
SELECT source, status,
       CASE WHEN status = 'ok' THEN regexp_extract(last_msg, '([^ ]*)$', 1) END AS duration,
       status = 'failed' AS etl_failed
FROM st
