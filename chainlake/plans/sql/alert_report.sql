-- needs: latest_run, parse_run_logs, run_health
-- Alert text per source, failure flag, and the latest run's lines joined by newlines.
WITH r AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY source ORDER BY line_no DESC) AS rn FROM parse_run_logs
), m AS (
  SELECT source, MAX(CASE WHEN rn = 2 THEN message END) AS msg2, MAX(CASE WHEN rn = 3 THEN message END) AS msg3
  FROM r GROUP BY source
), l AS (
  SELECT source, string_agg(line, chr(10) ORDER BY line_no) AS logs FROM latest_run GROUP BY source
)
SELECT h.source,
       CASE h.status
         WHEN 'unfinished' THEN '<!here> :broken_heart: ETL hasn''t finished!!!!!'
         WHEN 'stale' THEN '<!here> :broken_heart: ETL didn''t run today!!!!!'
         WHEN 'ok' THEN ':green_heart: ETL took ' || h.duration
         ELSE concat_ws(chr(10), '<!here> :broken_heart: ETL failed today!!!!!',
                        CASE WHEN contains(m.msg3, 'Failed') OR contains(m.msg3, 'Skipped') THEN m.msg3 END,
                        CASE WHEN contains(m.msg2, 'Failed') OR contains(m.msg2, 'Skipped') THEN m.msg2 END)
       END AS message,
       h.etl_failed, l.logs
FROM run_health h JOIN m ON h.source = m.source LEFT JOIN l ON h.source = l.source
