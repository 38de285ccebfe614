-- Lines of each log from its last 'Starting runner' line on (all lines without one).
WITH s AS (SELECT source, MAX(line_no) AS start_no FROM run_log WHERE contains(line, 'Starting runner') GROUP BY 1)
SELECT r.source, r.line_no, r.line
FROM run_log r LEFT JOIN s ON r.source = s.source
WHERE s.start_no IS NULL OR r.line_no >= s.start_no
