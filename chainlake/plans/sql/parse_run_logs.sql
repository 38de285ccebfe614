-- needs: latest_run
-- Record lines of the latest run split at their first three pipes, with a valid date.
WITH p AS (
  SELECT source, line_no, line,
         strpos(line, '|') AS p1
  FROM latest_run
), p2 AS (
  SELECT *, CASE WHEN p1 > 0 THEN p1 + strpos(substr(line, p1 + 1), '|') END AS q2 FROM p
), p3 AS (
  SELECT *, CASE WHEN q2 > p1 THEN q2 + strpos(substr(line, q2 + 1), '|') END AS q3 FROM p2
), f AS (
  SELECT source, line_no,
         substr(line, 1, p1 - 1) AS run_id,
         substr(line, p1 + 1, q2 - p1 - 1) AS "timestamp",
         CASE WHEN q3 > q2 THEN substr(line, q2 + 1, q3 - q2 - 1) ELSE substr(line, q2 + 1) END AS level,
         CASE WHEN q3 > q2 THEN substr(line, q3 + 1) ELSE '' END AS message
  FROM p3 WHERE p1 > 0 AND q2 > p1
), d AS (
  SELECT *, split_part("timestamp", ' ', 1) AS day_text FROM f
)
SELECT source, line_no, run_id, "timestamp", level, message,
       CASE WHEN regexp_full_match(day_text, '[0-9]+-[0-9]+-[0-9]+')
            THEN TRY_CAST(make_date(TRY_CAST(split_part(day_text, '-', 1) AS BIGINT),
                                    TRY_CAST(split_part(day_text, '-', 2) AS BIGINT),
                                    TRY_CAST(split_part(day_text, '-', 3) AS BIGINT)) AS DATE) END AS date
FROM d
WHERE (CASE WHEN regexp_full_match(day_text, '[0-9]+-[0-9]+-[0-9]+')
            THEN TRY_CAST(make_date(TRY_CAST(split_part(day_text, '-', 1) AS BIGINT),
                                    TRY_CAST(split_part(day_text, '-', 2) AS BIGINT),
                                    TRY_CAST(split_part(day_text, '-', 3) AS BIGINT)) AS DATE) END) IS NOT NULL
