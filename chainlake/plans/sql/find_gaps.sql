-- Inclusive missing ranges between consecutive distinct loaded block numbers, newest first.
WITH n AS (SELECT DISTINCT number FROM eth_blocks WHERE number IS NOT NULL),
p AS (SELECT number, LAG(number) OVER (ORDER BY number) AS prev FROM n)
SELECT CAST(prev + 1 AS BIGINT) AS reload_from, CAST(number - 1 AS BIGINT) AS reload_to
FROM p WHERE number - prev > 1
ORDER BY reload_from DESC
