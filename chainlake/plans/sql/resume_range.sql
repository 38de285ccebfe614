-- needs: high_water_mark, staged_frontier
-- Next block range to extract: after the loaded and staged frontier, up to head 12999999.
SELECT start_block, end_block FROM (
  SELECT CAST(GREATEST((SELECT last_block FROM high_water_mark), (SELECT staged_frontier FROM staged_frontier)) + 1 AS BIGINT) AS start_block,
         CAST(12999999 AS BIGINT) AS end_block
) WHERE start_block <= end_block
