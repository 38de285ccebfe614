-- needs: stage_inventory
-- Smallest over the seven entities of the highest staged end block (-1 when none).
WITH entities(entity) AS (
  VALUES ('blocks'), ('transactions'), ('receipts'), ('logs'), ('token_transfers'), ('contracts'), ('tokens')
)
SELECT CAST(MIN(COALESCE(top, -1)) AS BIGINT) AS staged_frontier
FROM entities e LEFT JOIN (SELECT entity, MAX(end_block) AS top FROM stage_inventory GROUP BY 1) s USING (entity)
