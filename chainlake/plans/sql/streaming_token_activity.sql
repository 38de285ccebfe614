-- needs: token_activity
-- The streamed chart equals the batch chart over the whole table.
SELECT * FROM token_activity
