-- needs: resume_range
-- The resume range cut into chunks of at most 10,000 blocks.
SELECT CAST(s AS BIGINT) AS chunk_start, CAST(LEAST(s + 9999, end_block) AS BIGINT) AS chunk_end,
       'data_blocks_' || CAST(s AS VARCHAR) || '_' || CAST(LEAST(s + 9999, end_block) AS VARCHAR) AS chunk_name
FROM resume_range, LATERAL (SELECT unnest(generate_series(start_block, end_block, 10000)) AS s)
