-- needs: find_gaps
-- Missing ranges cut into chunks of at most 500 blocks.
SELECT reload_from, reload_to, CAST(s AS BIGINT) AS chunk_start, CAST(LEAST(s + 499, reload_to) AS BIGINT) AS chunk_end,
       'data_blocks_' || CAST(s AS VARCHAR) || '_' || CAST(LEAST(s + 499, reload_to) AS VARCHAR) AS chunk_name
FROM find_gaps, LATERAL (SELECT unnest(generate_series(reload_from, reload_to, 500)) AS s)
