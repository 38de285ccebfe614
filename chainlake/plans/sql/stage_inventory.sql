-- Staged chunk files of the seven entities with the block range from the name.
SELECT DISTINCT regexp_extract(path, '^(.*/)?([^/]+)/data_blocks_([0-9]+)_([0-9]+)\.csv\.gz$', 2) AS entity, path,
       TRY_CAST(regexp_extract(path, '^(.*/)?([^/]+)/data_blocks_([0-9]+)_([0-9]+)\.csv\.gz$', 3) AS BIGINT) AS start_block,
       TRY_CAST(regexp_extract(path, '^(.*/)?([^/]+)/data_blocks_([0-9]+)_([0-9]+)\.csv\.gz$', 4) AS BIGINT) AS end_block
FROM stage_listing
WHERE regexp_matches(path, '^(.*/)?([^/]+)/data_blocks_([0-9]+)_([0-9]+)\.csv\.gz$')
  AND regexp_extract(path, '^(.*/)?([^/]+)/data_blocks_([0-9]+)_([0-9]+)\.csv\.gz$', 2)
      IN ('blocks', 'transactions', 'receipts', 'logs', 'token_transfers', 'contracts', 'tokens')
