-- Every transfer row exactly once per occurrence.
SELECT * FROM eth_token_transfers
