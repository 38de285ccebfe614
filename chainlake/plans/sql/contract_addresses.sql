-- Distinct created contract addresses with their block.
SELECT DISTINCT contract_address AS address, block_number FROM eth_receipts WHERE contract_address IS NOT NULL
