-- Contracts flagged ERC-20 or ERC-721 (null counts as false).
SELECT address, block_number FROM eth_contracts
WHERE COALESCE(is_erc20, false) OR COALESCE(is_erc721, false)
