-- Ranking list 'erc20_top_500' as address and etherscan_ranking, rows kept.
SELECT address, ranking AS etherscan_ranking FROM token_rankings WHERE list_name = 'erc20_top_500'
