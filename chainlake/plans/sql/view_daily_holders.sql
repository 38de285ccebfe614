-- needs: daily_holders
-- Daily holder counts, all four columns.
SELECT dt, token_address, n_holders, total_balance FROM daily_holders
