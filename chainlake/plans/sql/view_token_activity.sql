-- needs: token_activity
-- Daily token activity, all six columns.
SELECT token_address, transfer_dt, n_transfers, unique_senders, unique_recievers, total_value FROM token_activity
