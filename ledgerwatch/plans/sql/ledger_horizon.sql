-- ledger_horizon: reference result for DuckDB over acct_transaction, acct_alert and acct_predict.
SELECT CAST(max(txn_date) AS BIGINT) AS max_date FROM acct_transaction
