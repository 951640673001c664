-- read_transactions: reference result for DuckDB over acct_transaction, acct_alert and acct_predict.
SELECT from_acct, from_acct_type, to_acct, to_acct_type, is_self_txn, round(CAST(txn_amt AS DOUBLE), 6) AS txn_amt, CAST(txn_date AS BIGINT) AS txn_date, txn_time, currency_type
FROM acct_transaction
