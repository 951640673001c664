-- read_candidates: reference result for DuckDB over acct_transaction, acct_alert and acct_predict.
SELECT acct, CAST(label AS BIGINT) AS label FROM acct_predict
