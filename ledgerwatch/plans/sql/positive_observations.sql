-- positive_observations: reference result for DuckDB over acct_transaction, acct_alert and acct_predict.
SELECT acct, CAST(event_date AS BIGINT) AS event_date, CAST(1 AS BIGINT) AS label FROM acct_alert
