-- backdated_observations: reference result for DuckDB over acct_transaction, acct_alert and acct_predict.
SELECT acct, CAST(event_date - o AS BIGINT) AS event_date, CAST(1 AS BIGINT) AS label
FROM acct_alert, (VALUES (1), (3), (7)) AS offsets(o)
WHERE event_date - o > 0
