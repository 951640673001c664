-- hot_account_report: reference result for DuckDB over acct_transaction, acct_alert and acct_predict.
-- Listed: accounts with at least 1 % of ledger rows on either side; split flags at 2,000,000 rows.
WITH total AS (SELECT count(*) AS n FROM acct_transaction),
sides AS (
    SELECT from_acct AS acct, 1 AS sent, 0 AS received FROM acct_transaction
    UNION ALL
    SELECT to_acct AS acct, 0 AS sent, 1 AS received FROM acct_transaction
),
counts AS (
    SELECT acct, sum(sent) AS sent_rows, sum(received) AS received_rows
    FROM sides WHERE acct IS NOT NULL GROUP BY acct
)
SELECT acct,
    CAST(sent_rows AS BIGINT) AS sent_rows,
    CAST(received_rows AS BIGINT) AS received_rows,
    round(sent_rows / CAST(n AS DOUBLE), 6) AS sent_share,
    round(received_rows / CAST(n AS DOUBLE), 6) AS received_share
FROM counts, total
WHERE greatest(sent_rows, received_rows) >= CAST(0.01 AS DOUBLE) * n
