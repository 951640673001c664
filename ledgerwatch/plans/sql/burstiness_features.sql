-- burstiness_features: reference result for DuckDB over acct_transaction, acct_alert and acct_predict.
WITH horizon AS (SELECT max(txn_date) AS h FROM acct_transaction),
positives AS (
    SELECT acct, CAST(event_date AS BIGINT) AS event_date FROM acct_alert
    UNION
    SELECT acct, CAST(event_date - o AS BIGINT) AS event_date
    FROM acct_alert, (VALUES (1), (3), (7)) AS offsets(o)
    WHERE event_date - o > 0
),
points AS (
    SELECT acct, event_date FROM positives
    UNION
    SELECT acct, CAST((SELECT h FROM horizon) AS BIGINT) AS event_date FROM acct_predict
),
tx AS (
    SELECT *,
        CASE WHEN upper(is_self_txn) = 'Y' THEN 1 ELSE 0 END AS is_self_flag,
        CASE WHEN txn_hour >= 23 OR txn_hour <= 6 THEN 1 ELSE 0 END AS is_night,
        CASE WHEN currency_type = 'TWD' THEN 1 ELSE 0 END AS is_twd,
        CASE WHEN from_acct_type = '01' AND to_acct_type = '02' THEN 1 ELSE 0 END AS is_cross_bank_out,
        CASE WHEN from_acct_type = '02' AND to_acct_type = '01' THEN 1 ELSE 0 END AS is_cross_bank_in
    FROM (SELECT *, CAST(substr(txn_time, 1, 2) AS BIGINT) AS txn_hour FROM acct_transaction)
),
sent AS (
    SELECT p.acct, p.event_date, t.*, p.event_date - t.txn_date AS d
    FROM points p JOIN tx t ON t.from_acct = p.acct AND p.event_date - t.txn_date BETWEEN 1 AND 30
),
received AS (
    SELECT p.acct, p.event_date, t.*, p.event_date - t.txn_date AS d
    FROM points p JOIN tx t ON t.to_acct = p.acct AND p.event_date - t.txn_date BETWEEN 1 AND 30
),
burstiness AS (
    SELECT acct, event_date, max(c) / (avg(c) + 1e-6) AS burstiness_out_30d
    FROM (SELECT acct, event_date, txn_date, count(*) AS c FROM sent GROUP BY acct, event_date, txn_date)
    GROUP BY acct, event_date
)
SELECT acct, event_date, round(CAST(burstiness_out_30d AS DOUBLE), 6) AS burstiness_out_30d FROM burstiness
