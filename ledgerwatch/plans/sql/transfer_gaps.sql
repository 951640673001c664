-- transfer_gaps: reference result for DuckDB over acct_transaction, acct_alert and acct_predict.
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
ranked AS (
    SELECT acct, event_date, to_acct, txn_date, txn_amt, txn_date * 24 + txn_hour AS time_idx,
        row_number() OVER (PARTITION BY acct, event_date, txn_date * 24 + txn_hour
                           ORDER BY to_acct NULLS FIRST, txn_amt NULLS FIRST, txn_date NULLS FIRST) AS rank_in_hour
    FROM sent
),
hours AS (
    SELECT acct, event_date, time_idx,
        time_idx - lag(time_idx) OVER (PARTITION BY acct, event_date ORDER BY time_idx) AS gap
    FROM (SELECT DISTINCT acct, event_date, time_idx FROM ranked WHERE time_idx IS NOT NULL)
)
SELECT r.acct, r.event_date, r.to_acct, CAST(r.txn_date AS BIGINT) AS txn_date, round(CAST(r.txn_amt AS DOUBLE), 6) AS txn_amt,
    CAST(r.time_idx AS BIGINT) AS time_idx,
    CAST(CASE WHEN r.time_idx IS NULL THEN NULL WHEN r.rank_in_hour > 1 THEN 0 ELSE h.gap END AS BIGINT) AS interval_hours
FROM ranked r LEFT JOIN hours h ON h.acct = r.acct AND h.event_date = r.event_date AND h.time_idx = r.time_idx
