-- net_flow: reference result for DuckDB over acct_transaction, acct_alert and acct_predict.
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
outflow AS (
    SELECT acct, event_date,
        count(*) AS txn_cnt_out_30d,
        coalesce(sum(txn_amt), 0) AS sum_out_30d,
        avg(txn_amt) AS mean_out_30d,
        max(txn_amt) AS max_out_30d,
        count(DISTINCT to_acct) + max(CASE WHEN to_acct IS NULL THEN 1 ELSE 0 END) AS unique_to_30d,
        avg(is_self_flag) AS self_ratio_out_30d,
        avg(is_night) AS night_ratio_out_30d,
        avg(is_twd) AS twd_ratio_out_30d,
        avg(is_cross_bank_out) AS cross_bank_ratio_30d,
        count(*) FILTER (WHERE d <= 7) AS txn_cnt_out_7d,
        coalesce(sum(txn_amt) FILTER (WHERE d <= 7), 0) AS sum_out_7d,
        max(txn_amt) FILTER (WHERE d <= 7) AS max_out_7d,
        count(DISTINCT to_acct) FILTER (WHERE d <= 7)
            + max(CASE WHEN d > 7 OR to_acct IS NULL THEN 1 ELSE 0 END) AS unique_to_7d,
        avg(is_self_flag) FILTER (WHERE d <= 7) AS self_ratio_out_7d,
        avg(is_night) FILTER (WHERE d <= 7) AS night_ratio_out_7d,
        avg(is_twd) FILTER (WHERE d <= 7) AS twd_ratio_out_7d,
        avg(is_cross_bank_out) FILTER (WHERE d <= 7) AS cross_bank_ratio_7d,
        count(*) FILTER (WHERE d <= 1) AS txn_cnt_out_1d,
        coalesce(sum(txn_amt) FILTER (WHERE d <= 1), 0) AS sum_out_1d
    FROM sent GROUP BY acct, event_date
),
inflow AS (
    SELECT acct, event_date,
        count(*) AS txn_cnt_in_30d,
        coalesce(sum(txn_amt), 0) AS sum_in_30d,
        count(DISTINCT from_acct) + max(CASE WHEN from_acct IS NULL THEN 1 ELSE 0 END) AS unique_from_30d,
        avg(is_night) AS night_ratio_in_30d,
        avg(is_twd) AS twd_ratio_in_30d,
        avg(is_cross_bank_in) AS cross_bank_ratio_in_30d,
        count(*) FILTER (WHERE d <= 7) AS txn_cnt_in_7d,
        coalesce(sum(txn_amt) FILTER (WHERE d <= 7), 0) AS sum_in_7d,
        count(DISTINCT from_acct) FILTER (WHERE d <= 7)
            + max(CASE WHEN d > 7 OR from_acct IS NULL THEN 1 ELSE 0 END) AS unique_from_7d,
        avg(is_night) FILTER (WHERE d <= 7) AS night_ratio_in_7d,
        avg(is_twd) FILTER (WHERE d <= 7) AS twd_ratio_in_7d,
        avg(is_cross_bank_in) FILTER (WHERE d <= 7) AS cross_bank_ratio_in_7d,
        count(*) FILTER (WHERE d <= 1) AS txn_cnt_in_1d,
        coalesce(sum(txn_amt) FILTER (WHERE d <= 1), 0) AS sum_in_1d
    FROM received GROUP BY acct, event_date
),
features AS (
    SELECT p.acct, p.event_date,
        coalesce(o.txn_cnt_out_30d, 0) AS txn_cnt_out_30d,
        coalesce(o.sum_out_30d, 0) AS sum_out_30d,
        coalesce(o.mean_out_30d, 0) AS mean_out_30d,
        coalesce(o.max_out_30d, 0) AS max_out_30d,
        coalesce(o.unique_to_30d, 0) AS unique_to_30d,
        coalesce(o.self_ratio_out_30d, 0) AS self_ratio_out_30d,
        coalesce(o.night_ratio_out_30d, 0) AS night_ratio_out_30d,
        coalesce(o.twd_ratio_out_30d, 0) AS twd_ratio_out_30d,
        coalesce(o.cross_bank_ratio_30d, 0) AS cross_bank_ratio_30d,
        coalesce(o.txn_cnt_out_7d, 0) AS txn_cnt_out_7d,
        coalesce(o.sum_out_7d, 0) AS sum_out_7d,
        coalesce(o.max_out_7d, 0) AS max_out_7d,
        coalesce(o.unique_to_7d, 0) AS unique_to_7d,
        coalesce(o.self_ratio_out_7d, 0) AS self_ratio_out_7d,
        coalesce(o.night_ratio_out_7d, 0) AS night_ratio_out_7d,
        coalesce(o.twd_ratio_out_7d, 0) AS twd_ratio_out_7d,
        coalesce(o.cross_bank_ratio_7d, 0) AS cross_bank_ratio_7d,
        coalesce(o.txn_cnt_out_1d, 0) AS txn_cnt_out_1d,
        coalesce(o.sum_out_1d, 0) AS sum_out_1d,
        coalesce(i.txn_cnt_in_30d, 0) AS txn_cnt_in_30d,
        coalesce(i.sum_in_30d, 0) AS sum_in_30d,
        coalesce(i.unique_from_30d, 0) AS unique_from_30d,
        coalesce(i.night_ratio_in_30d, 0) AS night_ratio_in_30d,
        coalesce(i.twd_ratio_in_30d, 0) AS twd_ratio_in_30d,
        coalesce(i.cross_bank_ratio_in_30d, 0) AS cross_bank_ratio_in_30d,
        coalesce(i.txn_cnt_in_7d, 0) AS txn_cnt_in_7d,
        coalesce(i.sum_in_7d, 0) AS sum_in_7d,
        coalesce(i.unique_from_7d, 0) AS unique_from_7d,
        coalesce(i.night_ratio_in_7d, 0) AS night_ratio_in_7d,
        coalesce(i.twd_ratio_in_7d, 0) AS twd_ratio_in_7d,
        coalesce(i.cross_bank_ratio_in_7d, 0) AS cross_bank_ratio_in_7d,
        coalesce(i.txn_cnt_in_1d, 0) AS txn_cnt_in_1d,
        coalesce(i.sum_in_1d, 0) AS sum_in_1d
    FROM points p
    LEFT JOIN outflow o ON o.acct = p.acct AND o.event_date = p.event_date
    LEFT JOIN inflow i ON i.acct = p.acct AND i.event_date = p.event_date
)
SELECT acct, event_date,
    round(CAST(sum_in_7d - sum_out_7d AS DOUBLE), 6) AS net_flow_7d,
    round(CAST(sum_in_30d - sum_out_30d AS DOUBLE), 6) AS net_flow_30d
FROM features
