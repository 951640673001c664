-- assemble_features: reference result for DuckDB over acct_transaction, acct_alert and acct_predict.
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
history AS (
    SELECT p.acct, p.event_date,
        count(DISTINCT t.txn_date) AS history_active_days,
        CAST(p.event_date - max(t.txn_date) AS DOUBLE) AS days_since_last_txn_out,
        CAST(p.event_date - min(t.txn_date) AS DOUBLE) AS days_from_first_txn,
        min(t.txn_date) AS first_txn_date_out
    FROM points p JOIN acct_transaction t ON t.from_acct = p.acct AND t.txn_date < p.event_date
    GROUP BY p.acct, p.event_date
),
gaps AS (
    SELECT acct, event_date,
        txn_date * 24 + txn_hour - lag(txn_date * 24 + txn_hour) OVER (
            PARTITION BY acct, event_date ORDER BY txn_date * 24 + txn_hour) AS gap
    FROM sent WHERE txn_hour IS NOT NULL
),
intervals AS (
    SELECT a.acct, a.event_date,
        coalesce(g.mean_gap, 0) AS avg_interval_out_30d,
        coalesce(g.sd_gap / (g.mean_gap + 1e-6), 0) AS cv_interval_out_30d
    FROM (SELECT DISTINCT acct, event_date FROM sent) a
    LEFT JOIN (SELECT acct, event_date, avg(gap) AS mean_gap, stddev_samp(gap) AS sd_gap
               FROM gaps GROUP BY acct, event_date) g
    ON a.acct = g.acct AND a.event_date = g.event_date
),
concentration AS (
    SELECT acct, event_date,
        sum(c * c) / ((sum(c) + 1e-6) * (sum(c) + 1e-6)) AS hhi_out_30d,
        max(c) / (sum(c) + 1e-6) AS max_share_out_30d
    FROM (SELECT acct, event_date, to_acct, count(*) AS c FROM sent GROUP BY acct, event_date, to_acct)
    GROUP BY acct, event_date
),
burstiness AS (
    SELECT acct, event_date, max(c) / (avg(c) + 1e-6) AS burstiness_out_30d
    FROM (SELECT acct, event_date, txn_date, count(*) AS c FROM sent GROUP BY acct, event_date, txn_date)
    GROUP BY acct, event_date
),
out_degrees AS (
    SELECT from_acct AS acct, count(DISTINCT to_acct) + max(CASE WHEN to_acct IS NULL THEN 1 ELSE 0 END) AS out_degree
    FROM acct_transaction GROUP BY from_acct
),
in_degrees AS (
    SELECT to_acct AS acct, count(DISTINCT from_acct) AS in_degree FROM acct_transaction GROUP BY to_acct
),
graph AS (
    SELECT coalesce(o.acct, i.acct) AS acct,
        coalesce(o.out_degree, 0) AS out_degree,
        coalesce(i.in_degree, 0) AS in_degree,
        (coalesce(o.out_degree, 0) + 1) / (coalesce(i.in_degree, 0) + 1.0) AS degree_ratio
    FROM out_degrees o FULL OUTER JOIN in_degrees i ON o.acct = i.acct
),
base_features AS (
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
        coalesce(i.sum_in_1d, 0) AS sum_in_1d,
        coalesce(h.history_active_days, 0) AS history_active_days,
        coalesce(h.days_since_last_txn_out, 0) AS days_since_last_txn_out,
        coalesce(h.days_from_first_txn, 0) AS days_from_first_txn,
        coalesce(h.first_txn_date_out, 0) AS first_txn_date_out,
        coalesce(iv.avg_interval_out_30d, 0) AS avg_interval_out_30d,
        coalesce(iv.cv_interval_out_30d, 0) AS cv_interval_out_30d,
        coalesce(c.hhi_out_30d, 0) AS hhi_out_30d,
        coalesce(c.max_share_out_30d, 0) AS max_share_out_30d,
        coalesce(b.burstiness_out_30d, 0) AS burstiness_out_30d,
        coalesce(g.out_degree, 0) AS out_degree,
        coalesce(g.in_degree, 0) AS in_degree,
        coalesce(g.degree_ratio, 0) AS degree_ratio
    FROM points p
    LEFT JOIN outflow o ON o.acct = p.acct AND o.event_date = p.event_date
    LEFT JOIN inflow i ON i.acct = p.acct AND i.event_date = p.event_date
    LEFT JOIN history h ON h.acct = p.acct AND h.event_date = p.event_date
    LEFT JOIN intervals iv ON iv.acct = p.acct AND iv.event_date = p.event_date
    LEFT JOIN concentration c ON c.acct = p.acct AND c.event_date = p.event_date
    LEFT JOIN burstiness b ON b.acct = p.acct AND b.event_date = p.event_date
    LEFT JOIN graph g ON g.acct = p.acct
)
SELECT d.acct, d.event_date,
    CAST(d.txn_cnt_out_30d AS BIGINT) AS txn_cnt_out_30d,
    round(CAST(d.sum_out_30d AS DOUBLE), 6) AS sum_out_30d,
    round(CAST(d.mean_out_30d AS DOUBLE), 6) AS mean_out_30d,
    round(CAST(d.max_out_30d AS DOUBLE), 6) AS max_out_30d,
    CAST(d.unique_to_30d AS BIGINT) AS unique_to_30d,
    round(CAST(d.self_ratio_out_30d AS DOUBLE), 6) AS self_ratio_out_30d,
    round(CAST(d.night_ratio_out_30d AS DOUBLE), 6) AS night_ratio_out_30d,
    round(CAST(d.twd_ratio_out_30d AS DOUBLE), 6) AS twd_ratio_out_30d,
    round(CAST(d.cross_bank_ratio_30d AS DOUBLE), 6) AS cross_bank_ratio_30d,
    CAST(d.txn_cnt_out_7d AS BIGINT) AS txn_cnt_out_7d,
    round(CAST(d.sum_out_7d AS DOUBLE), 6) AS sum_out_7d,
    round(CAST(d.max_out_7d AS DOUBLE), 6) AS max_out_7d,
    CAST(d.unique_to_7d AS BIGINT) AS unique_to_7d,
    round(CAST(d.self_ratio_out_7d AS DOUBLE), 6) AS self_ratio_out_7d,
    round(CAST(d.night_ratio_out_7d AS DOUBLE), 6) AS night_ratio_out_7d,
    round(CAST(d.twd_ratio_out_7d AS DOUBLE), 6) AS twd_ratio_out_7d,
    round(CAST(d.cross_bank_ratio_7d AS DOUBLE), 6) AS cross_bank_ratio_7d,
    CAST(d.txn_cnt_out_1d AS BIGINT) AS txn_cnt_out_1d,
    round(CAST(d.sum_out_1d AS DOUBLE), 6) AS sum_out_1d,
    CAST(d.txn_cnt_in_30d AS BIGINT) AS txn_cnt_in_30d,
    round(CAST(d.sum_in_30d AS DOUBLE), 6) AS sum_in_30d,
    CAST(d.unique_from_30d AS BIGINT) AS unique_from_30d,
    round(CAST(d.night_ratio_in_30d AS DOUBLE), 6) AS night_ratio_in_30d,
    round(CAST(d.twd_ratio_in_30d AS DOUBLE), 6) AS twd_ratio_in_30d,
    round(CAST(d.cross_bank_ratio_in_30d AS DOUBLE), 6) AS cross_bank_ratio_in_30d,
    CAST(d.txn_cnt_in_7d AS BIGINT) AS txn_cnt_in_7d,
    round(CAST(d.sum_in_7d AS DOUBLE), 6) AS sum_in_7d,
    CAST(d.unique_from_7d AS BIGINT) AS unique_from_7d,
    round(CAST(d.night_ratio_in_7d AS DOUBLE), 6) AS night_ratio_in_7d,
    round(CAST(d.twd_ratio_in_7d AS DOUBLE), 6) AS twd_ratio_in_7d,
    round(CAST(d.cross_bank_ratio_in_7d AS DOUBLE), 6) AS cross_bank_ratio_in_7d,
    CAST(d.txn_cnt_in_1d AS BIGINT) AS txn_cnt_in_1d,
    round(CAST(d.sum_in_1d AS DOUBLE), 6) AS sum_in_1d,
    CAST(d.history_active_days AS BIGINT) AS history_active_days,
    round(CAST(d.days_since_last_txn_out AS DOUBLE), 6) AS days_since_last_txn_out,
    round(CAST(d.days_from_first_txn AS DOUBLE), 6) AS days_from_first_txn,
    CAST(d.first_txn_date_out AS BIGINT) AS first_txn_date_out,
    round(CAST(d.avg_interval_out_30d AS DOUBLE), 6) AS avg_interval_out_30d,
    round(CAST(d.cv_interval_out_30d AS DOUBLE), 6) AS cv_interval_out_30d,
    round(CAST(d.hhi_out_30d AS DOUBLE), 6) AS hhi_out_30d,
    round(CAST(d.max_share_out_30d AS DOUBLE), 6) AS max_share_out_30d,
    round(CAST(d.burstiness_out_30d AS DOUBLE), 6) AS burstiness_out_30d,
    CAST(d.out_degree AS BIGINT) AS out_degree,
    CAST(d.in_degree AS BIGINT) AS in_degree,
    round(CAST(d.degree_ratio AS DOUBLE), 6) AS degree_ratio
FROM base_features d
