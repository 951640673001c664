-- account_in_degrees: reference result for DuckDB over acct_transaction, acct_alert and acct_predict.
WITH out_degrees AS (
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
)
SELECT acct, CAST(in_degree AS BIGINT) AS in_degree FROM in_degrees
