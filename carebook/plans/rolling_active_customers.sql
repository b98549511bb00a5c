-- Customers active in the last one, three and twelve months, and those who lapsed, per month.
WITH ledger AS ({combined_ledger}
), active AS (
    SELECT DISTINCT customer_id, CAST(date_trunc('month', create_date) AS DATE) AS month FROM ledger WHERE contains(type_report, 'Actual')
), months AS (
    SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM active
), near AS (
    SELECT m.month, a.customer_id, min(date_diff('month', a.month, m.month)) AS ago, max(date_diff('month', a.month, m.month)) AS first_ago
    FROM months m LEFT JOIN active a ON a.customer_id IS NOT NULL AND date_diff('month', a.month, m.month) BETWEEN 0 AND 12 GROUP BY ALL
)
SELECT month, count(customer_id) FILTER (WHERE ago = 0) AS active_1m, count(customer_id) FILTER (WHERE ago <= 2) AS active_3m,
       count(customer_id) FILTER (WHERE ago <= 11) AS active_12m, count(customer_id) FILTER (WHERE ago = 12) AS lapsed
FROM near GROUP BY month
