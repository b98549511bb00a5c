-- Final state of the daily paid-invoice totals.
SELECT CAST(created_at AS DATE) AS day, count(*) AS paid_invoices, CAST(coalesce(sum(amount), 0) AS DECIMAL(38,2)) AS paid_amount
FROM invoices WHERE status = 'success' GROUP BY ALL
