-- Paid appointment invoices per month and payment label, with the label's share of the month.
WITH g AS (
    SELECT CAST(date_trunc('month', created_at) AS DATE) AS month,
           CASE
               WHEN payment_method IS NULL THEN 'No info'
               WHEN payment_method = 'momo' THEN 'Momo'
               WHEN payment_method IN ('zalopay', 'zalopay_atm', 'zalopay_cc') THEN 'Zalopay'
               WHEN payment_method IN ('onepay', 'onepay_atm') THEN 'Onepay'
               WHEN payment_method IN ('bank_transfer', 'mpp_guaranteed', 'local_banking') THEN 'Bank transfer'
               WHEN payment_method = 'free_paid' THEN 'Free'
               WHEN payment_method = 'cash_on_delivery' THEN 'Cash'
               ELSE payment_method
           END AS label,
           count(*) AS invoices, CAST(coalesce(sum(amount), 0) AS DECIMAL(38,2)) AS amount
    FROM invoices WHERE type IN ('appointment', 'extra_apt') AND status = 'success'
    GROUP BY ALL
)
SELECT month, label, invoices, amount, invoices / sum(invoices) OVER (PARTITION BY month) AS share FROM g
