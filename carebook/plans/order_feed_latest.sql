-- Current state of each shop order: its document with the greatest date_modified.
WITH latest AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY date_modified DESC) AS rn FROM order_documents)
    WHERE rn = 1
)
SELECT id, status, date_created, date_modified, total, payment_method, customer_id, CAST(len(line_items) AS INTEGER) AS line_count
FROM latest
