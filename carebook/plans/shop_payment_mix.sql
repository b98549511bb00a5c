-- Sold shop orders and their value per month and payment label.
WITH ledger AS ({shop_ledger}
), meta AS (
    SELECT post_id, arg_max_null(meta_value, meta_id) AS method FROM wp_postmeta WHERE meta_key = '_payment_method' GROUP BY post_id
), items AS (
    SELECT DISTINCT order_item_id, order_id, create_date, item_subtotal FROM ledger WHERE type_report = 'Cares Actual'
), g AS (
    SELECT CAST(date_trunc('month', create_date) AS DATE) AS month,
           CASE WHEN method = 'cheque' THEN 'Bank Transfer' WHEN method = 'cod' THEN 'COD' WHEN method IN ('onepayvn', 'onepayus') THEN 'OnePay'
                WHEN method = 'other' THEN 'Other' ELSE coalesce(method, '') END AS label,
           count(DISTINCT order_id) AS orders, CAST(coalesce(sum(item_subtotal), 0) AS DECIMAL(38,2)) AS amount
    FROM items LEFT JOIN meta ON 'W' || post_id = order_id GROUP BY 1, 2
)
SELECT *, orders / sum(orders) OVER (PARTITION BY month) AS share FROM g
