-- Shipping lines (method, cost, tax) of each shop order; orders without one keep a row of NULLs.
WITH m AS (
    SELECT * FROM wp_woocommerce_order_itemmeta
    WHERE NOT (contains(lower(meta_key), '-') OR contains(lower(meta_key), '₫') OR contains(lower(meta_key), 'mặt hàng'))
), w AS (
    SELECT order_item_id,
        arg_min_null(meta_value, meta_id) FILTER (WHERE meta_key = 'method_id') AS method_id,
        arg_min_null(meta_value, meta_id) FILTER (WHERE meta_key = 'cost') AS cost,
        arg_min_null(meta_value, meta_id) FILTER (WHERE meta_key = 'total_tax') AS total_tax
    FROM m GROUP BY order_item_id
), ship AS (
    SELECT i.order_id, i.order_item_id AS shipping_item_id, i.order_item_name AS shipping_name, w.method_id,
           TRY_CAST(w.cost AS DECIMAL(18,2)) AS cost, TRY_CAST(w.total_tax AS DECIMAL(18,2)) AS total_tax
    FROM wp_woocommerce_order_items i LEFT JOIN w ON w.order_item_id = i.order_item_id
    WHERE i.order_item_type = 'shipping'
)
SELECT p.ID AS order_id, p.post_date AS created_at, p.post_status AS status, s.shipping_item_id, s.shipping_name,
       s.method_id, s.cost, s.total_tax
FROM wp_posts p LEFT JOIN ship s ON s.order_id = p.ID
WHERE p.post_type = 'shop_order'
