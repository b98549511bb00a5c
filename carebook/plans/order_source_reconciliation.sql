-- Orders missing or different in the shop database or the order feed.
WITH paid AS (
    SELECT order_item_id, arg_min_null(meta_value, meta_id) AS total FROM wp_woocommerce_order_itemmeta
    WHERE meta_key = '_line_total' GROUP BY order_item_id
), items AS (
    SELECT order_id, count(*) AS n, sum(coalesce(TRY_CAST(total AS DECIMAL(18,2)), 0)) AS amount
    FROM wp_woocommerce_order_items LEFT JOIN paid USING (order_item_id) WHERE order_item_type = 'line_item' GROUP BY order_id
), shop AS (
    SELECT ID AS order_id, CASE WHEN starts_with(post_status, 'wc-') THEN substr(post_status, 4) ELSE post_status END AS status,
           coalesce(n, 0) AS n, CAST(coalesce(amount, 0) AS DECIMAL(38,2)) AS amount
    FROM wp_posts LEFT JOIN items ON order_id = ID WHERE post_type = 'shop_order'
), feed AS (
    SELECT id AS order_id, status, len(line_items) AS n,
           CAST(coalesce(list_sum(list_transform(line_items, lambda x: coalesce(TRY_CAST(x.total AS DECIMAL(18,2)), 0))), 0) AS DECIMAL(38,2)) AS amount
    FROM order_documents QUALIFY row_number() OVER (PARTITION BY id ORDER BY date_modified DESC) = 1
)
SELECT coalesce(s.order_id, f.order_id) AS order_id,
       CASE WHEN f.order_id IS NULL THEN 'only in shop' WHEN s.order_id IS NULL THEN 'only in feed' ELSE 'different' END AS problem,
       s.status AS shop_status, f.status AS feed_status, s.n AS shop_lines, f.n AS feed_lines, s.amount AS shop_amount, f.amount AS feed_amount
FROM shop s FULL JOIN feed f ON s.order_id = f.order_id
WHERE s.status IS DISTINCT FROM f.status OR s.n IS DISTINCT FROM f.n OR s.amount IS DISTINCT FROM f.amount
