-- Quantity, orders and line revenue per product and month on Cares Actual lines.
WITH m AS (
    SELECT * FROM wp_woocommerce_order_itemmeta
    WHERE NOT (contains(lower(meta_key), '-') OR contains(lower(meta_key), '₫') OR contains(lower(meta_key), 'mặt hàng'))
), w AS (
    SELECT order_item_id,
        arg_min_null(meta_value, meta_id) FILTER (WHERE meta_key = '_product_id') AS product_id,
        arg_min_null(meta_value, meta_id) FILTER (WHERE meta_key = '_variation_id') AS variation_id,
        arg_min_null(meta_value, meta_id) FILTER (WHERE meta_key = '_qty') AS qty,
        arg_min_null(meta_value, meta_id) FILTER (WHERE meta_key = '_line_subtotal') AS line_subtotal,
        arg_min_null(meta_value, meta_id) FILTER (WHERE meta_key = '_line_total') AS line_total,
        arg_min_null(meta_value, meta_id) FILTER (WHERE meta_key = 'total_tax') AS total_tax,
        arg_min_null(meta_value, meta_id) FILTER (WHERE meta_key = 'cost') AS cost,
        arg_min_null(meta_value, meta_id) FILTER (WHERE meta_key = '_nurse_fee_amount') AS nurse_fee_amount
    FROM m GROUP BY order_item_id
), it AS (
    SELECT i.*, w.* EXCLUDE (order_item_id) FROM wp_woocommerce_order_items i LEFT JOIN w ON w.order_item_id = i.order_item_id
), per_order AS (
    SELECT order_id,
        CAST(sum(TRY_CAST(cost AS DECIMAL(18,2))) FILTER (WHERE order_item_type = 'shipping') AS DECIMAL(18,2)) AS shipping_cost,
        CAST(sum(TRY_CAST(total_tax AS DECIMAL(18,2))) FILTER (WHERE order_item_type = 'shipping') AS DECIMAL(18,2)) AS shipping_tax,
        CAST(sum(TRY_CAST(nurse_fee_amount AS DECIMAL(18,2))) FILTER (WHERE order_item_type = 'fee') AS DECIMAL(18,2)) AS nurse_fee
    FROM it GROUP BY order_id
), codes AS (
    SELECT DISTINCT order_id, order_item_name AS coupon_code FROM it WHERE order_item_type = 'coupon'
), items AS (
    SELECT l.order_id, l.order_item_id, c.coupon_code, l.order_item_name AS item_name,
           TRY_CAST(TRY_CAST(l.product_id AS DECIMAL(38,0)) AS BIGINT) AS product_id,
           TRY_CAST(TRY_CAST(l.variation_id AS DECIMAL(38,0)) AS BIGINT) AS variation_id,
           TRY_CAST(l.qty AS DECIMAL(18,2)) AS qty, TRY_CAST(l.line_subtotal AS DECIMAL(18,2)) AS line_subtotal,
           TRY_CAST(l.line_total AS DECIMAL(18,2)) AS line_total, TRY_CAST(l.total_tax AS DECIMAL(18,2)) AS total_tax,
           po.shipping_cost, po.shipping_tax, po.nurse_fee
    FROM it l LEFT JOIN per_order po ON po.order_id = l.order_id LEFT JOIN codes c ON c.order_id = l.order_id
    WHERE l.order_item_type = 'line_item'
), om AS (
    SELECT * FROM wp_postmeta
    WHERE starts_with(meta_key, '_billing_') OR starts_with(meta_key, '_shipping_') OR starts_with(meta_key, '_name_')
       OR starts_with(meta_key, '_order_') OR starts_with(meta_key, '_payment') OR starts_with(meta_key, '_paid')
       OR starts_with(meta_key, '_refund') OR contains(meta_key, '_customer_user')
), ow AS (
    SELECT post_id,
        arg_max_null(meta_value, meta_id) FILTER (WHERE meta_key = '_billing_first_name') AS billing_first_name,
        arg_max_null(meta_value, meta_id) FILTER (WHERE meta_key = '_billing_last_name') AS billing_last_name,
        arg_max_null(meta_value, meta_id) FILTER (WHERE meta_key = '_billing_email') AS billing_email,
        arg_max_null(meta_value, meta_id) FILTER (WHERE meta_key = '_billing_phone') AS billing_phone,
        arg_max_null(meta_value, meta_id) FILTER (WHERE meta_key = '_billing_company') AS billing_company,
        arg_max_null(meta_value, meta_id) FILTER (WHERE meta_key = '_shipping_first_name') AS shipping_first_name,
        arg_max_null(meta_value, meta_id) FILTER (WHERE meta_key = '_shipping_last_name') AS shipping_last_name,
        arg_max_null(meta_value, meta_id) FILTER (WHERE meta_key = '_shipping_company') AS shipping_company,
        arg_max_null(meta_value, meta_id) FILTER (WHERE meta_key = '_shipping_address_1') AS shipping_address_1,
        arg_max_null(meta_value, meta_id) FILTER (WHERE meta_key = '_shipping_city') AS shipping_city,
        arg_max_null(meta_value, meta_id) FILTER (WHERE meta_key = '_customer_user') AS customer_user,
        arg_max_null(meta_value, meta_id) FILTER (WHERE meta_key = '_payment_method') AS payment_method,
        arg_max_null(meta_value, meta_id) FILTER (WHERE meta_key = '_paid_date') AS paid_date,
        arg_max_null(meta_value, meta_id) FILTER (WHERE meta_key = '_order_currency') AS order_currency,
        arg_max_null(meta_value, meta_id) FILTER (WHERE meta_key = '_order_shipping') AS order_shipping,
        arg_max_null(meta_value, meta_id) FILTER (WHERE meta_key = '_order_shipping_tax') AS order_shipping_tax,
        arg_max_null(meta_value, meta_id) FILTER (WHERE meta_key = '_refund_amount') AS refund_amount,
        arg_max_null(meta_value, meta_id) FILTER (WHERE meta_key = '_refund_reason') AS refund_reason
    FROM om GROUP BY post_id
), orders AS (
    SELECT p.ID AS order_id, p.post_type, p.post_parent, p.post_date AS created_at, p.post_modified AS updated_at,
           p.post_status AS status, p.post_excerpt AS customer_note, w.billing_first_name, w.billing_last_name, w.billing_email, w.billing_phone, w.billing_company, w.shipping_first_name, w.shipping_last_name, w.shipping_company, w.shipping_address_1, w.shipping_city, w.customer_user, w.payment_method, w.paid_date, w.order_currency, w.order_shipping, w.order_shipping_tax, w.refund_amount, w.refund_reason
    FROM wp_posts p JOIN ow w ON w.post_id = p.ID
    WHERE contains(p.post_type, 'shop_order')
), cm AS (
    SELECT * FROM wp_postmeta
    WHERE meta_key IN ('discount_type', 'coupon_amount')
      AND NOT (starts_with(meta_key, '_edit') OR starts_with(meta_key, '_wp_') OR starts_with(meta_key, '_maybe_used_by_'))
), cw AS (
    SELECT post_id,
        CASE WHEN count(*) FILTER (WHERE meta_key = 'discount_type') = 1 THEN any_value(meta_value) FILTER (WHERE meta_key = 'discount_type') END AS discount_type,
        CASE WHEN count(*) FILTER (WHERE meta_key = 'coupon_amount') = 1 THEN any_value(meta_value) FILTER (WHERE meta_key = 'coupon_amount') END AS coupon_amount
    FROM cm GROUP BY post_id
), coupons AS (
    SELECT p.ID AS coupon_id, p.post_title AS coupon_code, p.post_date, cw.discount_type,
           TRY_CAST(cw.coupon_amount AS DECIMAL(18,2)) AS coupon_amount,
           CAST(CASE WHEN cw.discount_type = 'percent' THEN TRY_CAST(cw.coupon_amount AS DECIMAL(18,2)) / 100 ELSE 0 END AS DECIMAL(9,4)) AS discount_rate,
           CAST(CASE WHEN cw.discount_type = 'fixed_cart' THEN TRY_CAST(cw.coupon_amount AS DECIMAL(18,2)) ELSE 0 END AS DECIMAL(18,2)) AS fixed_amount
    FROM wp_posts p LEFT JOIN cw ON cw.post_id = p.ID
    WHERE p.post_type = 'shop_coupon' AND p.post_status = 'publish'
), terms AS (
    SELECT coupon_code, arg_max_null(discount_rate, (post_date, coupon_id)) AS discount_rate,
           arg_max_null(fixed_amount, (post_date, coupon_id)) AS fixed_amount
    FROM coupons WHERE coupon_code IS NOT NULL GROUP BY coupon_code
), x AS (
    SELECT i.*, o.created_at, o.status, o.billing_phone,
           coalesce(i.shipping_cost, 0) + coalesce(i.shipping_tax, 0) AS ship,
           coalesce(t.discount_rate, 0) * coalesce(i.line_subtotal, 0) + coalesce(t.fixed_amount, 0) AS disc,
           coalesce(contains(lower(o.billing_first_name), 'test'), false) OR coalesce(contains(lower(o.billing_last_name), 'test'), false)
           OR coalesce(contains(lower(o.shipping_first_name), 'test'), false) OR coalesce(contains(lower(o.shipping_last_name), 'test'), false)
           OR coalesce(contains(lower(o.billing_email), 'test'), false)
           OR coalesce(contains(lower(o.billing_company), 'avenca') OR contains(lower(o.billing_company), 'test'), false)
           OR coalesce(contains(lower(o.shipping_company), 'avenca') OR contains(lower(o.shipping_company), 'test'), false)
           OR coalesce(contains(lower(o.billing_company), 'abcd'), false) AS internal
    FROM items i JOIN orders o ON o.order_id = i.order_id AND o.post_type = 'shop_order'
    LEFT JOIN terms t ON t.coupon_code = i.coupon_code
), ledger AS (
    SELECT 'W' || CAST(order_id AS VARCHAR) AS order_id, order_item_id, coupon_code, created_at AS create_date,
           status AS order_status,
           CASE WHEN contains(status, 'completed') OR contains(status, 'tele-pending') OR contains(status, 'customer-testing')
                     OR contains(status, 'outfordelivery') OR contains(status, 'lab-testing') THEN 'Cares Actual'
                WHEN contains(status, 'failed') OR contains(status, 'cancelled') OR contains(status, 'refunded')
                     OR contains(status, 'cod-rejected') OR contains(status, 'processing') OR contains(status, 'pending')
                     OR contains(status, 'on-hold') THEN 'Cares Adjustment'
                WHEN contains(status, 'auto-draft') OR contains(status, 'trash') THEN 'None Adjustment' END AS type_report,
           CASE WHEN contains(status, 'outfordelivery') OR contains(status, 'processing') THEN 'Pending'
                WHEN contains(status, 'completed') OR contains(status, 'tele-pending') OR contains(status, 'customer-testing') THEN 'Show'
           END AS delivery_status,
           product_id, item_name,
           CASE WHEN contains(CAST(product_id AS VARCHAR), '163') THEN '684_' ELSE '744_' END || CAST(product_id AS VARCHAR) AS item_sku,
           qty AS item_quantity,
           CAST(CASE WHEN qty <> 0 THEN CAST(line_subtotal AS DECIMAL(38,10)) / qty END AS DECIMAL(18,2)) AS item_unit_price,
           line_subtotal AS item_subtotal, CAST(ship AS DECIMAL(18,2)) AS shipping_total, CAST(disc AS DECIMAL(18,2)) AS discount_total,
           CAST(ship + coalesce(line_subtotal, 0) + coalesce(nurse_fee, 0) + coalesce(total_tax, 0) - disc AS DECIMAL(18,2)) AS order_total,
           billing_phone
    FROM x WHERE NOT internal
), item_once AS (
    SELECT DISTINCT order_item_id, product_id, order_id, create_date, item_quantity, item_subtotal
    FROM ledger WHERE type_report = 'Cares Actual'
)
SELECT product_id, CAST(date_trunc('month', create_date) AS DATE) AS month,
       CAST(coalesce(sum(item_quantity), 0) AS DECIMAL(38,2)) AS quantity, count(DISTINCT order_id) AS orders,
       CAST(coalesce(sum(item_subtotal), 0) AS DECIMAL(38,2)) AS line_revenue
FROM item_once GROUP BY ALL
