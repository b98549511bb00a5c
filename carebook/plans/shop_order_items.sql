-- Order line items with shipping, coupon codes (each distinct code once) and nurse fee.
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
)
SELECT * FROM items
