-- Phone numbers per source and calling code, with distinct phone keys.
WITH m AS (
    SELECT * FROM wp_postmeta
    WHERE starts_with(meta_key, '_billing_') OR starts_with(meta_key, '_shipping_') OR starts_with(meta_key, '_name_')
       OR starts_with(meta_key, '_order_') OR starts_with(meta_key, '_payment') OR starts_with(meta_key, '_paid')
       OR starts_with(meta_key, '_refund') OR contains(meta_key, '_customer_user')
), w AS (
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
    FROM m GROUP BY post_id
), orders AS (
    SELECT p.ID AS order_id, p.post_type, p.post_parent, p.post_date AS created_at, p.post_modified AS updated_at,
           p.post_status AS status, p.post_excerpt AS customer_note, w.billing_first_name, w.billing_last_name, w.billing_email, w.billing_phone, w.billing_company, w.shipping_first_name, w.shipping_last_name, w.shipping_company, w.shipping_address_1, w.shipping_city, w.customer_user, w.payment_method, w.paid_date, w.order_currency, w.order_shipping, w.order_shipping_tax, w.refund_amount, w.refund_reason
    FROM wp_posts p JOIN w ON w.post_id = p.ID
    WHERE contains(p.post_type, 'shop_order')
), phones AS (
    SELECT 'user' AS source, phone_number AS p FROM users
    UNION ALL
    SELECT 'billing', billing_phone FROM orders
), keyed AS (
    SELECT source, p, regexp_extract(regexp_replace(p, '[\s.\-()\[\]]', '', 'g'), '[0-9]{9,}', 0) AS digits,
           CASE WHEN digits = '' OR digits IS NULL THEN NULL
                WHEN length(digits) <= 10 OR starts_with(digits, '0') THEN '84'
                WHEN starts_with(digits, '1') THEN '1' ELSE left(digits, 2) END AS code,
           CASE WHEN code IS NULL THEN NULL
                ELSE '(+' || code || ')' || CASE WHEN starts_with(digits, '0') THEN substr(digits, 2)
                                                 WHEN starts_with(digits, code) THEN substr(digits, length(code) + 1)
                                                 ELSE digits END END AS phone_key
    FROM phones
)
SELECT source, CASE WHEN p IS NULL OR trim(p) = '' THEN 'null' ELSE coalesce(code, 'none') END AS calling_code,
       count(*) AS phones, count(DISTINCT phone_key) AS distinct_keys
FROM keyed GROUP BY ALL
