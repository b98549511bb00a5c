-- Delivery address of every shop order, from the customer's nearest order that has one.
WITH orders AS ({shop_orders}
), keyed AS (
    SELECT order_id, created_at, shipping_address_1 AS address, shipping_city AS city, regexp_matches(shipping_address_1, '\S') AS own,
           regexp_extract(regexp_replace(billing_phone, '[\s.\-()\[\]]', '', 'g'), '[0-9]{9,}', 0) AS digits,
           CASE WHEN length(digits) <= 10 OR starts_with(digits, '0') THEN '84' WHEN starts_with(digits, '1') THEN '1' ELSE left(digits, 2) END AS code,
           CASE WHEN digits <> '' THEN '(+' || code || ')' || CASE WHEN starts_with(digits, '0') THEN substr(digits, 2)
                WHEN starts_with(digits, code) THEN substr(digits, length(code) + 1) ELSE digits END END AS customer
    FROM orders WHERE post_type = 'shop_order'
), found AS (
    SELECT o.order_id, o.city AS own_city, o.own,
           CASE WHEN o.own THEN o.order_id ELSE coalesce(
               (SELECT p.order_id FROM keyed p WHERE p.customer = o.customer AND p.own AND (p.created_at, p.order_id) < (o.created_at, o.order_id)
                ORDER BY p.created_at DESC, p.order_id DESC LIMIT 1),
               (SELECT p.order_id FROM keyed p WHERE p.customer = o.customer AND p.own AND (p.created_at, p.order_id) > (o.created_at, o.order_id)
                ORDER BY p.created_at, p.order_id LIMIT 1)) END AS address_order_id
    FROM keyed o
)
SELECT f.order_id, address_order_id, k.address, CASE WHEN address_order_id IS NULL THEN own_city ELSE k.city END AS city
FROM found f LEFT JOIN keyed k ON k.order_id = f.address_order_id
