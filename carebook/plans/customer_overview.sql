-- Bookings, shop orders and revenue per phone key across both businesses.
WITH ledger AS ({combined_ledger}
), numbers AS (
    SELECT id, regexp_extract(regexp_replace(phone_number, '[\s.\-()\[\]]', '', 'g'), '[0-9]{9,}', 0) AS digits,
           CASE WHEN length(digits) <= 10 OR starts_with(digits, '0') THEN '84' WHEN starts_with(digits, '1') THEN '1' ELSE left(digits, 2) END AS code
    FROM users
), accounts AS (
    SELECT CAST(p.id AS VARCHAR) AS customer_id, '(+' || code || ')' || CASE WHEN starts_with(digits, '0') THEN substr(digits, 2)
           WHEN starts_with(digits, code) THEN substr(digits, length(code) + 1) ELSE digits END AS phone_key
    FROM patients p JOIN numbers u ON u.id = p.user_id WHERE digits <> ''
), lines AS (
    SELECT l.*, CASE source WHEN 'Shop' THEN l.customer_id ELSE a.phone_key END AS phone_key
    FROM ledger l LEFT JOIN accounts a ON source = 'Booking' AND a.customer_id = l.customer_id WHERE contains(type_report, 'Actual')
), bookings AS (
    SELECT phone_key, count(*) AS bookings, sum(order_total) AS revenue, min(since) AS since
    FROM (SELECT phone_key, order_id, any_value(order_total) AS order_total, min(create_date) AS since FROM lines WHERE source = 'Booking' GROUP BY ALL) GROUP BY phone_key
), orders AS (
    SELECT phone_key, count(DISTINCT order_id) AS orders, sum(item_subtotal) AS revenue, min(since) AS since
    FROM (SELECT phone_key, order_id, split_part(line_key, ':', 1) AS item, any_value(item_subtotal) AS item_subtotal, min(create_date) AS since
          FROM lines WHERE source = 'Shop' GROUP BY ALL) GROUP BY phone_key
)
SELECT phone_key, coalesce(bookings, 0) AS bookings, coalesce(orders, 0) AS shop_orders, CAST(coalesce(b.revenue, 0) AS DECIMAL(38,2)) AS booking_revenue,
       CAST(coalesce(o.revenue, 0) AS DECIMAL(38,2)) AS shop_revenue, b.since AS first_booking, o.since AS first_shop_order,
       CASE WHEN o.since IS NULL OR b.since <= o.since THEN 'Booking' ELSE 'Shop' END AS first_source
FROM bookings b FULL JOIN orders o USING (phone_key) WHERE phone_key IS NOT NULL
