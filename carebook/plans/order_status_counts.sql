-- Frequency of each shop order status and each appointment status.
SELECT 'shop' AS source, post_status AS status, count(*) AS row_count FROM wp_posts WHERE post_type = 'shop_order' GROUP BY ALL
UNION ALL
SELECT 'booking', status, count(*) FROM appointments GROUP BY ALL
