-- The five most recently created shop orders.
SELECT ID AS order_id, post_date, post_status FROM wp_posts WHERE post_type = 'shop_order'
ORDER BY post_date DESC, ID DESC LIMIT 5
