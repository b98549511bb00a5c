-- Product attributes pivoted from product meta; a key given twice for a product is NULL.
WITH p AS (
    SELECT * FROM wp_posts WHERE post_type IN ('product', 'product_variation')
), m AS (
    SELECT m.* FROM wp_postmeta m JOIN p ON p.ID = m.post_id
    WHERE (contains(meta_key, 'price') OR contains(meta_key, 'stock') OR contains(meta_key, 'tax') OR contains(meta_key, 'review') OR contains(meta_key, 'rating') OR contains(meta_key, 'attribute') OR contains(meta_key, 'name') OR contains(meta_key, 'sales')) AND NOT starts_with(meta_key, 'fb_')
), w AS (
    SELECT post_id,
        CASE WHEN count(*) FILTER (WHERE meta_key = '_regular_price') = 1 THEN any_value(meta_value) FILTER (WHERE meta_key = '_regular_price') END AS regular_price,
        CASE WHEN count(*) FILTER (WHERE meta_key = '_sale_price') = 1 THEN any_value(meta_value) FILTER (WHERE meta_key = '_sale_price') END AS sale_price,
        CASE WHEN count(*) FILTER (WHERE meta_key = '_stock') = 1 THEN any_value(meta_value) FILTER (WHERE meta_key = '_stock') END AS stock,
        CASE WHEN count(*) FILTER (WHERE meta_key = '_stock_status') = 1 THEN any_value(meta_value) FILTER (WHERE meta_key = '_stock_status') END AS stock_status,
        CASE WHEN count(*) FILTER (WHERE meta_key = '_tax_status') = 1 THEN any_value(meta_value) FILTER (WHERE meta_key = '_tax_status') END AS tax_status,
        CASE WHEN count(*) FILTER (WHERE meta_key = '_tax_class') = 1 THEN any_value(meta_value) FILTER (WHERE meta_key = '_tax_class') END AS tax_class,
        CASE WHEN count(*) FILTER (WHERE meta_key = '_wc_average_rating') = 1 THEN any_value(meta_value) FILTER (WHERE meta_key = '_wc_average_rating') END AS average_rating,
        CASE WHEN count(*) FILTER (WHERE meta_key = '_wc_review_count') = 1 THEN any_value(meta_value) FILTER (WHERE meta_key = '_wc_review_count') END AS review_count,
        CASE WHEN count(*) FILTER (WHERE meta_key = 'name_en') = 1 THEN any_value(meta_value) FILTER (WHERE meta_key = 'name_en') END AS name_en,
        CASE WHEN count(*) FILTER (WHERE meta_key = 'name_vi') = 1 THEN any_value(meta_value) FILTER (WHERE meta_key = 'name_vi') END AS name_vi,
        CASE WHEN count(*) FILTER (WHERE meta_key = 'total_sales') = 1 THEN any_value(meta_value) FILTER (WHERE meta_key = 'total_sales') END AS total_sales
    FROM m GROUP BY post_id
)
SELECT p.ID AS product_id, p.post_parent AS parent_id, p.post_type, p.post_status, p.post_title AS title,
       w.regular_price, w.sale_price, w.stock, w.stock_status, w.tax_status, w.tax_class, w.average_rating, w.review_count, w.name_en, w.name_vi, w.total_sales
FROM p JOIN w ON w.post_id = p.ID
