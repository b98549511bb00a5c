-- Meta rows of product and variation posts whose kept (product, key) pair repeats.
WITH m AS (
    SELECT m.* FROM wp_postmeta m
    WHERE m.post_id IN (SELECT ID FROM wp_posts WHERE post_type IN ('product', 'product_variation'))
      AND (contains(meta_key, 'price') OR contains(meta_key, 'stock') OR contains(meta_key, 'tax')
           OR contains(meta_key, 'review') OR contains(meta_key, 'rating') OR contains(meta_key, 'attribute')
           OR contains(meta_key, 'name') OR contains(meta_key, 'sales'))
      AND NOT starts_with(meta_key, 'fb_')
), pairs AS (
    SELECT post_id, meta_key, count(*) AS copies FROM m GROUP BY ALL HAVING count(*) > 1
)
SELECT m.post_id AS product_id, m.meta_key, m.meta_id, m.meta_value, p.copies
FROM m JOIN pairs p USING (post_id, meta_key)
