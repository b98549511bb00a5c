-- Every meta row whose (entity, key) repeats, with copies and distinct values.
WITH pm AS (
    SELECT 'post' AS source, meta_id, post_id AS entity_id, meta_key, meta_value FROM wp_postmeta
    UNION ALL
    SELECT 'item', meta_id, order_item_id, meta_key, meta_value FROM wp_woocommerce_order_itemmeta
), g AS (
    SELECT source, entity_id, meta_key, count(*) AS copies,
           count(DISTINCT meta_value) + max(CASE WHEN meta_value IS NULL THEN 1 ELSE 0 END) AS distinct_values
    FROM pm GROUP BY ALL HAVING count(*) > 1
)
SELECT pm.source, pm.meta_id, pm.entity_id, pm.meta_key, pm.meta_value, g.copies, CAST(g.distinct_values AS BIGINT) AS distinct_values
FROM pm JOIN g ON g.source = pm.source AND g.entity_id = pm.entity_id AND g.meta_key = pm.meta_key
