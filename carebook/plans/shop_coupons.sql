-- Terms of published coupons: discount rate or fixed amount.
WITH _ AS (SELECT 1), cm AS (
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
)
SELECT coupon_id, coupon_code, discount_type, coupon_amount, discount_rate, fixed_amount FROM coupons
