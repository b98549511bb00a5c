-- The reminder queue of every day of 2025, each order with the first day on which a run would queue it.
WITH flat AS ({flat_order_lines}
), grouped AS (
    SELECT *, lower(item_name) AS low,
        CASE WHEN contains(low, 'cương dương') THEN 'ED'
             WHEN contains(low, 'hormone panel for women') OR contains(low, 'nội tiết tố nữ giới') THEN 'Hormone Women'
             WHEN contains(low, 'std') THEN 'STD' WHEN contains(low, 'hiv') THEN 'HIV' WHEN contains(low, 'cov') THEN 'Covid'
             WHEN contains(low, 'dengue') OR contains(low, 'sốt xuất huyết') THEN 'Dengue' WHEN contains(low, 'birth') THEN 'Birth Control'
             ELSE 'Other' END AS item_group,
        CAST(CASE item_group WHEN 'ED' THEN 30 WHEN 'HIV' THEN 60 WHEN 'Covid' THEN 9999 WHEN 'Dengue' THEN 9999 WHEN 'Birth Control' THEN 60 ELSE 90 END AS INTEGER) AS threshold_days
    FROM flat WHERE customer_key IS NOT NULL
), days AS (
    SELECT CAST(unnest(generate_series(DATE '2025-01-01', DATE '2025-12-31', INTERVAL 1 DAY)) AS DATE) AS day
), latest AS (
    SELECT * FROM days JOIN grouped ON CAST(date_created AS DATE) <= day
    QUALIFY row_number() OVER (PARTITION BY day, customer_key ORDER BY date_created DESC, order_id, line_id) = 1
)
SELECT order_id, customer_key, billing_first_name AS first_name, billing_last_name AS last_name, CAST(date_created AS DATE) AS order_date,
       item_name, item_group, threshold_days, min(day) AS queued_on
FROM latest WHERE date_diff('day', CAST(date_created AS DATE), day) > threshold_days GROUP BY ALL
