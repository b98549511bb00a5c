-- Gender of the customer of every sold shop order, from patients of the same name.
WITH ledger AS ({shop_ledger}
), meta AS (
    SELECT post_id, arg_max_null(meta_value, meta_id) FILTER (WHERE meta_key = '_billing_first_name') AS first_name,
           arg_max_null(meta_value, meta_id) FILTER (WHERE meta_key = '_billing_last_name') AS last_name
    FROM wp_postmeta GROUP BY post_id
), sold AS (
    SELECT DISTINCT order_id FROM ledger WHERE type_report = 'Cares Actual'
), named AS (
    SELECT order_id, regexp_replace(last_name || ' ' || first_name, '^\s+|\s+$', '', 'g') AS booked_for
    FROM sold JOIN meta ON 'W' || post_id = order_id
), people AS (
    SELECT id, gender, list_filter(regexp_split_to_array(display_name, '\s+'), lambda w: w <> '') AS words
    FROM patients WHERE gender IN (1, 2)
), list AS (
    SELECT words[1] || ' ' || words[-1] AS name, CASE arg_min(gender, id) WHEN 1 THEN 'Male' ELSE 'Female' END AS gender
    FROM people WHERE len(words) > 0 GROUP BY 1
)
SELECT order_id, booked_for, gender FROM named LEFT JOIN list ON name = booked_for
