-- Current order documents flattened to one row per line item, with internal flag and customer key.
WITH latest AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY date_modified DESC) AS rn FROM order_documents)
    WHERE rn = 1
), keyed AS (
    SELECT *,
        regexp_extract(regexp_replace(CAST(to_json(billing) AS VARCHAR), '[^0-9]', ' ', 'g'), '[0-9]{9,12}', 0) AS b_run,
        regexp_extract(regexp_replace(CAST(to_json(shipping) AS VARCHAR), '[^0-9]', ' ', 'g'), '[0-9]{9,12}', 0) AS s_run,
        CASE WHEN coalesce(b_run, '') <> '' THEN b_run WHEN coalesce(s_run, '') <> '' THEN s_run END AS run,
        CASE WHEN length(run) < 10 AND NOT starts_with(run, '0') THEN '84' || run ELSE run END AS padded,
        CASE WHEN regexp_matches(padded, '^(0|9|84)') THEN regexp_replace(padded, '^(0|9|84)', '(+84)')
             WHEN starts_with(padded, '44') THEN '(+44)' || substr(padded, 3)
             WHEN starts_with(padded, '19') THEN '(+19)' || substr(padded, 3) END AS phone_part
    FROM latest
), flat AS (
    SELECT k.id AS order_id, li.id AS line_id, k.date_created, k.status, li.product_id, li.name AS item_name,
           li.quantity, li.total AS line_total, k.billing.first_name AS billing_first_name,
           k.billing.last_name AS billing_last_name, k.billing.phone AS billing_phone,
           CASE WHEN coalesce(contains(lower(k.billing.first_name), 'test'), false)
                  OR coalesce(contains(lower(k.billing.last_name), 'test'), false)
                  OR coalesce(contains(lower(k.shipping.first_name), 'test'), false)
                  OR coalesce(contains(lower(k.shipping.last_name), 'test'), false)
                  OR coalesce(contains(lower(k.billing.email), 'test'), false)
                  OR coalesce(contains(k.billing.company, 'abcd'), false) THEN 'Yes' ELSE 'No' END AS internal,
           coalesce(k.phone_part, upper(trim(k.billing.last_name || ' ' || k.billing.first_name))) AS customer_key
    FROM keyed k, unnest(k.line_items) AS u(li)
), indexed AS (
    SELECT *, row_number() OVER (ORDER BY date_created, order_id, line_id) - 1 AS row_index FROM flat
)
SELECT * FROM indexed
