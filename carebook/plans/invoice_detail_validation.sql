-- Verdict per invoice on its item_detail payload; amount check for parsed appointment invoices.
WITH j AS (
    SELECT *, CASE WHEN json_valid(item_detail) THEN item_detail END AS d FROM invoices
), arr AS (
    SELECT *,
        CASE WHEN json_type(d, '$.items.services') = 'ARRAY' THEN json_extract(d, '$.items.services[*]')
             WHEN json_type(d, '$.items.sale_services') = 'ARRAY' THEN json_extract(d, '$.items.sale_services[*]')
             WHEN json_type(d, '$.items.services.extra') = 'OBJECT' THEN
                [json_object('id', 0, 'name', json_extract(d, '$.items.services.extra.name'),
                             'price', json_extract(d, '$.items.services.extra.price'), 'quantity', 1)]
        END AS items
    FROM j
), it AS (
    SELECT id, appointment_id, type, status, payment_method,
           unnest(items) AS e, unnest(generate_series(0, len(items) - 1)) AS pos
    FROM arr WHERE len(items) > 0
), v AS (
    SELECT *, TRY_CAST(json_extract_string(e, '$.price') AS DECIMAL(18,2)) AS price,
           TRY_CAST(json_extract_string(e, '$.quantity') AS DECIMAL(18,2)) AS quantity
    FROM it
), per AS (
    SELECT id, count(*) AS items, sum(CAST(price * quantity AS DECIMAL(18,2))) AS subtotal FROM v GROUP BY id
)
SELECT i.id AS invoice_id,
       CASE WHEN i.item_detail IS NULL OR (json_valid(i.item_detail) AND json_type(CASE WHEN json_valid(i.item_detail) THEN i.item_detail END) = 'NULL') THEN 'missing'
            WHEN NOT json_valid(i.item_detail) THEN 'malformed'
            WHEN coalesce(per.items, 0) = 0 THEN 'empty' ELSE 'ok' END AS verdict,
       coalesce(per.items, 0) AS items,
       CASE WHEN i.item_detail IS NOT NULL AND json_valid(i.item_detail) AND coalesce(per.items, 0) > 0
                 AND json_type(CASE WHEN json_valid(i.item_detail) THEN i.item_detail END) <> 'NULL' AND i.type = 'appointment'
            THEN coalesce(i.amount = per.subtotal, false) END AS amount_matches
FROM invoices i LEFT JOIN per ON per.id = i.id
