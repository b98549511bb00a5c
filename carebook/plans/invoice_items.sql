-- Service items of invoice item_detail JSON, one row per item.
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
)
SELECT id AS invoice_id, CAST(pos AS INTEGER) AS line_no, appointment_id,
       TRY_CAST(TRY_CAST(json_extract_string(e, '$.id') AS DECIMAL(38,0)) AS BIGINT) AS item_id,
       json_extract_string(e, '$.name') AS item_name, price, quantity,
       CAST(price * quantity AS DECIMAL(18,2)) AS subtotal,
       json_extract_string(e, '$.service_type') AS service_type,
       type AS invoice_type, status AS invoice_status, payment_method
FROM v
