-- Monthly booking measures on Appointment Actual rows of the combined ledger.
WITH bl AS (
    WITH ranked AS (
        SELECT data_id, id, created_by,
               CASE WHEN json_valid(data_changed) THEN data_changed END AS j,
               row_number() OVER (PARTITION BY data_id ORDER BY id DESC) AS rn
        FROM event_logs
        WHERE table_name = 'appointments' AND contains(sub_action, 'changed_status')
    ), last_event AS (
        SELECT data_id, id AS event_id, created_by, json_extract_string(j, '$.status.original') AS original
        FROM ranked WHERE rn = 1
    ), s AS (
        SELECT a.*, e.event_id, e.original, coalesce(contains(u.type, 'patient'), false) AS is_patient
        FROM appointments a
        LEFT JOIN last_event e ON e.data_id = a.id
        LEFT JOIN users u ON u.id = e.created_by
        WHERE a.requester IS NOT NULL AND NOT contains(lower(a.requester), 'demo')
          AND NOT coalesce(regexp_matches(lower(a.symptom), 'demo|test booking|avenca.*test', 's'), false)
    ), r AS (
        SELECT *,
            CASE
                WHEN status = 'approve' THEN 'Confirmed'
                WHEN status IN ('request', 'on-hold') THEN 'Unconfirmed'
                WHEN status = 'reject' AND event_id IS NOT NULL AND original IN ('request', 'on-hold')
                    THEN CASE WHEN is_patient THEN 'Patient cancelled (before confirmed)' ELSE 'Doctor rejected' END
                WHEN status = 'reject' AND event_id IS NOT NULL AND original = 'approve'
                    THEN CASE WHEN is_patient THEN 'Patient cancelled (after confirmed)' ELSE 'Doctor cancelled' END
                WHEN status = 'reject' THEN 'Doctor rejected'
                ELSE status
            END AS rs
        FROM s
    ), facts AS (
        SELECT r.id AS appointment_id, r.patient_id, r.clinic_id, cc.cluster_id, r.created_at, r.doctor_id,
               CASE WHEN starts_with(rs, 'Patient cancelled') AND coalesce(contains(r.memo, 'auto_rejected'), false)
                    THEN 'Auto rejected' ELSE rs END AS request_status
        FROM r
        LEFT JOIN (SELECT DISTINCT clinic_id, cluster_id FROM cluster_clinic_relationship) cc ON cc.clinic_id = r.clinic_id
    ), fees AS (
        SELECT i.appointment_id,
               sum(i.amount) FILTER (WHERE i.type = 'appointment') AS original_fee,
               coalesce(sum(i.amount) FILTER (WHERE i.type = 'extra_apt'), 0) AS extra_requested
        FROM invoices i JOIN appointments a ON a.id = i.appointment_id
        WHERE i.type <> 'cares-order' GROUP BY i.appointment_id
    ), agents AS (
        SELECT e.data_id AS appointment_id, arg_min_null(e.created_by, e.id) AS agent_id
        FROM event_logs e
        JOIN appointments a ON a.id = e.data_id
        LEFT JOIN patients p ON p.id = a.patient_id
        WHERE e.table_name = 'appointments' AND e.action IN ('created', 'mpp_created')
          AND NOT coalesce(contains(lower(p.display_name), 'test') OR contains(lower(p.display_name), 'demo'), false)
          AND NOT coalesce(contains(lower(p.address), 'test') OR contains(lower(p.address), 'demo'), false)
        GROUP BY e.data_id
    ), tj AS (
        SELECT id, CASE WHEN json_valid(patient_address) THEN patient_address END AS d FROM appointments
    ), travel AS (
        SELECT id AS appointment_id, TRY_CAST(json_extract_string(d, '$.fee_home_visit') AS DECIMAL(18,2)) AS travel_fee
        FROM tj WHERE json_extract_string(d, '$.fee_home_visit') IS NOT NULL
    ), ij AS (
        SELECT *, CASE WHEN json_valid(item_detail) THEN item_detail END AS d FROM invoices
        WHERE type IN ('appointment', 'extra_apt')
    ), arr AS (
        SELECT *,
            CASE WHEN json_type(d, '$.items.services') = 'ARRAY' THEN json_extract(d, '$.items.services[*]')
                 WHEN json_type(d, '$.items.sale_services') = 'ARRAY' THEN json_extract(d, '$.items.sale_services[*]')
                 WHEN json_type(d, '$.items.services.extra') = 'OBJECT' THEN
                    [json_object('id', 0, 'name', json_extract(d, '$.items.services.extra.name'),
                                 'price', json_extract(d, '$.items.services.extra.price'), 'quantity', 1)]
            END AS items
        FROM ij
    ), it AS (
        SELECT id AS invoice_id, appointment_id, payment_method,
               unnest(items) AS e, unnest(generate_series(0, len(items) - 1)) AS pos
        FROM arr WHERE len(items) > 0
    ), items AS (
        SELECT invoice_id, appointment_id, payment_method,
               TRY_CAST(TRY_CAST(json_extract_string(e, '$.id') AS DECIMAL(38,0)) AS BIGINT) AS item_id,
               json_extract_string(e, '$.name') AS item_name,
               TRY_CAST(json_extract_string(e, '$.price') AS DECIMAL(18,2)) AS price,
               TRY_CAST(json_extract_string(e, '$.quantity') AS DECIMAL(18,2)) AS quantity,
               CAST(row_number() OVER (PARTITION BY appointment_id ORDER BY invoice_id, pos) - 1 AS INTEGER) AS line_no
        FROM it
    )
    SELECT 'A' || CAST(f.appointment_id AS VARCHAR) AS order_id, it.line_no, f.appointment_id, f.patient_id, f.clinic_id,
           f.cluster_id, f.created_at AS create_date, f.request_status,
           CASE WHEN NOT coalesce(f.cluster_id = 299, false) THEN 'Appointment'
                WHEN f.clinic_id = 615 THEN 'None'
                WHEN f.clinic_id IN (684, 744, 760, 761) THEN 'Cares' END
           || CASE WHEN coalesce(contains(f.request_status, 'Confirmed') OR contains(f.request_status, 'Auto rejected'), false)
                   THEN ' Actual' ELSE ' Adjustment' END AS type_report,
           CASE WHEN it.payment_method IS NULL THEN 'At Clinic'
                WHEN it.payment_method = 'momo' THEN 'Momo'
                WHEN it.payment_method = 'internet_banking' OR starts_with(it.payment_method, 'zalopay') THEN 'Zalopay'
                WHEN starts_with(it.payment_method, 'onepay') THEN 'Onepay'
                WHEN it.payment_method = 'local_banking' THEN 'Bank Transfer'
                WHEN it.payment_method = 'mpp_guaranteed' THEN 'MPP'
                WHEN it.payment_method = 'free_paid' THEN 'Free'
                ELSE it.payment_method END AS payment_method,
           it.item_id, it.item_name, CAST(f.clinic_id AS VARCHAR) || '_' || CAST(it.item_id AS VARCHAR) AS item_sku,
           it.price AS item_unit_price, it.quantity AS item_quantity,
           CAST(it.price * it.quantity AS DECIMAL(18,2)) AS item_subtotal,
           CAST(coalesce(fees.original_fee, 0) + coalesce(fees.extra_requested, 0) AS DECIMAL(18,2)) AS order_total,
           agents.agent_id, travel.travel_fee, f.doctor_id
    FROM facts f
    LEFT JOIN fees ON fees.appointment_id = f.appointment_id
    LEFT JOIN agents ON agents.appointment_id = f.appointment_id
    LEFT JOIN travel ON travel.appointment_id = f.appointment_id
    LEFT JOIN items it ON it.appointment_id = f.appointment_id
), sl AS (
    WITH m AS (
        SELECT * FROM wp_woocommerce_order_itemmeta
        WHERE NOT (contains(lower(meta_key), '-') OR contains(lower(meta_key), '₫') OR contains(lower(meta_key), 'mặt hàng'))
    ), w AS (
        SELECT order_item_id,
            arg_min_null(meta_value, meta_id) FILTER (WHERE meta_key = '_product_id') AS product_id,
            arg_min_null(meta_value, meta_id) FILTER (WHERE meta_key = '_variation_id') AS variation_id,
            arg_min_null(meta_value, meta_id) FILTER (WHERE meta_key = '_qty') AS qty,
            arg_min_null(meta_value, meta_id) FILTER (WHERE meta_key = '_line_subtotal') AS line_subtotal,
            arg_min_null(meta_value, meta_id) FILTER (WHERE meta_key = '_line_total') AS line_total,
            arg_min_null(meta_value, meta_id) FILTER (WHERE meta_key = 'total_tax') AS total_tax,
            arg_min_null(meta_value, meta_id) FILTER (WHERE meta_key = 'cost') AS cost,
            arg_min_null(meta_value, meta_id) FILTER (WHERE meta_key = '_nurse_fee_amount') AS nurse_fee_amount
        FROM m GROUP BY order_item_id
    ), it AS (
        SELECT i.*, w.* EXCLUDE (order_item_id) FROM wp_woocommerce_order_items i LEFT JOIN w ON w.order_item_id = i.order_item_id
    ), per_order AS (
        SELECT order_id,
            CAST(sum(TRY_CAST(cost AS DECIMAL(18,2))) FILTER (WHERE order_item_type = 'shipping') AS DECIMAL(18,2)) AS shipping_cost,
            CAST(sum(TRY_CAST(total_tax AS DECIMAL(18,2))) FILTER (WHERE order_item_type = 'shipping') AS DECIMAL(18,2)) AS shipping_tax,
            CAST(sum(TRY_CAST(nurse_fee_amount AS DECIMAL(18,2))) FILTER (WHERE order_item_type = 'fee') AS DECIMAL(18,2)) AS nurse_fee
        FROM it GROUP BY order_id
    ), codes AS (
        SELECT DISTINCT order_id, order_item_name AS coupon_code FROM it WHERE order_item_type = 'coupon'
    ), items AS (
        SELECT l.order_id, l.order_item_id, c.coupon_code, l.order_item_name AS item_name,
               TRY_CAST(TRY_CAST(l.product_id AS DECIMAL(38,0)) AS BIGINT) AS product_id,
               TRY_CAST(TRY_CAST(l.variation_id AS DECIMAL(38,0)) AS BIGINT) AS variation_id,
               TRY_CAST(l.qty AS DECIMAL(18,2)) AS qty, TRY_CAST(l.line_subtotal AS DECIMAL(18,2)) AS line_subtotal,
               TRY_CAST(l.line_total AS DECIMAL(18,2)) AS line_total, TRY_CAST(l.total_tax AS DECIMAL(18,2)) AS total_tax,
               po.shipping_cost, po.shipping_tax, po.nurse_fee
        FROM it l LEFT JOIN per_order po ON po.order_id = l.order_id LEFT JOIN codes c ON c.order_id = l.order_id
        WHERE l.order_item_type = 'line_item'
    ), om AS (
        SELECT * FROM wp_postmeta
        WHERE starts_with(meta_key, '_billing_') OR starts_with(meta_key, '_shipping_') OR starts_with(meta_key, '_name_')
           OR starts_with(meta_key, '_order_') OR starts_with(meta_key, '_payment') OR starts_with(meta_key, '_paid')
           OR starts_with(meta_key, '_refund') OR contains(meta_key, '_customer_user')
    ), ow AS (
        SELECT post_id,
            arg_max_null(meta_value, meta_id) FILTER (WHERE meta_key = '_billing_first_name') AS billing_first_name,
            arg_max_null(meta_value, meta_id) FILTER (WHERE meta_key = '_billing_last_name') AS billing_last_name,
            arg_max_null(meta_value, meta_id) FILTER (WHERE meta_key = '_billing_email') AS billing_email,
            arg_max_null(meta_value, meta_id) FILTER (WHERE meta_key = '_billing_phone') AS billing_phone,
            arg_max_null(meta_value, meta_id) FILTER (WHERE meta_key = '_billing_company') AS billing_company,
            arg_max_null(meta_value, meta_id) FILTER (WHERE meta_key = '_shipping_first_name') AS shipping_first_name,
            arg_max_null(meta_value, meta_id) FILTER (WHERE meta_key = '_shipping_last_name') AS shipping_last_name,
            arg_max_null(meta_value, meta_id) FILTER (WHERE meta_key = '_shipping_company') AS shipping_company,
            arg_max_null(meta_value, meta_id) FILTER (WHERE meta_key = '_shipping_address_1') AS shipping_address_1,
            arg_max_null(meta_value, meta_id) FILTER (WHERE meta_key = '_shipping_city') AS shipping_city,
            arg_max_null(meta_value, meta_id) FILTER (WHERE meta_key = '_customer_user') AS customer_user,
            arg_max_null(meta_value, meta_id) FILTER (WHERE meta_key = '_payment_method') AS payment_method,
            arg_max_null(meta_value, meta_id) FILTER (WHERE meta_key = '_paid_date') AS paid_date,
            arg_max_null(meta_value, meta_id) FILTER (WHERE meta_key = '_order_currency') AS order_currency,
            arg_max_null(meta_value, meta_id) FILTER (WHERE meta_key = '_order_shipping') AS order_shipping,
            arg_max_null(meta_value, meta_id) FILTER (WHERE meta_key = '_order_shipping_tax') AS order_shipping_tax,
            arg_max_null(meta_value, meta_id) FILTER (WHERE meta_key = '_refund_amount') AS refund_amount,
            arg_max_null(meta_value, meta_id) FILTER (WHERE meta_key = '_refund_reason') AS refund_reason
        FROM om GROUP BY post_id
    ), orders AS (
        SELECT p.ID AS order_id, p.post_type, p.post_parent, p.post_date AS created_at, p.post_modified AS updated_at,
               p.post_status AS status, p.post_excerpt AS customer_note, w.billing_first_name, w.billing_last_name, w.billing_email, w.billing_phone, w.billing_company, w.shipping_first_name, w.shipping_last_name, w.shipping_company, w.shipping_address_1, w.shipping_city, w.customer_user, w.payment_method, w.paid_date, w.order_currency, w.order_shipping, w.order_shipping_tax, w.refund_amount, w.refund_reason
        FROM wp_posts p JOIN ow w ON w.post_id = p.ID
        WHERE contains(p.post_type, 'shop_order')
    ), cm AS (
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
    ), terms AS (
        SELECT coupon_code, arg_max_null(discount_rate, (post_date, coupon_id)) AS discount_rate,
               arg_max_null(fixed_amount, (post_date, coupon_id)) AS fixed_amount
        FROM coupons WHERE coupon_code IS NOT NULL GROUP BY coupon_code
    ), x AS (
        SELECT i.*, o.created_at, o.status, o.billing_phone,
               coalesce(i.shipping_cost, 0) + coalesce(i.shipping_tax, 0) AS ship,
               coalesce(t.discount_rate, 0) * coalesce(i.line_subtotal, 0) + coalesce(t.fixed_amount, 0) AS disc,
               coalesce(contains(lower(o.billing_first_name), 'test'), false) OR coalesce(contains(lower(o.billing_last_name), 'test'), false)
               OR coalesce(contains(lower(o.shipping_first_name), 'test'), false) OR coalesce(contains(lower(o.shipping_last_name), 'test'), false)
               OR coalesce(contains(lower(o.billing_email), 'test'), false)
               OR coalesce(contains(lower(o.billing_company), 'avenca') OR contains(lower(o.billing_company), 'test'), false)
               OR coalesce(contains(lower(o.shipping_company), 'avenca') OR contains(lower(o.shipping_company), 'test'), false)
               OR coalesce(contains(lower(o.billing_company), 'abcd'), false) AS internal
        FROM items i JOIN orders o ON o.order_id = i.order_id AND o.post_type = 'shop_order'
        LEFT JOIN terms t ON t.coupon_code = i.coupon_code
    ), ledger AS (
        SELECT 'W' || CAST(order_id AS VARCHAR) AS order_id, order_item_id, coupon_code, created_at AS create_date,
               status AS order_status,
               CASE WHEN contains(status, 'completed') OR contains(status, 'tele-pending') OR contains(status, 'customer-testing')
                         OR contains(status, 'outfordelivery') OR contains(status, 'lab-testing') THEN 'Cares Actual'
                    WHEN contains(status, 'failed') OR contains(status, 'cancelled') OR contains(status, 'refunded')
                         OR contains(status, 'cod-rejected') OR contains(status, 'processing') OR contains(status, 'pending')
                         OR contains(status, 'on-hold') THEN 'Cares Adjustment'
                    WHEN contains(status, 'auto-draft') OR contains(status, 'trash') THEN 'None Adjustment' END AS type_report,
               CASE WHEN contains(status, 'outfordelivery') OR contains(status, 'processing') THEN 'Pending'
                    WHEN contains(status, 'completed') OR contains(status, 'tele-pending') OR contains(status, 'customer-testing') THEN 'Show'
               END AS delivery_status,
               product_id, item_name,
               CASE WHEN contains(CAST(product_id AS VARCHAR), '163') THEN '684_' ELSE '744_' END || CAST(product_id AS VARCHAR) AS item_sku,
               qty AS item_quantity,
               CAST(CASE WHEN qty <> 0 THEN CAST(line_subtotal AS DECIMAL(38,10)) / qty END AS DECIMAL(18,2)) AS item_unit_price,
               line_subtotal AS item_subtotal, CAST(ship AS DECIMAL(18,2)) AS shipping_total, CAST(disc AS DECIMAL(18,2)) AS discount_total,
               CAST(ship + coalesce(line_subtotal, 0) + coalesce(nurse_fee, 0) + coalesce(total_tax, 0) - disc AS DECIMAL(18,2)) AS order_total,
               billing_phone
        FROM x WHERE NOT internal
    )
    SELECT * FROM ledger
), shop_keyed AS (
    SELECT *, regexp_extract(regexp_replace(billing_phone, '[\s.\-()\[\]]', '', 'g'), '[0-9]{9,}', 0) AS digits,
           CASE WHEN digits = '' OR digits IS NULL THEN NULL
                WHEN length(digits) <= 10 OR starts_with(digits, '0') THEN '84'
                WHEN starts_with(digits, '1') THEN '1' ELSE left(digits, 2) END AS code,
           CASE WHEN code IS NULL THEN NULL
                ELSE '(+' || code || ')' || CASE WHEN starts_with(digits, '0') THEN substr(digits, 2)
                                                 WHEN starts_with(digits, code) THEN substr(digits, length(code) + 1)
                                                 ELSE digits END END AS phone_key
    FROM sl
), lines AS (
    SELECT order_id, coalesce(CAST(line_no AS VARCHAR), '') || ':' || coalesce(CAST(cluster_id AS VARCHAR), '') AS line_key,
           'Booking' AS source, CAST(patient_id AS VARCHAR) AS customer_id, create_date, type_report, clinic_id, doctor_id,
           item_name, item_quantity, item_subtotal, order_total, line_no, CAST(NULL AS BIGINT) AS order_item_id
    FROM bl
    UNION ALL
    SELECT order_id, CAST(order_item_id AS VARCHAR) || ':' || coalesce(coupon_code, ''), 'Shop', phone_key, create_date,
           type_report, NULL, NULL, item_name, item_quantity, item_subtotal, order_total, NULL, order_item_id
    FROM shop_keyed
), combined AS (
    SELECT order_id, line_key, source, customer_id, create_date, type_report, clinic_id, doctor_id, item_name,
           item_quantity, item_subtotal, order_total,
           CAST(rn = 1 AS INTEGER) AS new_user, CAST(rn > 1 AS INTEGER) AS repeat_user
    FROM (SELECT *, row_number() OVER (PARTITION BY coalesce(customer_id, chr(0) || source)
                                       ORDER BY create_date, order_id, line_no NULLS FIRST, order_item_id NULLS FIRST, line_key) AS rn
          FROM lines)
), rows AS (
    SELECT *, CAST(date_trunc('month', create_date) AS DATE) AS month FROM combined WHERE type_report = 'Appointment Actual'
), cal AS (
    SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM rows
), base AS (
    SELECT month, count(DISTINCT customer_id) AS customers, count(DISTINCT order_id) AS bookings FROM rows GROUP BY month
), act AS (
    SELECT DISTINCT customer_id, month FROM rows WHERE customer_id IS NOT NULL
), firsts AS (
    SELECT customer_id, min(month) AS first_month FROM act GROUP BY customer_id
), ret AS (
    SELECT a.month,
           count(*) FILTER (WHERE EXISTS (SELECT 1 FROM act b WHERE b.customer_id = a.customer_id AND b.month = a.month - INTERVAL 1 MONTH)) AS r1,
           count(*) FILTER (WHERE a.month > f.first_month) AS rany
    FROM act a JOIN firsts f USING (customer_id) GROUP BY a.month
)
SELECT cal.month, coalesce(customers, 0) AS customers, coalesce(bookings, 0) AS bookings,
       CAST(coalesce(bookings, 0) AS DOUBLE) / nullif(coalesce(customers, 0), 0) AS bookings_per_customer,
       coalesce(r1, 0) / nullif(coalesce(customers, 0), 0) AS returning_prev_month,
       coalesce(rany, 0) / nullif(coalesce(customers, 0), 0) AS returning_all_time
FROM cal LEFT JOIN base USING (month) LEFT JOIN ret USING (month)
