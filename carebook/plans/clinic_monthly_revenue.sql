-- Booking revenue, bookings and patients per clinic and month from Actual ledger rows.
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
    SELECT r.id AS appointment_id, r.patient_id, r.clinic_id, cc.cluster_id, r.created_at,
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
), ledger AS (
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
       agents.agent_id, travel.travel_fee
FROM facts f
LEFT JOIN fees ON fees.appointment_id = f.appointment_id
LEFT JOIN agents ON agents.appointment_id = f.appointment_id
LEFT JOIN travel ON travel.appointment_id = f.appointment_id
LEFT JOIN items it ON it.appointment_id = f.appointment_id
), actual AS (
    SELECT *, CAST(date_trunc('month', create_date) AS DATE) AS month FROM ledger WHERE ends_with(type_report, 'Actual')
), per_order AS (
    SELECT clinic_id, month, order_id, max(order_total) AS order_total FROM actual GROUP BY ALL
), rev AS (
    SELECT clinic_id, month, CAST(coalesce(sum(order_total), 0) AS DECIMAL(38,2)) AS revenue FROM per_order GROUP BY ALL
), lines AS (
    SELECT clinic_id, month, count(DISTINCT order_id) AS bookings, count(DISTINCT patient_id) AS patients,
           CAST(coalesce(sum(item_subtotal), 0) AS DECIMAL(38,2)) AS item_revenue
    FROM actual GROUP BY ALL
)
SELECT l.clinic_id, l.month, l.bookings, l.patients, r.revenue, l.item_revenue
FROM lines l JOIN rev r ON r.clinic_id IS NOT DISTINCT FROM l.clinic_id AND r.month IS NOT DISTINCT FROM l.month
