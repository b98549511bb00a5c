-- Accounting sheet per appointment with month-first text dates, newest first.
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
)
, facts AS (
    SELECT r.id AS appointment_id, r.patient_id, trim(p.display_name) AS patient_name, p.user_id AS patient_user_id,
           r.clinic_id, c.name AS clinic_name, r.doctor_id, r.created_at, r.start_time, r.type,
           CAST(r.start_time AS DATE) AS schedule_date, strftime(r.start_time, '%H:%M:%S') AS schedule_time,
           CASE WHEN starts_with(rs, 'Patient cancelled') AND coalesce(contains(r.memo, 'auto_rejected'), false)
                THEN 'Auto rejected' ELSE rs END AS request_status,
           CASE WHEN r.status = 'approve' THEN
                CASE WHEN r.is_show = '1' THEN 'Show' WHEN r.is_show = '0' THEN 'No Show' ELSE 'Pending' END
           END AS show_status
    FROM r
    LEFT JOIN patients p ON p.id = r.patient_id
    LEFT JOIN clinics c ON c.id = r.clinic_id
)
, ri AS (
    SELECT i.*, CASE
               WHEN i.payment_method IS NULL THEN 'No info'
               WHEN i.payment_method = 'momo' THEN 'Momo'
               WHEN i.payment_method IN ('zalopay', 'zalopay_atm', 'zalopay_cc') THEN 'Zalopay'
               WHEN i.payment_method IN ('onepay', 'onepay_atm') THEN 'Onepay'
               WHEN i.payment_method IN ('bank_transfer', 'mpp_guaranteed', 'local_banking') THEN 'Bank transfer'
               WHEN i.payment_method = 'free_paid' THEN 'Free'
               WHEN i.payment_method = 'cash_on_delivery' THEN 'Cash'
               ELSE i.payment_method
           END AS label
    FROM invoices i JOIN appointments a ON a.id = i.appointment_id
    WHERE i.type <> 'cares-order'
), tx AS (
    SELECT appointment_id, string_agg(partner_transaction_id, '|' ORDER BY first_id) AS transaction_ids
    FROM (SELECT appointment_id, partner_transaction_id, min(id) AS first_id FROM ri
          WHERE partner_transaction_id IS NOT NULL GROUP BY ALL)
    GROUP BY appointment_id
), g AS (
    SELECT appointment_id,
        CAST(sum(amount) FILTER (WHERE type = 'appointment') AS DECIMAL(18,2)) AS original_fee,
        CAST(coalesce(sum(amount) FILTER (WHERE type = 'extra_apt'), 0) AS DECIMAL(18,2)) AS extra_requested,
        CAST(coalesce(sum(amount) FILTER (WHERE type = 'extra_apt' AND status = 'success'), 0) AS DECIMAL(18,2)) AS extra_paid,
        string_agg(label, ',' ORDER BY id) FILTER (WHERE type = 'appointment') AS original_method,
        arg_min_null(created_at, id) FILTER (WHERE type = 'appointment') AS original_payment_date
    FROM ri GROUP BY appointment_id
)
SELECT f.appointment_id, strftime(f.created_at, '%m/%d/%Y') AS create_date,
       strftime(f.start_time, '%m/%d/%Y') AS schedule_date, f.clinic_id, f.clinic_name, f.patient_name,
       f.request_status, g.original_fee, g.extra_requested, g.extra_paid, g.original_method, tx.transaction_ids,
       strftime(g.original_payment_date, '%m/%d/%Y') AS original_payment_date, CAST(NULL AS VARCHAR) AS fee_receiver
FROM facts f
LEFT JOIN g ON g.appointment_id = f.appointment_id
LEFT JOIN tx ON tx.appointment_id = f.appointment_id
ORDER BY f.appointment_id DESC
