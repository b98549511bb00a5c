-- Appointment fact table: one row per appointment and cluster membership, test bookings removed.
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
SELECT r.id AS appointment_id, r.patient_id, trim(p.display_name) AS patient_name,
       CASE WHEN r.for_child IS NOT NULL THEN NULL
            WHEN p.gender = 1 THEN 'Male' WHEN p.gender = 2 THEN 'Female' WHEN p.gender = 3 THEN 'Other' END AS gender,
       p.birthday, r.clinic_id, c.name AS clinic_name, cc.cluster_id, r.doctor_id, r.created_at,
       CAST(r.start_time AS DATE) AS schedule_date, strftime(r.start_time, '%H:%M:%S') AS schedule_time,
       r.type, r.mode, r.requester,
       CASE WHEN starts_with(rs, 'Patient cancelled') AND coalesce(contains(r.memo, 'auto_rejected'), false)
            THEN 'Auto rejected' ELSE rs END AS request_status,
       CASE WHEN r.status = 'approve' THEN
            CASE WHEN r.is_show = '1' THEN 'Show' WHEN r.is_show = '0' THEN 'No Show' ELSE 'Pending' END
       END AS show_status,
       CASE WHEN starts_with(r.memo, '[') THEN
            CASE WHEN json_valid(r.memo) THEN json_extract_string(CASE WHEN json_valid(r.memo) THEN r.memo END, '$[0]') END
            ELSE r.memo END AS memo_first
FROM r
LEFT JOIN patients p ON p.id = r.patient_id
LEFT JOIN clinics c ON c.id = r.clinic_id
LEFT JOIN (SELECT DISTINCT clinic_id, cluster_id FROM cluster_clinic_relationship) cc ON cc.clinic_id = r.clinic_id
