-- Request status, show status and acting user type per appointment.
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
    SELECT a.id, a.status, a.is_show, a.memo, e.event_id, e.original, u.type AS actor_type,
           coalesce(contains(u.type, 'patient'), false) AS is_patient
    FROM appointments a
    LEFT JOIN last_event e ON e.data_id = a.id
    LEFT JOIN users u ON u.id = e.created_by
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
SELECT id AS appointment_id, status AS raw_status,
       CASE WHEN starts_with(rs, 'Patient cancelled') AND coalesce(contains(memo, 'auto_rejected'), false)
            THEN 'Auto rejected' ELSE rs END AS request_status,
       CASE WHEN status = 'approve' THEN
            CASE WHEN is_show = '1' THEN 'Show' WHEN is_show = '0' THEN 'No Show' ELSE 'Pending' END
       END AS show_status,
       actor_type, event_id AS last_event_id
FROM r
