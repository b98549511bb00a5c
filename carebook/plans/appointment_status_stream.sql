-- Final state of the status-event stream: each appointment's highest-id status-change event.
WITH ranked AS (
    SELECT *, CASE WHEN json_valid(data_changed) THEN data_changed END AS j,
           row_number() OVER (PARTITION BY data_id ORDER BY id DESC) AS rn
    FROM event_logs WHERE table_name = 'appointments' AND contains(sub_action, 'changed_status')
)
SELECT data_id AS appointment_id, id AS event_id, json_extract_string(j, '$.status.original') AS original,
       json_extract_string(j, '$.status.changes') AS target, created_by, updated_at
FROM ranked WHERE rn = 1
