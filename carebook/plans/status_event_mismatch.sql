-- Appointments whose status differs from the target of their last status-change event.
WITH ev AS (
    SELECT * FROM event_logs WHERE table_name = 'appointments' AND contains(sub_action, 'changed_status')
), last AS (
    SELECT data_id, max(id) AS event_id, arg_max_null(data_changed, id) AS dc,
           arg_max_null(id, (updated_at, id)) AS latest_by_time
    FROM ev GROUP BY data_id
)
SELECT a.id AS appointment_id, a.status, l.event_id,
       json_extract_string(CASE WHEN json_valid(l.dc) THEN l.dc END, '$.status.changes') AS event_target,
       l.latest_by_time <> l.event_id AS later_by_time
FROM appointments a JOIN last l ON l.data_id = a.id
WHERE json_extract_string(CASE WHEN json_valid(l.dc) THEN l.dc END, '$.status.changes') IS NULL
   OR a.status <> json_extract_string(CASE WHEN json_valid(l.dc) THEN l.dc END, '$.status.changes')
