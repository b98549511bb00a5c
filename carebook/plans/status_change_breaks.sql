-- Status changes that do not start from the status the change before led to.
WITH logged AS (
    SELECT min(id) AS event_id, data_id, created_by, updated_at, action, sub_action, CASE WHEN json_valid(data_changed) THEN data_changed END AS j
    FROM event_logs WHERE table_name = 'appointments' AND contains(sub_action, 'changed_status')
    GROUP BY data_id, created_by, updated_at, action, sub_action, data_changed
), changes AS (
    SELECT *, json_extract_string(j, '$.status.original') AS original, json_extract_string(j, '$.status.changes') AS target FROM logged
), ordered AS (
    SELECT *, lag(event_id) OVER w AS previous_event_id, lag(target) OVER w AS expected
    FROM changes WHERE original IS NOT NULL AND target IS NOT NULL WINDOW w AS (PARTITION BY data_id ORDER BY updated_at, event_id)
)
SELECT event_id, data_id AS appointment_id, updated_at, previous_event_id, expected, original, target FROM ordered WHERE original <> expected
