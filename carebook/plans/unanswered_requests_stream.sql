-- Booking requests without an answer within a day.
WITH answers AS (
    SELECT e.data_id, min(e.updated_at) AS answered_at
    FROM event_logs e LEFT JOIN users u ON u.id = e.created_by
    WHERE e.table_name = 'appointments' AND contains(e.sub_action, 'changed_status') AND NOT coalesce(contains(u.type, 'patient'), false)
      AND json_extract_string(CASE WHEN json_valid(e.data_changed) THEN e.data_changed END, '$.status.changes') IN ('approve', 'reject')
    GROUP BY e.data_id
)
SELECT id AS appointment_id, clinic_id, created_at, answered_at
FROM appointments LEFT JOIN answers ON data_id = id
WHERE answered_at IS NULL OR answered_at > created_at + INTERVAL 24 HOUR
