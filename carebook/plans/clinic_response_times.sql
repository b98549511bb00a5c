-- How fast each clinic answers the booking requests of a month.
WITH answers AS (
    SELECT e.data_id, min(e.updated_at) AS answered_at
    FROM event_logs e LEFT JOIN users u ON u.id = e.created_by
    WHERE e.table_name = 'appointments' AND contains(e.sub_action, 'changed_status') AND NOT coalesce(contains(u.type, 'patient'), false)
      AND json_extract_string(CASE WHEN json_valid(e.data_changed) THEN e.data_changed END, '$.status.changes') IN ('approve', 'reject')
    GROUP BY e.data_id
), a AS (
    SELECT clinic_id, CAST(date_trunc('month', created_at) AS DATE) AS month, answered_at,
           greatest(date_diff('microsecond', created_at, answered_at), 0) / 3.6e9 AS hours
    FROM appointments LEFT JOIN answers ON data_id = id
)
SELECT clinic_id, month, count(*) AS appointments, count(answered_at) AS answered,
       median(hours) FILTER (WHERE answered_at IS NOT NULL) AS median_hours,
       count(*) FILTER (WHERE answered_at IS NOT NULL AND hours <= 24) / count(*) AS within_24h
FROM a GROUP BY clinic_id, month
