-- Shows, no-shows and pending visits per clinic and visit month among confirmed appointments.
SELECT clinic_id, CAST(date_trunc('month', start_time) AS DATE) AS month, count(*) AS confirmed,
       count(*) FILTER (WHERE is_show = '1') AS shows, count(*) FILTER (WHERE is_show = '0') AS no_shows,
       count(*) FILTER (WHERE is_show IS NULL OR is_show NOT IN ('0', '1')) AS pending,
       CASE WHEN count(*) FILTER (WHERE is_show IN ('0', '1')) > 0 THEN
            count(*) FILTER (WHERE is_show = '0') / count(*) FILTER (WHERE is_show IN ('0', '1')) END AS no_show_rate
FROM appointments
WHERE status = 'approve' AND start_time IS NOT NULL
GROUP BY ALL
