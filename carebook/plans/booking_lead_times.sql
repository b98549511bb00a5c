-- Lead time from booking to visit per clinic and appointment type.
WITH a AS (
    SELECT clinic_id, type, (epoch_us(start_time) - epoch_us(created_at)) / 3.6e9 AS lead_hours,
           CAST(start_time AS DATE) = CAST(created_at AS DATE) AS same_day
    FROM appointments WHERE created_at IS NOT NULL AND start_time IS NOT NULL
)
SELECT clinic_id, type, count(*) AS appointments, avg(lead_hours) AS mean_hours,
       quantile_cont(lead_hours, 0.5) AS median_hours, count(*) FILTER (WHERE lead_hours < 0) AS negative,
       avg(CASE WHEN same_day THEN 1.0 ELSE 0.0 END) AS same_day_share
FROM a GROUP BY ALL
