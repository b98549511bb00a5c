-- Confirmed visits of each patient grouped into episodes split by gaps over 30 days.
WITH a AS (
    SELECT id, patient_id, clinic_id, start_time,
           lag(start_time) OVER (PARTITION BY patient_id ORDER BY start_time, id) AS prev
    FROM appointments WHERE status = 'approve' AND patient_id IS NOT NULL AND start_time IS NOT NULL
), e AS (
    SELECT *, sum(CASE WHEN prev IS NULL OR start_time - prev > INTERVAL 30 DAY THEN 1 ELSE 0 END)
              OVER (PARTITION BY patient_id ORDER BY start_time, id ROWS UNBOUNDED PRECEDING) AS episode
    FROM a
)
SELECT patient_id, CAST(episode AS INTEGER) AS episode, count(*) AS visits, min(start_time) AS first_visit,
       max(start_time) AS last_visit, count(DISTINCT clinic_id) AS clinics
FROM e GROUP BY ALL
