-- Final state of bookings and confirmed bookings per clinic and creation month.
SELECT clinic_id, CAST(date_trunc('month', created_at) AS DATE) AS month, count(*) AS bookings,
       count(*) FILTER (WHERE status = 'approve') AS confirmed
FROM appointments GROUP BY ALL
