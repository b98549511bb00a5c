-- Booking agent per creation event whose appointment exists, test patients screened out.
SELECT e.id AS event_id, e.data_id AS appointment_id, e.created_by AS agent_id, u.type AS agent_type,
       CASE WHEN e.action = 'mpp_created' THEN 'Agent' ELSE 'Patient' END AS booked_by,
       a.created_at
FROM event_logs e
JOIN appointments a ON a.id = e.data_id
LEFT JOIN patients p ON p.id = a.patient_id
LEFT JOIN users u ON u.id = e.created_by
WHERE e.table_name = 'appointments' AND e.action IN ('created', 'mpp_created')
  AND NOT coalesce(contains(lower(p.display_name), 'test') OR contains(lower(p.display_name), 'demo'), false)
  AND NOT coalesce(contains(lower(p.address), 'test') OR contains(lower(p.address), 'demo'), false)
