-- Finance columns parsed from the appointment JSON text, on the rows of the fact table.
WITH a AS (
    SELECT *, CASE WHEN json_valid(mpp_finance) THEN mpp_finance END AS fin,
           CASE WHEN json_valid(extra_info) THEN extra_info END AS xi
    FROM appointments
    WHERE requester IS NOT NULL AND NOT contains(lower(requester), 'demo')
      AND NOT coalesce(regexp_matches(lower(symptom), 'demo|test booking|avenca.*test', 's'), false)
)
SELECT a.id AS appointment_id, cc.cluster_id,
       CASE json_extract_string(fin, '$.lab_status')
            WHEN 'waiting_for_sample' THEN 'Waiting For Sample'
            WHEN 'sent_to_lab' THEN 'Sent To Lab'
            WHEN 'lab_result_received' THEN 'Lab Result Received'
            WHEN 'result_uploaded' THEN 'Result Uploaded' END AS lab_status,
       TRY_CAST(json_extract_string(fin, '$.nurse_fee') AS DECIMAL(18,2)) AS nurse_fee,
       CASE WHEN json_extract_string(fin, '$.b2b') = '1' THEN 'Yes' ELSE 'No' END AS b2b,
       json_extract_string(xi, '$.app_type') AS platform,
       p.address
FROM a
LEFT JOIN patients p ON p.id = a.patient_id
LEFT JOIN (SELECT DISTINCT clinic_id, cluster_id FROM cluster_clinic_relationship) cc ON cc.clinic_id = a.clinic_id
