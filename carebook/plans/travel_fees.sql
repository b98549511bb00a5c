-- Home-visit travel fee per appointment from the patient address JSON.
WITH j AS (
    SELECT id, CASE WHEN json_valid(patient_address) THEN patient_address END AS d FROM appointments
)
SELECT id AS appointment_id, TRY_CAST(json_extract_string(d, '$.fee_home_visit') AS DECIMAL(18,2)) AS travel_fee
FROM j WHERE json_extract_string(d, '$.fee_home_visit') IS NOT NULL
