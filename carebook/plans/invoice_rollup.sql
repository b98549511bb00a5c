-- Per appointment: fees, payment labels and statuses in invoice order, transaction ids and cost model.
WITH i AS (
    SELECT i.*, a.clinic_id, CASE WHEN json_valid(i.item_detail) THEN i.item_detail END AS d,
           CASE
               WHEN i.payment_method IS NULL THEN 'No info'
               WHEN i.payment_method = 'momo' THEN 'Momo'
               WHEN i.payment_method IN ('zalopay', 'zalopay_atm', 'zalopay_cc') THEN 'Zalopay'
               WHEN i.payment_method IN ('onepay', 'onepay_atm') THEN 'Onepay'
               WHEN i.payment_method IN ('bank_transfer', 'mpp_guaranteed', 'local_banking') THEN 'Bank transfer'
               WHEN i.payment_method = 'free_paid' THEN 'Free'
               WHEN i.payment_method = 'cash_on_delivery' THEN 'Cash'
               ELSE i.payment_method
           END AS label
    FROM invoices i LEFT JOIN appointments a ON a.id = i.appointment_id
    WHERE i.type <> 'cares-order' AND i.appointment_id IS NOT NULL
), s AS (
    SELECT *,
        CASE WHEN json_type(d, '$.items.services') = 'ARRAY' THEN json_extract_string(d, '$.items.services[*].name')
             WHEN json_type(d, '$.items.sale_services') = 'ARRAY' THEN json_extract_string(d, '$.items.sale_services[*].name')
        END AS names,
        CASE WHEN json_type(d, '$.items.services') = 'ARRAY' THEN json_extract_string(d, '$.items.services[0].service_type')
             WHEN json_type(d, '$.items.sale_services') = 'ARRAY' THEN json_extract_string(d, '$.items.sale_services[0].service_type')
        END AS first_type
    FROM i
), tx AS (
    SELECT appointment_id, string_agg(partner_transaction_id, '|' ORDER BY first_id) AS transaction_ids
    FROM (SELECT appointment_id, partner_transaction_id, min(id) AS first_id FROM s
          WHERE partner_transaction_id IS NOT NULL GROUP BY ALL)
    GROUP BY appointment_id
), g AS (
    SELECT appointment_id, any_value(clinic_id) AS clinic_id,
        CAST(sum(amount) FILTER (WHERE type = 'appointment') AS DECIMAL(18,2)) AS original_fee,
        CAST(coalesce(sum(amount) FILTER (WHERE type = 'extra_apt'), 0) AS DECIMAL(18,2)) AS extra_requested,
        CAST(coalesce(sum(amount) FILTER (WHERE type = 'extra_apt' AND status = 'success'), 0) AS DECIMAL(18,2)) AS extra_paid,
        string_agg(label, ',' ORDER BY id) FILTER (WHERE type = 'appointment') AS original_method,
        string_agg(status, ',' ORDER BY id) FILTER (WHERE type = 'appointment') AS original_status,
        arg_min_null(created_at, id) FILTER (WHERE type = 'appointment') AS original_payment_date,
        arg_min_null(first_type, id) FILTER (WHERE type = 'appointment') AS service_type,
        coalesce(bool_or(list_bool_or(list_transform(names, lambda x: coalesce(contains(x, 'PCR'), false))))
                 FILTER (WHERE type = 'appointment'), false) AS pcr
    FROM s GROUP BY appointment_id
)
SELECT g.appointment_id, original_fee, extra_requested, extra_paid, original_method, original_status,
       tx.transaction_ids, original_payment_date, service_type,
       CASE WHEN clinic_id IN (684, 744) AND service_type = 'at_home' AND pcr THEN 'fixed' ELSE 'percent' END AS cost_type,
       CAST(CASE WHEN clinic_id IN (684, 744) AND service_type = 'telemedicine' THEN 0
                 WHEN clinic_id IN (684, 744) AND service_type = 'at_home' AND pcr THEN NULL
                 ELSE 90 END AS DECIMAL(9,4)) AS cost
FROM g LEFT JOIN tx ON tx.appointment_id = g.appointment_id
