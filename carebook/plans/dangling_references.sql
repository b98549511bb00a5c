-- Per relation: child rows with an id, those without a parent and the distinct missing ids.
WITH rel AS (
    SELECT 'invoices.appointment_id' AS relation, c.appointment_id AS id, p.id IS NULL AS missing
    FROM invoices c LEFT JOIN (SELECT DISTINCT id FROM appointments) p ON p.id = c.appointment_id WHERE c.appointment_id IS NOT NULL
    UNION ALL
    SELECT 'event_logs.data_id', c.data_id, p.id IS NULL
    FROM event_logs c LEFT JOIN (SELECT DISTINCT id FROM appointments) p ON p.id = c.data_id
    WHERE c.data_id IS NOT NULL AND c.table_name = 'appointments'
    UNION ALL
    SELECT 'event_logs.created_by', c.created_by, p.id IS NULL
    FROM event_logs c LEFT JOIN (SELECT DISTINCT id FROM users) p ON p.id = c.created_by WHERE c.created_by IS NOT NULL
    UNION ALL
    SELECT 'appointments.patient_id', c.patient_id, p.id IS NULL
    FROM appointments c LEFT JOIN (SELECT DISTINCT id FROM patients) p ON p.id = c.patient_id WHERE c.patient_id IS NOT NULL
    UNION ALL
    SELECT 'appointments.clinic_id', c.clinic_id, p.id IS NULL
    FROM appointments c LEFT JOIN (SELECT DISTINCT id FROM clinics) p ON p.id = c.clinic_id WHERE c.clinic_id IS NOT NULL
    UNION ALL
    SELECT 'patients.user_id', c.user_id, p.id IS NULL
    FROM patients c LEFT JOIN (SELECT DISTINCT id FROM users) p ON p.id = c.user_id WHERE c.user_id IS NOT NULL
    UNION ALL
    SELECT 'order_items.order_id', c.order_id, p.ID IS NULL
    FROM wp_woocommerce_order_items c LEFT JOIN (SELECT DISTINCT ID FROM wp_posts) p ON p.ID = c.order_id
    WHERE c.order_id IS NOT NULL
    UNION ALL
    SELECT 'itemmeta.order_item_id', c.order_item_id, p.order_item_id IS NULL
    FROM wp_woocommerce_order_itemmeta c
    LEFT JOIN (SELECT DISTINCT order_item_id FROM wp_woocommerce_order_items) p ON p.order_item_id = c.order_item_id
    WHERE c.order_item_id IS NOT NULL
)
SELECT relation, count(*) AS rows, count(*) FILTER (WHERE missing) AS dangling,
       count(DISTINCT id) FILTER (WHERE missing) AS distinct_missing
FROM rel GROUP BY relation
