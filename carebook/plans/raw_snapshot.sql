-- Row count of every staged source table.
SELECT 'appointments' AS table_name, count(*) AS row_count FROM appointments
UNION ALL
SELECT 'patients' AS table_name, count(*) AS row_count FROM patients
UNION ALL
SELECT 'users' AS table_name, count(*) AS row_count FROM users
UNION ALL
SELECT 'event_logs' AS table_name, count(*) AS row_count FROM event_logs
UNION ALL
SELECT 'invoices' AS table_name, count(*) AS row_count FROM invoices
UNION ALL
SELECT 'clinics' AS table_name, count(*) AS row_count FROM clinics
UNION ALL
SELECT 'cluster_clinic_relationship' AS table_name, count(*) AS row_count FROM cluster_clinic_relationship
UNION ALL
SELECT 'wp_posts' AS table_name, count(*) AS row_count FROM wp_posts
UNION ALL
SELECT 'wp_postmeta' AS table_name, count(*) AS row_count FROM wp_postmeta
UNION ALL
SELECT 'wp_woocommerce_order_items' AS table_name, count(*) AS row_count FROM wp_woocommerce_order_items
UNION ALL
SELECT 'wp_woocommerce_order_itemmeta' AS table_name, count(*) AS row_count FROM wp_woocommerce_order_itemmeta
UNION ALL
SELECT 'order_documents' AS table_name, count(*) AS row_count FROM order_documents
