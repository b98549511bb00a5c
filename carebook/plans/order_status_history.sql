-- When each order had which status, from all versions of its documents.
WITH v AS (
    SELECT DISTINCT id, date_modified, status FROM order_documents
), runs AS (
    SELECT * FROM v WINDOW w AS (PARTITION BY id ORDER BY date_modified, status)
    QUALIFY lag(id) OVER w IS NULL OR lag(status) OVER w IS DISTINCT FROM status
)
SELECT id AS order_id, date_modified AS valid_from, lead(date_modified) OVER w AS valid_to, status,
       lead(date_modified) OVER w IS NULL AS is_current
FROM runs WINDOW w AS (PARTITION BY id ORDER BY date_modified, status)
