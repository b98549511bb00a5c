-- Bookable slots and bookings per doctor and month.
WITH cells AS (
    SELECT id AS doctor_id, unnest([1, 2, 3, 4, 5, 6, 7]) AS day, unnest([mon, tue, wed, thurs, fri, sat, sun]) AS cell FROM practitioners WHERE kind = 'doctor'
), parsed AS (
    SELECT doctor_id, day, CASE WHEN json_valid(cell) THEN CASE json_type(cell) WHEN 'ARRAY' THEN json_extract(cell, '$[0]') ELSE CAST(cell AS JSON) END END AS j FROM cells
), counts AS (
    SELECT doctor_id, day, sum(TRY_CAST(t.atom AS DOUBLE)) AS slots FROM parsed, json_tree(j) t WHERE t.atom IS NOT NULL GROUP BY ALL
), booked AS (
    SELECT doctor_id, CAST(date_trunc('month', start_time) AS DATE) AS month, count(*) AS booked
    FROM appointments WHERE status = 'approve' AND start_time IS NOT NULL AND doctor_id IN (SELECT doctor_id FROM cells) GROUP BY ALL
), dates AS (
    SELECT month, isodow(d) AS day, count(*) AS days
    FROM (SELECT month, unnest(generate_series(month, last_day(month), INTERVAL 1 DAY)) AS d FROM (SELECT DISTINCT month FROM booked)) GROUP BY ALL
), every AS (
    SELECT p.doctor_id, d.month, CAST(coalesce(sum(c.slots * d.days), 0) AS BIGINT) AS slots
    FROM (SELECT DISTINCT doctor_id FROM cells) p CROSS JOIN dates d LEFT JOIN counts c ON c.doctor_id = p.doctor_id AND c.day = d.day GROUP BY ALL
)
SELECT doctor_id, month, slots, coalesce(booked, 0) AS booked, CASE WHEN slots <> 0 THEN coalesce(booked, 0) / slots END AS utilisation
FROM every LEFT JOIN booked USING (doctor_id, month)
