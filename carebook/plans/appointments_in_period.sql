-- Appointments created in the last three days up to 2026-01-01 (the booking report's default window).
SELECT id AS appointment_id, created_at FROM appointments
WHERE CAST(created_at AS DATE) >= DATE '2025-12-30'
