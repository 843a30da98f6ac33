SELECT appointment_id, appointment_date, status FROM clean_appointments
WHERE appointment_date < DATE '2024-01-01' OR appointment_date > DATE '2026-09-26'
