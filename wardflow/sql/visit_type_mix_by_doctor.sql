SELECT doctor_id, visit_type, count(*) AS appointments
FROM clean_appointments WHERE doctor_id IS NOT NULL GROUP BY ALL
