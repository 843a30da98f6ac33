SELECT 'patients' AS feed, 'gender' AS column_name, gender AS value, count(*) AS rows
FROM patients_raw GROUP BY gender
UNION ALL SELECT 'doctors', 'specialization', specialization, count(*) FROM doctors_raw GROUP BY specialization
UNION ALL SELECT 'appointments', 'status', status, count(*) FROM appointments_raw GROUP BY status
UNION ALL SELECT 'appointments', 'visit_type', visit_type, count(*) FROM appointments_raw GROUP BY visit_type
UNION ALL SELECT 'billing', 'payment_method', payment_method, count(*) FROM billing_raw GROUP BY payment_method
UNION ALL SELECT 'medical', 'severity', severity, count(*) FROM medical_raw GROUP BY severity
UNION ALL SELECT 'medical', 'chronic_flag', chronic_flag, count(*) FROM medical_raw GROUP BY chronic_flag
UNION ALL SELECT 'medical', 'disease', disease, count(*) FROM medical_raw GROUP BY disease
