SELECT 'patients' AS feed, (SELECT count(*) FROM patients_raw) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM patients_raw)) AS distinct_rows,
       (SELECT count(*) FROM patients_raw) - (SELECT count(*) FROM (SELECT DISTINCT * FROM patients_raw)) AS copies
UNION ALL
SELECT 'doctors', (SELECT count(*) FROM doctors_raw),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM doctors_raw)),
       (SELECT count(*) FROM doctors_raw) - (SELECT count(*) FROM (SELECT DISTINCT * FROM doctors_raw))
UNION ALL
SELECT 'appointments', (SELECT count(*) FROM appointments_raw),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM appointments_raw)),
       (SELECT count(*) FROM appointments_raw) - (SELECT count(*) FROM (SELECT DISTINCT * FROM appointments_raw))
UNION ALL
SELECT 'billing', (SELECT count(*) FROM billing_raw),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM billing_raw)),
       (SELECT count(*) FROM billing_raw) - (SELECT count(*) FROM (SELECT DISTINCT * FROM billing_raw))
UNION ALL
SELECT 'medical', (SELECT count(*) FROM medical_raw),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM medical_raw)),
       (SELECT count(*) FROM medical_raw) - (SELECT count(*) FROM (SELECT DISTINCT * FROM medical_raw))
